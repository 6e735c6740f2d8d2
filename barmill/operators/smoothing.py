"""Exponential smoothing as window functions.

The recurrence ``s = decay * s + x`` unrolls to ``decay**k * sum(x * decay**-k)``, which is a plain
running sum. Its weights would eventually overflow, so each series is split into blocks in which
they span 150 orders of magnitude, and each block is seeded with the previous block's final sum.
Older values have weights below 1e-150 and are ignored.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, max_by

from barmill.functions.frames import window_by_date, expanding_window

_LOG_WEIGHT_SPAN = math.log(1e150)


def with_decayed_sums(
    rows: DataFrame,
    terms: Mapping[str, tuple[Column, float]],
    step_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Add the running sum of ``value * decay**age`` for each ``name: (value, decay)`` term.

    Age is measured by ``step_col``, a non-decreasing counter that increases by at most one per row
    in date order. Null values count as zero. Input already partitioned by ``keys`` is not shuffled.
    """
    decays = [decay for _, decay in terms.values()]
    if not all(0 < decay < 1 for decay in decays):
        raise ValueError("smoothing needs a length of at least 2")
    block_steps = int(_LOG_WEIGHT_SPAN / -math.log(min(decays)))
    offset = col(step_col) % block_steps
    block_window = expanding_window(window_by_date(*keys, "_block"))
    prior_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    block_sums, totals = {}, {}
    for name, (value, decay) in terms.items():
        weight = F.pow(decay, offset)
        block_sums[name] = F.sum(coalesce(value, lit(0.0)) / weight).over(block_window)
        prior_block_sum = coalesce(max_by(name, "date").over(prior_blocks), lit(0.0))
        totals[name] = (col(name) + prior_block_sum * decay**block_steps) * weight

    with_block_ids = rows.withColumn("_block", floor(col(step_col) / block_steps))
    return with_block_ids.withColumns(block_sums).withColumns(totals).drop("_block")
