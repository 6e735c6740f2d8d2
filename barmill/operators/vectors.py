"""NumPy matrix operations on per-ticker return vectors, run by Spark in bounded batches.

A vector is a row with a ``ticker`` and two arrays of equal length, ``days`` and ``returns``.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barmill.operators.merge import lookup_join, salted_join
from barmill.session import checkpoint_with_count, ship_to_executors

BLOCK_TICKERS = 1_000

# Approximate size of a vector relative to an ordinary row.
_VECTOR_WEIGHT = 20


class Panel(NamedTuple):
    """Ticker-by-day matrices: zero-filled returns and a mask (1 if present, 0 if missing)."""

    returns: np.ndarray
    present: np.ndarray


# Takes two panels and returns a mask of the pairs to keep, plus one matrix per result column.
PairKernel = Callable[[Panel, Panel], tuple[np.ndarray, dict[str, np.ndarray]]]


def to_panel(
    vectors: pa.Table | pa.RecordBatch, days: np.ndarray | None = None
) -> Panel:
    """Build a dense panel aligned to sorted ``days``, which default to those in ``vectors``."""
    flat_days = pc.list_flatten(vectors["days"]).to_numpy()
    days = np.unique(flat_days) if days is None else days
    lengths = pc.list_value_length(vectors["days"]).to_numpy()
    indices = np.repeat(np.arange(vectors.num_rows), lengths), np.searchsorted(
        days, flat_days
    )
    panel = Panel(*np.zeros((2, vectors.num_rows, len(days))))
    panel.returns[indices] = pc.list_flatten(vectors["returns"]).to_numpy()
    panel.present[indices] = 1
    return panel


def summarise_per_ticker(
    vectors: DataFrame, summary_fn: Callable[[np.ndarray], tuple], columns_ddl: str
) -> DataFrame:
    """Apply ``summary_fn`` to each ticker's date-ordered returns.

    The result has ``ticker`` and the columns declared in ``columns_ddl``.
    """
    schema = StructType.fromDDL(f"ticker string, {columns_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                summary_fn(
                    returns.values.to_numpy()[np.argsort(days.values.to_numpy())]
                )
                for days, returns in zip(batch["days"], batch["returns"])
            ]
            yield pa.record_batch(
                [batch["ticker"], *map(list, zip(*rows))], schema=arrow_schema
            )

    return vectors.mapInArrow(ship_to_executors(summarise), schema)


def compare_within_groups(
    members: DataFrame,
    vectors: DataFrame,
    kernel: PairKernel,
    column_types: dict[str, str],
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Return the ticker pairs that share a ``group`` in ``members`` and are selected by ``kernel``.

    Each pair appears once, with ``ticker_a`` < ``ticker_b`` and the kernel's result columns, given
    by ``column_types`` (name: type). Candidate pairs are never materialised as rows: each vector is
    shuffled to its groups, where a few matrix products compare all pairs. Large groups are hashed
    into blocks, and each block pair (tile) is processed separately, so a task holds at most two
    blocks at a time.
    """
    large_groups = (
        members.groupBy("group")
        .agg(ceil(count("*") / block_tickers).alias("blocks"))
        .where(col("blocks") > 1)
    )
    tiles, row_count = checkpoint_with_count(
        lookup_join(members, large_groups, ["group"], spread_by=["ticker"], how="left")
        .fillna(1, ["blocks"])
        .withColumn("block", pmod(xxhash64("ticker", "group"), col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .selectExpr(
            "group", "ticker", "block", "sort_array(array(block, partner)) AS tile"
        )
    )

    def compare_blocks(key: tuple, tile: pa.Table) -> pa.Table:
        left_block, right_block = key[1].as_py()
        panel = to_panel(tile)
        blocks = tile["block"].to_numpy()
        left = np.flatnonzero(blocks == left_block)
        right = np.flatnonzero(blocks == right_block)
        mask, results = kernel(
            *(Panel(*(matrix[idx] for matrix in panel)) for idx in (left, right))
        )
        i, j = np.nonzero(np.triu(mask, 1) if left_block == right_block else mask)
        tickers = {
            "one": tile["ticker"].take(left[i]),
            "other": tile["ticker"].take(right[j]),
        }
        return pa.table(
            {**tickers, **{name: matrix[i, j] for name, matrix in results.items()}}
        )

    schema = ", ".join(
        ["one string, other string", *map(" ".join, column_types.items())]
    )
    pair = least("one", "other").alias("ticker_a"), greatest("one", "other").alias(
        "ticker_b"
    )
    return (
        salted_join(
            tiles,
            vectors,
            ["ticker"],
            ["group", "tile"],
            weight=_VECTOR_WEIGHT,
            size=row_count,
        )
        .groupBy("group", "tile")
        .applyInArrow(ship_to_executors(compare_blocks), schema)
        .groupBy(*pair)
        .agg(*(F.max(name).alias(name) for name in column_types))
    )
