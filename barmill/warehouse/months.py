"""Helpers for monthly partitions, the unit in which tables are stored and rewritten."""

import math
from collections.abc import Collection, Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

ROWS_PER_WRITER = 2_000_000

# Loads too small to use every core at ROWS_PER_WRITER get smaller partitions, down to this size.
_MIN_ROWS_PER_WRITER = 20_000


def month() -> Column:
    """Return the month of the ``date`` column as a YYYYMM integer."""
    return expr("year(date) * 100 + month(date)")


def month_of(day: date) -> int:
    """Return the month of ``day`` as a YYYYMM integer."""
    return day.year * 100 + day.month


def in_months(months: Collection[str]) -> Column:
    """Build a filter for rows in ``months``, with date bounds for predicate pushdown."""
    month_keys = sorted(map(int, months))
    first, last = (
        f"make_date({n // 100}, {n % 100}, 1)" for n in (month_keys[0], month_keys[-1])
    )
    return expr(f"date >= {first} AND date <= last_day({last})") & month().isin(
        *month_keys
    )


def repartition_for_write(
    df: DataFrame, row_counts: Mapping[str, int], rows_per_writer: int = ROWS_PER_WRITER
) -> tuple[DataFrame, int]:
    """Repartition ``df`` into one partition per writer and return it with the writer count.

    Adds the ``month`` and ``_writer`` columns. Months get consecutive offset ranges based on their
    ``row_counts``, and the total range is split into equal partitions. Large months are thus hashed
    by ticker across many tasks while small months share a task, which avoids fragmented files.
    """
    total_rows = sum(row_counts.values())
    rows_per_core = math.ceil(
        total_rows / df.sparkSession.sparkContext.defaultParallelism
    )
    target_rows = min(rows_per_writer, max(rows_per_core, _MIN_ROWS_PER_WRITER))
    offsets = accumulate(row_counts.values(), initial=0)
    spans = ", ".join(
        f"{m}, array({start}L, {row_counts[m]}L)"
        for m, start in zip(row_counts, offsets)
    )
    span = f"coalesce(map({spans})[month], raise_error('the rows changed after being counted'))"
    writer_id = expr(
        f"int(({span}[0] + pmod(xxhash64(ticker), {span}[1])) DIV {target_rows})"
    )
    num_writers = math.ceil(total_rows / target_rows)
    assigned = df.withColumn("month", month()).withColumn("_writer", writer_id)
    return assigned.repartitionById(num_writers, "_writer"), num_writers
