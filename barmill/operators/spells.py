"""Streaks of consecutive rows in the same state (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lag, lead, when

from barmill.functions.frames import window_by_date, expanding_window


def find_streaks(
    rows: DataFrame, keys: Sequence[str], state_col: str, **aggregates: Column
) -> DataFrame:
    """Return one row per streak of consecutive rows with the same non-null ``state_col``.

    The result has the keys, the state, ``start_date``, ``end_date``, ``bars``, the ``aggregates``
    and ``ongoing``, which is true if the streak includes the last row of its series.
    """
    window = window_by_date(*keys)
    is_streak_start = ~col(state_col).eqNullSafe(lag(state_col).over(window))
    flagged = rows.withColumns(
        {
            "start_date": when(is_streak_start, col("date")),
            "ongoing": lead("date").over(window).isNull(),
        }
    )
    return (
        flagged.withColumn(
            "start_date", F.max("start_date").over(expanding_window(window))
        )
        .filter(col(state_col).isNotNull())
        .groupBy(*keys, state_col, "start_date")
        .agg(
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("bars"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
            bool_or("ongoing").alias("ongoing"),
        )
    )
