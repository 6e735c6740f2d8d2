"""Date ranges that daily and backfill runs request from their source."""

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, datediff, when

from barmill.functions.dates import parse_iso_date

# Days fetched before a daily run's date, to warm up indicators and pick up corrections.
LOOKBACK_DAYS = 60


@dataclass(frozen=True)
class RunWindow:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    mode: str
    start: date
    end: date

    @classmethod
    def daily(cls, run_date: date | str) -> "RunWindow":
        """Return the window covering the lookback period and the run date."""
        day = _as_date(run_date)
        return cls(
            "daily", day - timedelta(days=LOOKBACK_DAYS), day + timedelta(days=1)
        )

    @classmethod
    def resolve(
        cls,
        run_date: date | str,
        start_date: date | str | None = None,
        end_date: date | str | None = None,
    ) -> "RunWindow":
        """Return a backfill window with the given bounds if both are non-empty, else a daily one."""
        if start_date and end_date:
            return cls("backfill", _as_date(start_date), _as_date(end_date))
        return cls.daily(run_date)

    @property
    def label(self) -> str:
        """An identifier shared by all runs of this window."""
        return f"{self.mode}_{self.start}_{self.end}"

    def covers(self) -> Column:
        """Return a filter on ``date`` for this window that supports predicate pushdown."""
        return (col("date") >= self.start) & (col("date") < self.end)


def _as_date(value: date | str) -> date:
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")
    return date.fromisoformat(value)


def with_run_windows(requests_df: DataFrame) -> DataFrame:
    """Resolve each request's window like ``RunWindow.resolve``; malformed dates give null bounds.

    Adds ``mode``, ``window_start``, the exclusive ``window_end`` and ``window_days``.
    """
    is_backfill = (col("start_date") != "") & (col("end_date") != "")
    run_date = parse_iso_date(col("ds"))

    def resolve_bound(backfill_col: str, days_from_run_date: int) -> Column:
        daily_bound = date_add(run_date, days_from_run_date)
        return when(is_backfill, parse_iso_date(col(backfill_col))).otherwise(
            daily_bound
        )

    num_days = datediff("window_end", "window_start")
    return requests_df.withColumns(
        {
            "mode": when(is_backfill, "backfill").otherwise("daily"),
            "window_start": resolve_bound("start_date", -LOOKBACK_DAYS),
            "window_end": resolve_bound("end_date", 1),
        }
    ).withColumn("window_days", when(num_days < 0, 0).otherwise(num_days))
