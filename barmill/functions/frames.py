"""Window specifications for daily time series.

A series has one row per date, so its size is bounded regardless of table size: a century is under
37,000 rows. A window partition can therefore safely hold a whole series. Input with duplicate
dates, such as the feed, is deduplicated by key before these windows are applied.
"""

from pyspark.sql import Window, WindowSpec


def window_by_date(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("date")


def trailing_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a frame of ``num_rows`` rows ending at the current row; fewer at the partition start."""
    return window.rowsBetween(1 - num_rows, Window.currentRow)


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def whole(window: WindowSpec) -> WindowSpec:
    """Return an unbounded frame. Keeping the ordering lets Spark share one sort across frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
