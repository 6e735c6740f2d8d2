"""Gap detection, forward filling and freshness checks based on trading calendars.

A calendar has one row per market and day, regardless of the number of bars. Spark broadcasts it
automatically based on its size, so the bars stay partitioned by ticker, avoiding skew on market.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
)

from barmill.functions.frames import window_by_date
from barmill.functions.rules import filter_valid_bars
from barmill.functions.text import first_matching_label
from barmill.indicators.series import filter_bars_with_close
from barmill.schemas import KEY


def _build_trading_day_index(trading_days: DataFrame) -> DataFrame:
    """Return every date in each market's range with ``day_no``, its cumulative trading day count.

    Counting the trading days between two dates then takes two lookups instead of a range join.
    """
    day_no = row_number().over(window_by_date("market"))
    days = posexplode(_date_sequence("date", "until")).alias("days_after", "date")
    return (
        trading_days.distinct()
        .withColumns({"day_no": day_no, "until": _day_before_next("market")})
        .select("market", "day_no", days)
        .selectExpr("market", "date", "day_no", "days_after = 0 AS is_trading")
    )


def _day_before_next(key: str) -> Column:
    """Return the day before the series' next date, or the row's own date on the last row."""
    return coalesce(date_sub(lead("date").over(window_by_date(key)), 1), "date")


def _market_date_ranges(trading_days: DataFrame) -> DataFrame:
    return trading_days.groupBy("market").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day")
    )


def _date_sequence(start_col: str, end_col: str) -> Column:
    """Return the dates from ``start_col`` to ``end_col`` inclusive, or null for an empty range."""
    return when(col(start_col) <= col(end_col), sequence(start_col, end_col))


def _forward_fill(
    prices: DataFrame, listings: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Forward-fill each listed ticker over the trading days from its first bar to its last.

    Each bar is exploded over the days until the next bar, so cost is proportional to output size.
    """
    markets = listings.select("ticker", "market").join(
        _market_date_ranges(trading_days), "market"
    )
    return (
        filter_bars_with_close(prices)
        .withColumn("until", _day_before_next("ticker"))
        .withColumnRenamed("date", "source_date")
        .join(markets, "ticker")
        .withColumn("since", greatest("source_date", "first_day"))
        .withColumn("until", least("until", "last_day"))
        .withColumn("date", explode(_date_sequence("since", "until")))
        .join(
            _build_trading_day_index(trading_days).filter("is_trading"),
            ["market", "date"],
        )
        .withColumn("filled", col("source_date") < col("date"))
    )


def fill_gaps(
    prices: DataFrame, listings: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Return a close for every trading day, forward-filling missing days with a volume of 0."""
    volume = when(col("filled"), 0).otherwise(col("volume"))
    filled_bars = _forward_fill(prices, listings, trading_days)
    return filled_bars.select(
        *KEY, "source_date", "close", volume.alias("volume"), "filled"
    )


def find_gaps(
    prices: DataFrame, listings: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Find ranges of consecutive trading days without a bar. Holiday bars do not split a gap."""
    missing = _forward_fill(prices, listings, trading_days).filter("filled")
    gap_id = col("day_no") - row_number().over(window_by_date("ticker"))
    return (
        missing.withColumn("gap", gap_id)
        .groupBy("ticker", "gap")
        .agg(
            F.min("date").alias("gap_start"),
            F.max("date").alias("gap_end"),
            count("*").cast("int").alias("missing_days"),
        )
        .drop("gap")
    )


def measure_freshness(
    prices: DataFrame,
    feed: DataFrame,
    listings: DataFrame,
    trading_days: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute how many trading days each listed ticker's latest bar lags behind ``as_of``.

    A delisted ticker is only expected to have bars through its delisting date.
    """
    latest_dates = (
        filter_bars_with_close(prices)
        .select(*KEY)
        .unionByName(filter_valid_bars(feed).select(*KEY))
        .filter(col("date") <= as_of)
        .groupBy("ticker")
        .agg(F.max("date").alias("newest_date"))
    )
    day_index = _build_trading_day_index(trading_days).drop("is_trading")

    def with_day_no(rows: DataFrame, output_col: str, day: Column) -> DataFrame:
        """Add the trading day number, capped at the calendar's end and 0 before its start."""
        clamped = rows.withColumn("date", least(day, "last_day"))
        joined = clamped.join(day_index, ["market", "date"], "left")
        return joined.select(
            *rows.columns, coalesce("day_no", lit(0)).alias(output_col)
        )

    is_lag_known = col("newest_date").isNotNull() & col("last_day").isNotNull()
    days_behind = when(is_lag_known, greatest(col("due") - col("reached"), lit(0)))
    status = first_matching_label(
        {
            "never_loaded": col("newest_date").isNull(),
            "unknown": col("days_behind").isNull(),
            "current": col("days_behind") == 0,
            "stale": lit(True),
        }
    )
    return (
        listings.join(latest_dates, "ticker", "left")
        .join(_market_date_ranges(trading_days), "market", "left")
        .transform(with_day_no, "reached", col("newest_date"))
        .transform(with_day_no, "due", least(lit(as_of), "delisted_on"))
        .select("ticker", "newest_date", days_behind.alias("days_behind"))
        .withColumn("status", status)
    )
