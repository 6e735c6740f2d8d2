"""Data quality jobs that run on the input tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from barmill.quality import calendar, feed, history, profile
from barmill.schemas import KEY
from barmill.session import new_temp_path
from barmill.sources.tables import read_histories, read_table, read_tables
from barmill.storage.dataset import Dataset


def storage_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that violate the raw table's constraints."""
    return feed.find_storage_violations(read_table(spark, data_dir, "bar_feed"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each batch and flag those with conflicting values."""
    return feed.find_duplicate_keys(read_table(spark, data_dir, "bar_feed"))


def quarantine_bad_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Accept or quarantine each feed row, and return its destination and rejection reasons.

    A single write publishes ``destination=accepted`` and ``destination=quarantine`` atomically to
    ``output``, replacing any previous output. Row values are unchanged.
    """
    output = output or new_temp_path(spark, "quarantine")
    destination = when(isnull("reasons"), "accepted").otherwise("quarantine")
    validated = feed.with_rejection_reasons(read_table(spark, data_dir, "bar_feed"))
    routed = validated.withColumn("destination", destination)
    written = Dataset(spark, output).replace(routed, "destination")
    return written.select("bar_id", "run_id", *KEY, "destination", "reasons")


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each listed ticker's stored history."""
    return calendar.find_gaps(
        *read_tables(spark, data_dir, "stock_prices", "listings", "trading_days")
    )


def fill_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each listed ticker's history so that every trading day has a close."""
    tables = read_tables(spark, data_dir, "stock_prices", "listings", "trading_days")
    return calendar.fill_gaps(*tables)


def ticker_freshness(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 6, 30)
) -> DataFrame:
    """Measure each listed ticker's data lag to detect tickers that runs repeatedly skip."""
    tables = read_tables(
        spark, data_dir, "stock_prices", "bar_feed", "listings", "trading_days"
    )
    return calendar.measure_freshness(*tables, as_of)


def bar_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per ticker, the inconsistencies in the raw table that validation did not reject."""
    return history.consistency_report(read_table(spark, data_dir, "stock_prices"))


def stale_price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of five or more identical closes, a sign of a suspension or a stale feed."""
    return history.find_stale_streaks(read_histories(spark, data_dir))


def price_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag returns beyond five times recent volatility, distinguishing splits from bad prints."""
    actions = read_table(spark, data_dir, "corporate_actions")
    return history.detect_spikes(read_histories(spark, data_dir), actions)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative counts of distinct delivered bars, for sizing upserts."""
    return profile.estimate_distinct_keys(read_table(spark, data_dir, "bar_feed"))


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tickers (heavy hitters) in the feed."""
    return profile.find_frequent_tickers(read_table(spark, data_dir, "bar_feed"))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six value columns by day to detect drift in the vendor's data."""
    return profile.profile_values(read_table(spark, data_dir, "bar_feed"))
