"""Indicator jobs that read their input tables from a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barmill.indicators import extended, hindsight
from barmill.indicators.metrics import MetricSettings, compute_metrics, with_metrics
from barmill.indicators.rsi import RsiSeed, with_rsi
from barmill.indicators.series import filter_bars_with_close, with_series_columns
from barmill.schemas import KEY
from barmill.sources.tables import read_histories, read_tables
from barmill.windows import RunWindow

LONG_TERM_SETTINGS = MetricSettings(
    price="adj_close", average_lengths=(50, 200), volatility_length=60, rsi_length=9
)


def compute_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7- and 30-bar moving averages, RSI, daily return and volatility per stored close."""
    return compute_metrics(read_histories(spark, data_dir))


def rsi_seed_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI with each seeding method, to identify the one a consumer's charts use."""
    seeds = {f"rsi_{seed}": seed for seed in RsiSeed}
    bars = filter_bars_with_close(read_histories(spark, data_dir))
    return with_rsi(with_series_columns(bars), seeds).select(*KEY, *seeds)


def indicators_custom_windows(
    spark: SparkSession, data_dir: str, settings: MetricSettings = LONG_TERM_SETTINGS
) -> DataFrame:
    """Compute metrics with custom window lengths and price column, keeping null-price rows."""
    prices = read_histories(spark, data_dir).select(*KEY, settings.price)
    return with_metrics(prices, settings).selectExpr(
        *KEY,
        *(f"ma{length}" for length in settings.average_lengths),
        "daily_return",
        f"volatility AS volatility{settings.volatility_length}",
        f"rsi{settings.rsi_length}",
    )


def macd_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs, MACD line, signal line and histogram."""
    return extended.macd(read_histories(spark, data_dir))


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger Bands at two standard deviations, and the 14-bar ATR."""
    return extended.compute_bollinger_bands_and_atr(read_histories(spark, data_dir))


def volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-bar volume-weighted close, relative volume and on-balance volume."""
    return extended.compute_volume_indicators(read_histories(spark, data_dir))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to weekly and monthly bars with period-over-period returns."""
    return extended.resample(read_histories(spark, data_dir))


def point_in_time_metrics(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 6, 16)
) -> DataFrame:
    """Compute each ticker's latest metrics from the data available at ``cutoff``."""
    prices, feed = read_tables(spark, data_dir, "stock_prices", "bar_feed")
    return hindsight.compute_metrics_as_of(prices, feed, cutoff)


def warmup_overwrite_audit(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 5, 29)
) -> DataFrame:
    """Compare one daily window's metrics with the full-history values they would overwrite."""
    prices = read_histories(spark, data_dir)
    return hindsight.audit_warmup(prices, RunWindow.daily(run_date))


def as_published_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics that each past daily run would have published for its run date."""
    return hindsight.compute_as_published_metrics(read_histories(spark, data_dir))
