"""Indicators beyond the five mart metrics: MACD, price bands, volume measures and resampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from barmill.functions.frames import window_by_date, expanding_window, trailing_window
from barmill.indicators.series import (
    TICKER_KEYS,
    filter_bars_with_close,
    relative_change,
)
from barmill.operators.smoothing import with_decayed_sums
from barmill.schemas import KEY

# Sums of 64-bit volumes can exceed 64 bits.
_VOLUME_SUM_TYPE = "decimal(38,0)"


def macd(
    prices: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line, signal line and histogram."""
    ema_lengths = {f"ema{fast}": fast, f"ema{slow}": slow}
    return (
        filter_bars_with_close(prices)
        .withColumn("bar_no", row_number().over(window_by_date("ticker")))
        .transform(_with_exponential_averages, col("close").cast("double"), ema_lengths)
        .withColumn("macd", col(f"ema{fast}") - col(f"ema{slow}"))
        .transform(_with_exponential_averages, col("macd"), {"macd_signal": signal})
        .select(*KEY, *ema_lengths, "macd", "macd_signal")
        .withColumn("histogram", col("macd") - col("macd_signal"))
    )


def _with_exponential_averages(
    rows: DataFrame, value: Column, lengths: dict[str, int]
) -> DataFrame:
    """Add EMA columns seeded with the first value, using a smoothing factor of 2/(n+1).

    Each EMA is computed as the value minus the decayed sum of its changes, so a constant series
    stays exactly constant.
    """
    changes = rows.withColumn(
        "_change", value - lag(value).over(window_by_date("ticker"))
    )
    decays = {name: (length - 1) / (length + 1) for name, length in lengths.items()}
    terms = {name: (col("_change") * decay, decay) for name, decay in decays.items()}
    decayed_df = with_decayed_sums(changes, terms, "bar_no", TICKER_KEYS)
    return decayed_df.withColumns({name: value - col(name) for name in lengths}).drop(
        "_change"
    )


def compute_bollinger_bands_and_atr(
    prices: DataFrame, length: int = 20, num_std: float = 2.0, atr_length: int = 14
) -> DataFrame:
    """Compute Bollinger Bands (using sample standard deviation) and the average true range.

    True range is null if the high or low is missing, or the high is below the low.
    """
    window = window_by_date("ticker")
    frame = trailing_window(window, length)
    high = col("high")
    low = col("low")
    close = col("close").cast("double")
    prev_close = lag("close").over(window)
    true_range = when(high >= low, greatest(high, prev_close) - least(low, prev_close))
    stats_df = filter_bars_with_close(prices).select(
        *KEY,
        avg(close).over(frame).alias("middle"),
        (num_std * stddev_samp(close).over(frame)).alias("width"),
        true_range.cast("double").alias("true_range"),
    )
    return stats_df.select(
        *KEY,
        col("middle").alias(f"ma{length}"),
        (col("middle") + col("width")).alias("upper_band"),
        (col("middle") - col("width")).alias("lower_band"),
        "true_range",
        avg("true_range")
        .over(trailing_window(window, atr_length))
        .alias(f"atr{atr_length}"),
    )


def compute_volume_indicators(prices: DataFrame, length: int = 30) -> DataFrame:
    """Compute the volume-weighted close (VWAP), relative volume and on-balance volume.

    Null or negative volume is treated as zero.
    """
    window = window_by_date("ticker")
    frame = trailing_window(window, length)
    close = col("close")
    volume = greatest("volume", lit(0))
    prev_close = lag(close).over(window)
    signed_volume = (
        when(close > prev_close, volume).when(close < prev_close, -volume).otherwise(0)
    )
    volume_df = filter_bars_with_close(prices).select(
        *KEY,
        volume.cast("double").alias("traded"),
        (close.cast("double") * volume).alias("turnover"),
        signed_volume.cast(_VOLUME_SUM_TYPE).alias("flow"),
    )
    vwap = try_divide(F.sum("turnover").over(frame), F.sum("traded").over(frame))
    prior_avg_volume = avg("traded").over(window.rowsBetween(-length, -1))
    return volume_df.select(
        *KEY,
        vwap.alias(f"vwap{length}"),
        try_divide("traded", prior_avg_volume).alias("relative_volume"),
        F.sum("flow").over(expanding_window(window)).alias("obv"),
    )


def resample(
    prices: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Aggregate daily bars by week (starting Monday), month, quarter or year."""
    unknown = set(periods) - {"week", "month", "quarter", "year"}
    if unknown:
        raise ValueError(f"unknown periods: {sorted(unknown)}")
    resampled_df = (
        filter_bars_with_close(prices)
        .withColumn("period", explode(lit(list(periods))))
        .groupBy("ticker", "period", expr("trunc(date, period)").alias("period_start"))
        .agg(
            F.max("date").alias("last_date"),
            min_by("open", when(col("open").isNotNull(), col("date"))).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "date").alias("close"),
            F.sum(col("volume").cast(_VOLUME_SUM_TYPE)).alias("volume"),
            count("*").cast("int").alias("bars"),
        )
    )
    prev_close = lag("close").over(
        Window.partitionBy("ticker", "period").orderBy("period_start")
    )
    return resampled_df.withColumn(
        "period_return", relative_change(col("close"), prev_close)
    )
