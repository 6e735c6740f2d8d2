"""Point-in-time and limited-lookback metrics, computed from partial price history."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    lead,
    lit,
    row_number,
    sequence,
    stddev_samp,
    unix_date,
    when,
)

from barmill.functions.dates import utc_timestamp_literal
from barmill.functions.frames import window_by_date, trailing_window
from barmill.functions.rules import filter_valid_bars
from barmill.indicators.metrics import latest_metrics, with_metrics
from barmill.indicators.rsi import RSI_LENGTH, gain, loss, rsi_decay, compute_rsi
from barmill.indicators.series import (
    filter_bars_with_close,
    relative_change,
    rolling_mean_price,
    with_series_columns,
)
from barmill.operators.merge import latest_per_key
from barmill.schemas import DELIVERY_ORDER, KEY, SORT_KEY
from barmill.windows import LOOKBACK_DAYS, RunWindow

_AUDITED_METRICS = ("ma30", "rsi14", "volatility")

# Histories are partitioned into buckets ("eras") of this many days so RSI weights cannot overflow.
_ERA_DAYS = 4096

# Frame size of the published moving average and volatility. A longer lookback changes neither.
_FRAME_ROWS = 30


def compute_metrics_as_of(
    prices: DataFrame, feed: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute each ticker's latest metrics from the data stored or fetched by ``cutoff``.

    Stored rows with a null ``ingested_at`` are included. The latest valid feed record overrides a
    stored close.
    """
    cutoff_ts = utc_timestamp_literal(cutoff)
    stored_df = (
        filter_bars_with_close(prices)
        .filter(col("ingested_at").isNull() | (col("ingested_at") <= cutoff_ts))
        .select(*KEY, col("close").cast("double"))
    )
    fetched_df = filter_valid_bars(feed).filter(col("fetched_at") <= cutoff_ts)
    combined_df = stored_df.unionByName(
        fetched_df.select(*KEY, "close", *DELIVERY_ORDER), allowMissingColumns=True
    )
    return latest_metrics(
        latest_per_key(combined_df, SORT_KEY, DELIVERY_ORDER).select(*KEY, "close")
    )


def audit_warmup(prices: DataFrame, run_window: RunWindow) -> DataFrame:
    """Return window-only and full-history metrics for each bar in ``run_window``.

    A run that reads only its own window overwrites the full-history values with window-only ones.
    """
    history_df = (
        filter_bars_with_close(prices)
        .filter(col("date") < run_window.end)
        .select(*KEY, "close")
    )
    full_history_cols = [col(name).alias(f"{name}_full") for name in _AUDITED_METRICS]
    window_df = (
        with_metrics(history_df)
        .filter(run_window.covers())
        .select(*KEY, "close", *full_history_cols)
    )
    window_row = row_number().over(window_by_date("ticker"))
    return with_metrics(window_df.withColumn("window_row", window_row)).select(
        *KEY,
        "window_row",
        *(col(name).alias(f"{name}_window") for name in _AUDITED_METRICS),
        *(f"{name}_full" for name in _AUDITED_METRICS),
    )


def compute_as_published_metrics(prices: DataFrame) -> DataFrame:
    """Compute the metrics that a daily run would have published on each stored bar's date.

    A daily run reads only its lookback window. To avoid duplicating each bar for the 61 runs that
    read it, each row holds the change to the *next* row: a range frame ending on the previous day
    then covers exactly the changes in the run's window. Only the last bars of each era are
    duplicated, as lookback for the next era.
    """
    keys = ("ticker", "era")
    day = col("day")
    close = col("close").cast("double")
    current_era, last_era = (
        floor((day + offset) / _ERA_DAYS) for offset in (0, LOOKBACK_DAYS)
    )
    bucketed_df = (
        filter_bars_with_close(prices)
        .withColumn("day", unix_date("date"))
        .withColumn("era", explode(sequence(current_era, last_era)))
    )
    window = window_by_date(*keys)
    series_df = with_series_columns(bucketed_df, keys=keys).withColumns(
        {
            "next_close": lead(close).over(window),
            "ma30": rolling_mean_price(_FRAME_ROWS, keys),
            "volatility": stddev_samp("daily_return").over(
                trailing_window(window, _FRAME_ROWS)
            ),
        }
    )

    lookback = Window.partitionBy(*keys).orderBy("day").rangeBetween(-LOOKBACK_DAYS, -1)
    weighted_change = (col("next_close") - close) * F.pow(
        rsi_decay(RSI_LENGTH), -col("bar_no")
    )
    seed = (RSI_LENGTH - 1) * col("first_change")
    stats_df = series_df.withColumns(
        {
            "window_rows": (count("*").over(lookback) + 1).cast("int"),
            "closes": coalesce(F.sum(close).over(lookback), lit(0.0)) + close,
            "deviation": stddev_samp(relative_change(col("next_close"), close)).over(
                lookback
            ),
            "first_change": first(weighted_change).over(lookback),
            "gains": F.sum(gain(weighted_change)).over(lookback),
            "losses": F.sum(loss(weighted_change)).over(lookback),
        }
    )
    row_count = col("window_rows")
    has_full_frame = row_count > _FRAME_ROWS
    rsi = compute_rsi(col("gains") + gain(seed), col("losses") + loss(seed))
    return stats_df.filter(col("era") == current_era).select(
        *KEY,
        row_count,
        when(has_full_frame, col("ma30"))
        .otherwise(col("closes") / row_count)
        .alias("ma30"),
        when(has_full_frame, col("volatility"))
        .otherwise(col("deviation"))
        .alias("volatility"),
        when(row_count > RSI_LENGTH, rsi).alias("rsi14"),
    )
