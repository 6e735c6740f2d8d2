"""The five mart metrics: two moving averages, RSI, daily return and volatility."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    stddev_samp,
    when,
)

from barmill.functions.frames import window_by_date, trailing_window, whole
from barmill.indicators.rsi import (
    CARRYOVER_COLUMNS,
    RSI_LENGTH,
    RsiSeed,
    smoothing_contributions,
    rsi_decay,
    compute_rsi,
    with_rsi,
)
from barmill.indicators.series import (
    TICKER_KEYS,
    filter_bars_with_close,
    is_stored,
    rolling_mean_price,
    with_series_columns,
)
from barmill.schemas import METRIC_COLUMNS

AVERAGE_LENGTHS = (7, 30)
VOLATILITY_LENGTH = 30

# Number of bars needed by the mart's longest window frame.
TAIL_BARS = max(*AVERAGE_LENGTHS, VOLATILITY_LENGTH + 1)


@dataclass(frozen=True)
class MetricSettings:
    """Price column and window lengths, in rows. The defaults match the mart."""

    price: str = "close"
    average_lengths: tuple[int, ...] = AVERAGE_LENGTHS
    volatility_length: int = VOLATILITY_LENGTH
    rsi_length: int = RSI_LENGTH
    rsi_seed: RsiSeed = RsiSeed.RECURSIVE

    def __post_init__(self) -> None:
        if min((*self.average_lengths, self.volatility_length, self.rsi_length)) < 2:
            raise ValueError("every length must be at least 2")


MART_SETTINGS = MetricSettings()


def with_metrics(
    bars: DataFrame,
    settings: MetricSettings = MART_SETTINGS,
    keys: Sequence[str] = TICKER_KEYS,
) -> DataFrame:
    """Add ``ma<n>``, ``daily_return``, ``volatility`` and ``rsi<n>`` to every row, in one shuffle.

    Window frames count rows, not days, and may be partial. Volatility is the sample standard
    deviation of the returns, not annualised. Missing prices are skipped, never filled. ``keys``
    identify a series, and dates must be unique within each series.
    """
    window = window_by_date(*keys)

    def moving_average(length: int) -> Column:
        """Average doubles per frame, as one huge price would ruin a running total's precision."""
        if is_stored(bars, settings.price):
            return rolling_mean_price(length, keys)
        return avg(col(settings.price).cast("double")).over(
            trailing_window(window, length)
        )

    volatility_window = trailing_window(window, settings.volatility_length)
    rolling_cols = {
        f"ma{length}": moving_average(length) for length in settings.average_lengths
    }
    rolling_cols["volatility"] = stddev_samp("daily_return").over(volatility_window)
    rsi_seeds = {f"rsi{settings.rsi_length}": RsiSeed(settings.rsi_seed)}
    series_df = with_series_columns(bars, settings.price, keys).withColumns(
        rolling_cols
    )
    metric_names = [*rolling_cols, *rsi_seeds, "daily_return"]
    return with_rsi(series_df, rsi_seeds, settings.rsi_length, keys).select(
        *bars.columns, *metric_names
    )


def compute_metrics(bars: DataFrame) -> DataFrame:
    """Compute the unrounded mart columns for every bar that has a close."""
    return with_metrics(
        filter_bars_with_close(bars).select("date", "ticker", "close")
    ).select(*METRIC_COLUMNS)


def latest_metrics(bars: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each ticker's latest ``compute_metrics`` row, with its bar count and ``aggregates``.

    Metrics for earlier rows are never computed: each window frame becomes a filter in a single
    aggregation. ``aggregates`` may use the columns of ``bars`` and the ticker's ``last_date``.
    """
    last_date = F.max("date").over(whole(window_by_date("ticker")))
    series_df = with_series_columns(
        filter_bars_with_close(bars).withColumn("last_date", last_date)
    )
    close = col("close").cast("double")
    rows_from_end = col("series_rows") - col("bar_no")

    def keep_last_n(value: Column, n: int) -> Column:
        return when(rows_from_end < n, value)

    rsi = compute_rsi(*map(F.sum, _decayed_gains_and_losses(series_df)))
    return series_df.groupBy("ticker").agg(
        count("*").alias("bars"),
        F.max("date").alias("date"),
        max_by("close", "date").alias("close"),
        *(
            avg(keep_last_n(close, length)).alias(f"ma{length}")
            for length in AVERAGE_LENGTHS
        ),
        when(count("*") > RSI_LENGTH, rsi).alias(f"rsi{RSI_LENGTH}"),
        max_by("daily_return", "date").alias("daily_return"),
        stddev_samp(keep_last_n(col("daily_return"), VOLATILITY_LENGTH)).alias(
            "volatility"
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def summarise_history(closes: DataFrame) -> DataFrame:
    """Compact each ticker's history to its last ``TAIL_BARS`` closes plus RSI state.

    ``with_metrics`` gives the same values for later rows from this summary as from the full
    history. If the history was truncated, the last row holds the smoothed RSI sums in
    ``CARRYOVER_COLUMNS`` and the other rows hold zero. ``closes`` may itself start with a summary.
    """
    series_df = with_series_columns(closes)
    rows_from_end = col("series_rows") - col("bar_no")
    was_truncated = (
        isnotnull(CARRYOVER_COLUMNS[0])
        if CARRYOVER_COLUMNS[0] in closes.columns
        else lit(False)
    )
    is_truncated = was_truncated | (col("series_rows") > TAIL_BARS)
    sums = (
        F.sum(term).over(whole(window_by_date("ticker")))
        for term in _decayed_gains_and_losses(series_df)
    )
    carryover = (
        when(is_truncated, when(rows_from_end == 0, total).otherwise(0.0))
        for total in sums
    )
    tail_df = series_df.withColumns(dict(zip(CARRYOVER_COLUMNS, carryover))).filter(
        rows_from_end < TAIL_BARS
    )
    return tail_df.select("date", "ticker", "close", *CARRYOVER_COLUMNS)


def _decayed_gains_and_losses(series_df: DataFrame) -> list[Column]:
    """Return each row's gain and loss, decayed to the last row of its series."""
    decay_weight = F.pow(rsi_decay(RSI_LENGTH), col("series_rows") - col("bar_no"))
    terms = smoothing_contributions(
        series_df, RsiSeed.RECURSIVE, col("bar_no") - 1, RSI_LENGTH
    )
    return [decay_weight * term for term in terms]
