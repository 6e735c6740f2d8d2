"""Data quality checks on stored bars for issues that the quality gate does not cover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    exists,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    stddev_samp,
)

from barmill.functions.frames import window_by_date
from barmill.functions.numbers import finite_or_null
from barmill.functions.text import first_matching_label
from barmill.indicators.series import filter_bars_with_close, daily_returns
from barmill.operators.spells import find_streaks
from barmill.schemas import KEY, PRICES, VALUES

# Number of preceding rows in the baseline window, and the minimum number of returns required in it.
_BASELINE_ROWS = 30
_MIN_BASELINE_RETURNS = 20

# Skip flat baselines, against which any price move would be flagged as a spike.
_MIN_VOLATILITY = 1e-6


def consistency_report(prices: DataFrame) -> DataFrame:
    """Count the incomplete and internally inconsistent bars of each ticker."""

    def is_out_of_range(name: str) -> Column:
        return (col(name) < col("low")) | (col(name) > col("high"))

    is_incomplete = greatest(*(isnull(name) for name in VALUES))
    return prices.groupBy("ticker").agg(
        count("*").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count_if(is_incomplete).alias("incomplete"),
        count_if(col("high") < col("low")).alias("high_below_low"),
        count_if(is_out_of_range("open")).alias("open_outside"),
        count_if(is_out_of_range("close")).alias("close_outside"),
        count_if(least(*PRICES) <= 0).alias("nonpositive_prices"),
        count_if(col("volume") == 0).alias("zero_volumes"),
    )


def find_stale_streaks(prices: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find streaks of at least ``min_bars`` identical closes, counting the bars with volume."""
    traded_count = count_if(col("volume") > 0).cast("int")
    return (
        find_streaks(
            filter_bars_with_close(prices),
            ["ticker"],
            "close",
            traded_bars=traded_count,
        )
        .filter(col("bars") >= min_bars)
        .select(
            "ticker",
            "start_date",
            "end_date",
            "bars",
            "close",
            "traded_bars",
            "ongoing",
        )
    )


def detect_spikes(
    prices: DataFrame, actions: DataFrame, num_stddevs: float = 5.0
) -> DataFrame:
    """Find returns beyond ``num_stddevs`` times the trailing volatility and label the likely cause.

    The cause is 'split' if a split took effect since the previous bar, 'reverted' for a bad print
    where the next close is back within 10% of the previous close, and 'unexplained' otherwise.
    """
    window = window_by_date("ticker")
    baseline_window = window.rowsBetween(-_BASELINE_ROWS, -1)
    volatility = col("prior_volatility")
    previous_close = col("previous")
    spikes = (
        daily_returns(prices)
        .withColumns(
            {
                "prior_volatility": stddev_samp("daily_return").over(baseline_window),
                "prior_returns": col("bar_no") - 2,
                "previous_date": lag("date").over(window),
                "next_close": lead("close").over(window),
            }
        )
        .filter(
            (col("prior_returns") >= _MIN_BASELINE_RETURNS)
            & (volatility > _MIN_VOLATILITY)
        )
        .filter(F.abs("daily_return") > num_stddevs * volatility)
    )
    # collect_set deduplicates repeated notices, so the array size is bounded by the calendar.
    splits = (
        actions.filter((col("kind") == "split") & (finite_or_null("amount") > 0))
        .groupBy("ticker")
        .agg(collect_set("ex_date").alias("split_dates"))
    )
    cause = first_matching_label(
        {
            "split": exists(
                "split_dates",
                lambda day: (day > col("previous_date")) & (day <= col("date")),
            ),
            "reverted": 10 * F.abs(col("next_close") - previous_close)
            <= previous_close,
            "unexplained": lit(True),
        }
    )
    spikes_with_splits = spikes.join(splits, "ticker", "left")
    return spikes_with_splits.select(
        *KEY, "daily_return", "prior_volatility", cause.alias("cause")
    )
