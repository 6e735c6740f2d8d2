"""Cross-sectional analytics: top movers, rankings, market breadth and sector aggregates.

Each query applies per-ticker windows and then aggregates by date. Running totals are computed
last, over one row per date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping,
    lag,
    least,
    lit,
    percentile_approx,
    product,
    row_number,
    stddev_samp,
    trunc,
    when,
)

from barmill.functions.frames import window_by_date, expanding_window, trailing_window
from barmill.functions.numbers import round_half_up
from barmill.indicators.series import (
    daily_returns,
    get_plausible_returns,
    rolling_tick_sum,
    to_ticks,
)
from barmill.operators.slices import ROWS_PER_BUCKET, with_rank
from barmill.schemas import KEY
from barmill.session import checkpoint

# Round to this many decimals before ranking so that floating-point noise does not break ties.
_RETURN_DECIMALS = 10
_VOLATILITY_DECIMALS = 8

# A quantile's rank error is at most the number of returns divided by this value.
_QUANTILE_ACCURACY = 5_000


def _with_listing_columns(
    rows: DataFrame, listings: DataFrame, *columns: str
) -> DataFrame:
    """Left-join listing ``columns``, filling in 'unknown' for nulls and unlisted tickers."""
    joined = rows.join(listings.select("ticker", *columns), "ticker", "left")
    return joined.fillna("unknown", list(columns))


def get_top_movers(prices: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers, breaking ties by ascending ticker.

    Spark applies the limit in each task before the shuffle, so a full day is never shuffled to
    one partition.
    """
    daily_return = col("daily_return")
    rank_window = Window.partitionBy("date", "side").orderBy(desc("size"), "ticker")
    return (
        daily_returns(prices)
        .filter(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("size", round_half_up("abs(daily_return)", _RETURN_DECIMALS))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("date", "side", "place", "ticker", "daily_return", "close", "volume")
    )


def rank_by_volatility(
    prices: DataFrame, window_size: int = 30, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Rank tickers with a full window of returns by ascending volatility per day; ties share a rank."""
    volatility = stddev_samp("daily_return").over(
        trailing_window(window_by_date("ticker"), window_size)
    )
    volatilities = checkpoint(
        daily_returns(prices)
        .withColumn("volatility", volatility)
        .filter(col("bar_no") > window_size)
        .select(*KEY, "volatility")
    ).withColumn("level", round_half_up("volatility", _VOLATILITY_DECIMALS))
    percentile = (col("place") - 1) / greatest(col("group_rows") - 1, lit(1))
    ranked = with_rank(volatilities, ["date"], "level", "ticker", rows_per_bucket)
    return ranked.select(*KEY, "volatility", "place", percentile.alias("percentile"))


def estimate_return_quantiles(
    prices: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Compute each day's return count and approximate quantiles from one mergeable sketch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    daily_stats = (
        daily_returns(prices)
        .filter(col("daily_return").isNotNull())
        .groupBy("date")
        .agg(
            count("*").alias("returns"),
            percentile_approx("daily_return", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantile_exprs = (
        f"quantiles[{i}] AS p{percentile:02d}"
        for i, percentile in enumerate(percentiles)
    )
    return daily_stats.selectExpr("date", "returns", *quantile_exprs)


def compute_market_breadth(
    prices: DataFrame, listings: DataFrame, window_size: int = 30
) -> DataFrame:
    """Count advancers, decliners and tickers above their moving average per market and day."""
    close = col("close")
    previous = col("previous")
    is_above_average = to_ticks("close") * least(
        "bar_no", lit(window_size)
    ) > rolling_tick_sum(window_size)
    net_advances = col("advancers") - col("decliners")
    return (
        daily_returns(prices)
        .withColumn("is_above", is_above_average)
        .filter(previous.isNotNull())
        .transform(_with_listing_columns, listings, "market")
        .groupBy("market", "date")
        .agg(
            count_if(close > previous).alias("advancers"),
            count_if(close < previous).alias("decliners"),
            count_if(close == previous).alias("unchanged"),
            count_if("is_above").alias(f"above_ma{window_size}"),
        )
        .withColumn(
            "advance_line",
            F.sum(net_advances).over(expanding_window(window_by_date("market"))),
        )
    )


def compute_monthly_rollup(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate monthly returns and turnover by market and sector, with subtotals and a total.

    A ticker has one market and one sector, so counting its first bar of the month counts distinct
    tickers at every level without a distinct aggregation.
    """
    month = trunc("date", "month")
    is_first_in_month = ~month.eqNullSafe(lag(month).over(window_by_date("ticker")))
    turnover = col("close").cast("double") * greatest("volume", lit(0))
    group_keys = ["month", "market", "sector"]
    level = lit(["sector", "market", "total"])[grouping("market") + grouping("sector")]
    measures = {
        "bars": count("*"),
        "tickers": count_if("is_first"),
        "turnover": F.sum(turnover),
        "mean_return": avg("daily_return"),
        "return_sd": stddev_samp("daily_return"),
    }
    return (
        daily_returns(prices)
        .withColumns({"month": month, "is_first": is_first_in_month})
        .transform(_with_listing_columns, listings, "market", "sector")
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .fillna("all", ["market", "sector"])
        .select("level", *group_keys, *measures)
    )


def compute_value_weighted_index(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute a daily index per sector with base 100, weighted by market cap at the previous close."""
    constituents = listings.filter(col("sector").isNotNull() & (col("shares") > 0))
    weight = col("shares") * col("previous").cast("double")
    cumulative_growth = product(1 + col("index_return")).over(
        expanding_window(window_by_date("sector"))
    )
    return (
        get_plausible_returns(prices)
        .join(constituents, "ticker")
        .groupBy("sector", "date")
        .agg(
            count("*").alias("members"),
            (F.sum(weight * col("daily_return")) / F.sum(weight)).alias("index_return"),
        )
        .withColumn("index_level", 100 * cumulative_growth)
    )
