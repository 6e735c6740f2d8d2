"""Portfolio analytics for each run's watchlist. Repeated watchlists are processed only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    sha2,
    size,
    sort_array,
    to_json,
    unhex,
    when,
)

from barmill.functions.frames import window_by_date
from barmill.operators.merge import salted_join
from barmill.session import checkpoint

# Estimated row count of one ticker's or portfolio's time series.
_SERIES_ROWS = 500

# Tolerance that prevents floating-point noise from counting as a VaR breach.
_EPSILON = 1e-9


def build_watchlists(requests: DataFrame) -> DataFrame:
    """Return each run's distinct ``tickers`` and a ``group`` hash key shared by identical sets."""
    tickers = sort_array(array_distinct(array_compact("tickers")))
    return (
        requests.select("run_id", tickers.alias("tickers"))
        .filter(size("tickers") > 0)
        .withColumn("group", unhex(sha2(to_json("tickers"), 256)))
    )


def explode_watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Explode the output of ``build_watchlists`` into one row per ``group`` and ``ticker``."""
    distinct_watchlists = watchlists.select("group", "tickers").distinct()
    return distinct_watchlists.select("group", explode("tickers").alias("ticker"))


def value_at_risk(
    requests: DataFrame,
    returns: DataFrame,
    lookback_days: int = 100,
    tail_size: int = 5,
) -> DataFrame:
    """Compute daily historical VaR from the equally weighted ``total_return`` of each watchlist.

    ``value_at_risk`` is the smallest of the ``tail_size`` largest losses in the preceding
    ``lookback_days``, and ``expected_shortfall`` is their mean. ``breach`` flags days whose loss
    exceeds the VaR. All three are null until the lookback window is full.
    """
    watchlists = checkpoint(build_watchlists(requests))
    returns = returns.select("ticker", "date", "total_return").dropna(
        subset="total_return"
    )
    prior_returns = collect_list("portfolio_return").over(
        window_by_date("group").rowsBetween(-lookback_days, -1)
    )
    has_full_window = size("earlier") == lookback_days
    daily_risk = (
        salted_join(
            explode_watchlist_members(watchlists),
            returns,
            ["ticker"],
            ["group"],
            weight=_SERIES_ROWS,
        )
        .groupBy("group", "date")
        .agg(
            count("*").cast("int").alias("members"),
            avg("total_return").alias("portfolio_return"),
        )
        .withColumn("earlier", prior_returns)
        .withColumn(
            "worst", when(has_full_window, F.slice(sort_array("earlier"), 1, tail_size))
        )
        .withColumn("value_at_risk", 0 - array_max("worst"))
        .withColumn(
            "expected_shortfall",
            expr(f"reduce(worst, 0D, (s, r) -> s - r) / {tail_size}"),
        )
        .withColumn(
            "expected_shortfall", greatest("expected_shortfall", "value_at_risk")
        )
        .withColumn(
            "breach", -col("portfolio_return") - col("value_at_risk") > _EPSILON
        )
        .drop("earlier", "worst")
    )
    runs = watchlists.select("group", "run_id")
    return salted_join(
        runs, daily_risk, ["group"], ["run_id"], weight=_SERIES_ROWS
    ).drop("group")
