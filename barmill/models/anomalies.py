"""Anomaly scores for incoming bars, based on their deviation from the ticker's history.

Each bar has five features. Their median and interdecile spread are estimated per ticker from the
stored history; both statistics are robust to the bad prints it already contains. Tickers with
insufficient history fall back to the median profile across tickers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    max_by,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    when,
)

from barmill.functions.frames import window_by_date
from barmill.functions.rules import (
    is_valid_bar,
    build_violation_conditions,
    with_finite_prices,
)
from barmill.functions.text import first_matching_label
from barmill.indicators.series import filter_bars_with_close
from barmill.operators.merge import lookup_join
from barmill.schemas import DELIVERY_ORDER, KEY
from barmill.session import checkpoint

# Lower bound on each feature's spread, so a flat history does not make every move an outlier.
MIN_SPREADS = {
    "move_against_peers": 0.01,
    "open_to_close": 0.01,
    "range": 0.01,
    "outside_range": 0.0005,
    "volume": 0.25,
}

# In a normal distribution, the 10th and 90th percentiles are 2.563 standard deviations apart.
_QUANTILES = [0.1, 0.5, 0.9]
_INTERDECILE_RANGE_SIGMAS = 2.563

# Zero and negative prices are clipped to this value, making them extreme outliers on a log scale.
_MIN_PRICE = 1e-6

_OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")


def score_bars(
    prices: DataFrame, feed: DataFrame, threshold: float = 8.0, min_history: int = 30
) -> DataFrame:
    """Return an anomaly ``score`` and the top contributing feature for every feed row.

    Rows that are later corrected are included. The score is the Euclidean norm of the bar's robust
    z-scores; missing features contribute 0. ``fault`` is the first row-level validation check that
    fails, and marks the row ``suspect`` regardless of its score. The score is null if the date,
    ticker or close is missing.
    """
    history = filter_bars_with_close(prices).select(
        *KEY, *(col(name).cast("double") for name in _OHLCV_COLUMNS)
    )
    incoming = with_finite_prices(feed).withColumn(
        "fault", first_matching_label(build_violation_conditions())
    )
    baselines = checkpoint(_compute_baselines(history, incoming))
    profiles = checkpoint(
        _build_feature_profiles(
            _with_features(history.join(baselines, list(KEY))), min_history
        )
    )
    median_profile = profiles.agg(
        *(percentile_approx(name, 0.5).alias(name) for name in profiles.columns[1:])
    ).first()

    def get_profile_stat(name: str) -> Column:
        """Fill nulls from the median profile, except volume level, which varies too much by ticker."""
        return coalesce(
            name, lit(None if name == "volume_centre" else median_profile[name])
        )

    def abs_z_score(name: str) -> Column:
        z_score = (col(name) - get_profile_stat(f"{name}_centre")) / get_profile_stat(
            f"{name}_spread"
        )
        return coalesce(F.abs(z_score), lit(0.0))

    z_scores = {name: abs_z_score(name) for name in MIN_SPREADS}
    top_feature = greatest(
        *(struct(col(n).alias("z"), lit(n).alias("name")) for n in z_scores)
    )
    is_scorable = isnotnull("date") & isnotnull("ticker") & isnotnull("close")
    features = _with_features(
        lookup_join(incoming, baselines, KEY, spread_by=["bar_id"], how="left")
    )
    return (
        lookup_join(features, profiles, ["ticker"], spread_by=["bar_id"], how="left")
        .withColumns(z_scores)
        .select(
            "bar_id",
            *KEY,
            when(is_scorable, sqrt(sum(col(name) ** 2 for name in z_scores))).alias(
                "score"
            ),
            when(is_scorable & (top_feature["z"] > 0), top_feature["name"]).alias(
                "main_feature"
            ),
            "fault",
        )
        .withColumn("suspect", isnotnull("fault") | (col("score") > threshold))
    )


def _log_price(price_col: str) -> Column:
    return when(isnotnull(price_col), log(greatest(price_col, lit(_MIN_PRICE))))


def _compute_baselines(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the ``expected`` log close per key, assuming the day's median return across tickers.

    Returns are measured from the median of the previous three dates' latest valid closes, so a
    single bad print does not make the next valid bar look anomalous too. The daily medians have
    one row per date, so they are broadcast.
    """
    validated = incoming.withColumn("close", when(is_valid_bar(), col("close")))
    latest_close = max_by("close", when(isnotnull("close"), struct(*DELIVERY_ORDER)))
    lagged_closes = (
        expr(f"lag(close, {n}) IGNORE NULLS").over(window_by_date("ticker"))
        for n in (1, 2, 3)
    )
    daily_closes = checkpoint(
        validated.unionByName(history.select(*KEY, "close"), allowMissingColumns=True)
        .dropna(subset=list(KEY))
        .groupBy(*KEY)
        .agg(latest_close.alias("close"))
        .withColumn("earlier", sort_array(array_compact(array(*lagged_closes))))
        .selectExpr(*KEY, "close", "get(earlier, int(size(earlier) / 2)) AS base")
    )
    peer_move = percentile_approx(_log_price("close") - _log_price("base"), 0.5).alias(
        "peer_move"
    )
    expected = _log_price("base") + coalesce("peer_move", lit(0.0))
    daily_medians = broadcast(checkpoint(daily_closes.groupBy("date").agg(peer_move)))
    return daily_closes.join(daily_medians, "date").select(
        *KEY, expected.alias("expected")
    )


def _with_features(bars: DataFrame) -> DataFrame:
    ordered_pairs = [
        ("low", "open"),
        ("low", "close"),
        ("open", "high"),
        ("close", "high"),
    ]
    range_violations = (
        _log_price(lower) - _log_price(higher) for lower, higher in ordered_pairs
    )
    return bars.withColumns(
        {
            "move_against_peers": _log_price("close") - col("expected"),
            "open_to_close": _log_price("close") - _log_price("open"),
            "range": _log_price("high") - _log_price("low"),
            "outside_range": greatest(*range_violations, lit(0.0)),
            "volume": log("volume"),
        }
    )


def _build_feature_profiles(history: DataFrame, min_history: int) -> DataFrame:
    """Compute each feature's median and spread for tickers with at least ``min_history`` bars."""
    agg_exprs = []
    for name, min_spread in MIN_SPREADS.items():
        quantiles = percentile_approx(name, _QUANTILES)
        spread = greatest(
            (quantiles[2] - quantiles[0]) / _INTERDECILE_RANGE_SIGMAS, lit(min_spread)
        )
        agg_exprs += [
            quantiles[1].alias(f"{name}_centre"),
            spread.alias(f"{name}_spread"),
        ]
    profiles = history.groupBy("ticker").agg(count("*").alias("bars"), *agg_exprs)
    return profiles.filter(col("bars") >= min_history).drop("bars")
