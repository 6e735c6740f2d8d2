"""Return comovement: watchlist correlations, correlated groups and all-pairs similarity search."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, nanvl

from barmill.analytics.portfolios import explode_watchlist_members, build_watchlists
from barmill.analytics.risk import BENCHMARK
from barmill.indicators.series import (
    has_nonzero_return,
    get_plausible_returns,
    filter_positive_closes,
    build_return_vectors,
)
from barmill.operators.graphs import connected_components
from barmill.operators.merge import lookup_join
from barmill.operators.vectors import (
    BLOCK_TICKERS,
    Panel,
    compare_within_groups,
    to_panel,
)
from barmill.session import checkpoint, checkpoint_with_count, ship_to_executors

# Below this fraction of the sum of squares, a one-pass variance suffers catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-4

# Target LSH bucket size and minimum number of hash bits per band.
_TICKERS_PER_BUCKET = 128
_MIN_BITS = 4


def compute_watchlist_correlations(
    prices: DataFrame,
    requests: DataFrame,
    min_days: int = 30,
    block_tickers: int = BLOCK_TICKERS,
    threshold: float | None = None,
) -> DataFrame:
    """Correlate the returns of ticker pairs that share a watchlist and at least ``min_days`` dates.

    Watchlists repeat across runs, so they are deduplicated first. Pairs below ``threshold`` are
    filtered inside the kernel and never materialised as rows.
    """
    return compare_within_groups(
        explode_watchlist_members(build_watchlists(requests)),
        checkpoint(build_return_vectors(get_plausible_returns(prices), min_days)),
        partial(_pearson_correlations, min_days=min_days, threshold=threshold),
        {"common_days": "int", "correlation": "double"},
        block_tickers,
    ).withColumn("correlation", nanvl("correlation", lit(None)))


def _pearson_correlations(
    left: Panel, right: Panel, min_days: int, threshold: float | None = None
) -> tuple[np.ndarray, dict]:
    """Compute Pearson correlation over each pair's common days; NaN if either side is constant."""
    common_days = left.present @ right.present.T
    sum_x = left.returns @ right.present.T
    sum_y = left.present @ right.returns.T
    sum_xx = left.returns**2 @ right.present.T
    sum_yy = left.present @ (right.returns**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        m2_x = sum_xx - sum_x**2 / common_days
        m2_y = sum_yy - sum_y**2 / common_days
        comoment = left.returns @ right.returns.T - sum_x * sum_y / common_days
        correlation = comoment / np.sqrt(m2_x * m2_y)

    pair_mask = common_days >= min_days
    is_unstable = (m2_x < _CANCELLATION_TOLERANCE * sum_xx) | (
        m2_y < _CANCELLATION_TOLERANCE * sum_yy
    )
    for i, j in zip(*np.nonzero(pair_mask & is_unstable)):
        overlap_mask = left.present[i] * right.present[j] > 0
        x = left.returns[i, overlap_mask]
        y = right.returns[j, overlap_mask]
        correlation[i, j] = (
            np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else np.nan
        )
    if threshold is not None:
        pair_mask &= correlation >= threshold
    return pair_mask, {
        "common_days": common_days.astype(np.int32),
        "correlation": correlation.clip(-1, 1),
    }


def find_correlated_groups(
    prices: DataFrame,
    requests: DataFrame,
    threshold: float = 0.7,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Assign each priced ticker to its connected component in the correlation graph.

    Edges are watchlist pairs with a correlation of at least ``threshold``. The benchmark gets no
    edges because it correlates with everything and would merge all groups.
    """
    non_benchmark_prices = prices.filter(col("ticker") != benchmark)
    pairs = compute_watchlist_correlations(
        non_benchmark_prices, requests, threshold=threshold
    )
    edges = checkpoint(pairs.select("ticker_a", "ticker_b"))
    components = connected_components(edges).toDF("ticker", "group_ticker")
    group_sizes = components.groupBy("group_ticker").agg(
        (count("*") + 1).alias("group_size")
    )
    degrees = (
        edges.select(explode(array("ticker_a", "ticker_b")).alias("ticker"))
        .groupBy("ticker")
        .agg(count("*").alias("links"))
    )
    tickers = (
        filter_positive_closes(prices)
        .select("ticker")
        .distinct()
        .join(components, "ticker", "left")
        .join(degrees, "ticker", "left")
        .withColumn("group_ticker", coalesce("group_ticker", "ticker"))
    )
    return (
        lookup_join(
            tickers, group_sizes, ["group_ticker"], spread_by=["ticker"], how="left"
        )
        .fillna({"group_size": 1, "links": 0})
        .select("ticker", "group_ticker", "group_size", "links")
    )


def find_similar_pairs(
    returns: DataFrame,
    threshold: float = 0.85,
    min_returns: int = 60,
    false_negative_rate: float = 0.005,
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Find ticker pairs whose returns have a cosine similarity of at least ``threshold``.

    Uses random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002) and computes exact
    similarities only within each bucket. Bits per band grow with the number of tickers, and enough
    bands are used that a pair at the threshold is missed with a probability of at most
    ``false_negative_rate``.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    vectors, num_tickers = checkpoint_with_count(
        build_return_vectors(returns, min_returns).filter(has_nonzero_return())
    )
    num_bits = max(_MIN_BITS, (num_tickers // _TICKERS_PER_BUCKET).bit_length())
    collision_probability = (1 - math.acos(threshold) / math.pi) ** num_bits
    num_bands = math.ceil(
        math.log(false_negative_rate) / math.log1p(-collision_probability)
    )

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_assign_lsh_buckets(batch, num_bands, num_bits) for batch in batches)

    members = checkpoint(
        vectors.mapInArrow(ship_to_executors(hash_vectors), "group long, ticker string")
    )
    kernel = partial(_cosine_similarities, threshold=threshold)
    return compare_within_groups(
        members, vectors, kernel, {"similarity": "double"}, block_tickers
    )


def _assign_lsh_buckets(
    vectors: pa.RecordBatch, num_bands: int, num_bits: int
) -> pa.RecordBatch:
    """Assign each ticker one bucket per band. Hyperplane coordinates are seeded by date."""
    days = np.unique(pc.list_flatten(vectors["days"]).to_numpy())
    hyperplanes = [
        np.random.default_rng(int(day) % 2**32).normal(size=num_bands * num_bits)
        for day in days
    ]
    sign_bits = to_panel(vectors, days).returns @ np.array(hyperplanes) > 0
    buckets = sign_bits.reshape(-1, num_bands, num_bits) @ (
        1 << np.arange(num_bits)
    ) + (np.arange(num_bands) << num_bits)
    tickers = vectors["ticker"].take(np.repeat(np.arange(vectors.num_rows), num_bands))
    return pa.record_batch({"group": buckets.ravel(), "ticker": tickers})


def _cosine_similarities(
    left: Panel, right: Panel, threshold: float
) -> tuple[np.ndarray, dict]:
    norm_products = np.outer(
        *(np.linalg.norm(panel.returns, axis=1) for panel in (left, right))
    )
    similarity = np.minimum(left.returns @ right.returns.T / norm_products, 1)
    return similarity >= threshold, {"similarity": similarity}
