"""K-means clustering of tickers by return, risk and trading activity.

A good k-means result takes many restarts, and each would scan the tickers dozens of times. Instead,
Spark aggregates the tickers into a coarse grid, the restarts run on the weighted grid cells, and
only the best result is refined on the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    max_by,
    stddev_pop,
    stddev_samp,
)

from barmill.indicators.series import get_plausible_returns
from barmill.session import checkpoint

FEATURES = ("mean_return", "volatility", "flat_share")
_Z_SCORE_COLUMNS = tuple(f"z_{name}" for name in FEATURES)

# Cells widen with distance from the mean. With n tickers no z-score exceeds sqrt(n), so even ten
# billion occupy fewer than 100 cells per axis, which bounds the grid collected to the driver.
_CELLS_PER_UNIT = 4

_RESTARTS = 40
_MAX_PASSES = 1000

# Refinement stops when at most this fraction of tickers would still change cluster.
_CONVERGENCE_TOLERANCE = 0.005

# Points whose squared distance is below this are treated as identical.
_DISTANCE_EPSILON = 1e-20

Centroids = list[list[float]]


def compute_ticker_features(prices: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each ticker's mean return, standard deviation and fraction of zero returns."""
    return (
        get_plausible_returns(prices)
        .groupBy("ticker")
        .agg(
            count("*").alias("returns"),
            avg("daily_return").alias("mean_return"),
            stddev_samp("daily_return").alias("volatility"),
            avg((col("daily_return") == 0).cast("int")).alias("flat_share"),
        )
        .filter(col("returns") >= min_returns)
        .select("ticker", *FEATURES)
    )


def with_clusters(features: DataFrame, k: int = 6) -> DataFrame:
    """Add a zero-based ``cluster`` ID. No cluster is empty given at least ``k`` distinct points."""
    points = _standardise(checkpoint(features))
    cell_coords = [floor(asinh(name) * _CELLS_PER_UNIT) for name in _Z_SCORE_COLUMNS]
    grid = (
        points.groupBy(*cell_coords)
        .agg(count("*").alias("weight"), _centroid().alias("mean"))
        .collect()
    )
    if not grid:
        return points.select(*features.columns, lit(0).alias("cluster"))
    cells = np.array(sorted((*row.mean, row.weight) for row in grid))
    centroids = _refine_centroids(
        points, _initialise_centroids(cells[:, :-1], cells[:, -1], k), k
    )
    return points.select(
        *features.columns, _nearest_centroid(centroids)["cluster"].alias("cluster")
    )


def _standardise(features: DataFrame) -> DataFrame:
    moments = features.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    return features.withColumns(
        {
            z_col: (col(name) - mean) / stddev if stddev else lit(0.0)
            for z_col, name, (mean, stddev) in zip(_Z_SCORE_COLUMNS, FEATURES, moments)
        }
    )


def _centroid() -> Column:
    return array(*(avg(name) for name in _Z_SCORE_COLUMNS))


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster``."""

    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(_Z_SCORE_COLUMNS, centroid)
        )

    candidates = (
        f"struct({squared_distance_sql(c)} AS distance, {i} AS cluster)"
        for i, c in enumerate(centroids)
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _refine_centroids(points: DataFrame, centroids: Centroids, k: int) -> Centroids:
    """Run Lloyd's algorithm, seeding each missing cluster at the point furthest from any centroid."""
    cluster = col("nearest.cluster")
    distance = col("nearest.distance")
    previous = None
    for _ in range(_MAX_PASSES):
        is_reassigned = (
            _nearest_centroid(previous)["cluster"] != cluster if previous else lit(True)
        )
        cluster_stats = sorted(
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy(cluster)
            .agg(
                _centroid().alias("mean"),
                count("*").alias("size"),
                count_if(is_reassigned).alias("moved"),
                F.max(distance).alias("reach"),
                array(*(max_by(name, distance) for name in _Z_SCORE_COLUMNS)).alias(
                    "furthest"
                ),
            )
            .collect()
        )
        if sum(row.moved for row in cluster_stats) <= _CONVERGENCE_TOLERANCE * sum(
            row.size for row in cluster_stats
        ):
            return previous
        means = [row.mean for row in cluster_stats]
        widest_cluster = max(cluster_stats, key=lambda row: row.reach)
        if len(means) < k and widest_cluster.reach > _DISTANCE_EPSILON:
            previous = None
            centroids = [*means, widest_cluster.furthest]
        else:
            previous = centroids if len(means) == len(centroids) else None
            centroids = means
    raise ArithmeticError(f"the clusters did not settle in {_MAX_PASSES} passes")


def _initialise_centroids(cells: np.ndarray, weights: np.ndarray, k: int) -> Centroids:
    """Return the best k-means++ restart (Arthur and Vassilvitskii, 2007) on the weighted cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = cells[:0], weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_PASSES):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            previous = centroids
            centroids = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
            )
            if np.array_equal(previous, centroids):
                return centroids
        raise ArithmeticError(
            f"the grid's clusters did not settle in {_MAX_PASSES} passes"
        )

    runs = (run_kmeans() for _ in range(_RESTARTS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    ).tolist()
