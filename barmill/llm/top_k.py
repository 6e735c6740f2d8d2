"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

Vectors are partitioned into shards and queries into blocks, both of bounded size, and every block
is searched against every shard. Each shard emits at most k rows per query. The traversal follows
Anh and Moffat, *Pruned query evaluation using pre-computed impacts* (2006), with signed impacts and
exact rescoring.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from barmill.llm.frames import group_by_partition_id, materialise
from barmill.session import ship_to_executors

_QUANTISATION_LEVELS = 255
_RESCORE_DIVISOR = 16
_INT64_INFO = np.iinfo(np.int64)


def to_fixed_point(vector: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    vector = vector.cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Return the top ``k`` vectors for each query by inner product.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. The output has ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``. Vectors with the query's own ID are excluded. Ties
    are broken by the smaller ID, and all candidates are returned if there are fewer than ``k``.

    Rows with a null ID, vector or component are skipped. Shorter vectors are treated as
    zero-padded, and scores are clamped to the int64 range. Duplicate rows are treated as separate
    candidates or queries. Other columns are ignored, and an empty input produces empty output.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be at least 1")
    queries, num_blocks = _partition_vectors(queries, block_rows)
    vectors, num_shards = _partition_vectors(vectors, shard_rows)
    num_pairs = num_blocks * num_shards
    block_pair_ids = expr(
        f"explode(sequence(part * {num_shards}, (part + 1) * {num_shards} - 1))"
    )
    shard_pair_ids = expr(f"explode(sequence(part, {num_pairs - 1}, {num_shards}))")
    query_groups = group_by_partition_id(
        queries.withColumn("pair", block_pair_ids), "pair", num_pairs
    )
    vector_groups = group_by_partition_id(
        vectors.withColumn("pair", shard_pair_ids), "pair", num_pairs
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    schema = "query long, query_id long, vec_id long, score long"
    candidates = query_groups.cogroup(vector_groups).applyInArrow(
        ship_to_executors(search), schema
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class ImpactIndex:
    """Per-dimension posting lists of matrix rows, segmented by descending quantised magnitude."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        columns = vectors.T.astype(float)
        self._step = max(1.0, np.abs(columns).max(initial=0) / _QUANTISATION_LEVELS)
        levels = np.rint(columns / self._step)
        sort_keys = (_QUANTISATION_LEVELS - np.abs(levels)).astype(np.uint8)
        self._rows = np.ascontiguousarray(np.argsort(sort_keys, axis=1, kind="stable"))
        self._levels = np.ascontiguousarray(
            np.take_along_axis(levels, self._rows, axis=1)
        )
        # Number of postings at or above each magnitude level, per dimension.
        self._ends = np.zeros((len(columns), _QUANTISATION_LEVELS + 2), int)
        for ends, keys in zip(self._ends, sort_keys):
            ends[:-1] = np.cumsum(
                np.bincount(keys, minlength=_QUANTISATION_LEVELS + 1)
            )[::-1]

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the exact inner products of ``query`` with ``rows``, clamped to int64."""
        if (
            np.abs(query.astype(float)).sum() * self._step * _QUANTISATION_LEVELS
            < _INT64_INFO.max / 2
        ):
            return self._vectors[rows] @ query
        unclamped = self._vectors[rows].astype(object) @ query.astype(object)
        return unclamped.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)

    def possible_members(
        self, query: np.ndarray, allowed: np.ndarray, k: int
    ) -> np.ndarray:
        """Prune ``allowed`` rows to candidates guaranteed to include the top ``k`` and all ties.

        A segment's impact is its level times the query weight, quantised to a power of two.
        Segments are accumulated in descending impact order. A row's remaining score is bounded by
        the next segment of each dimension, plus half a level of rounding error. Rows whose upper
        bound is below k known exact scores are pruned, and the traversal stops once few enough
        candidates remain to rescore.
        """
        candidates = np.flatnonzero(allowed)
        rescore_limit = max(k, len(allowed) // _RESCORE_DIVISOR)
        dimensions = np.flatnonzero(query)
        weights = query[dimensions].astype(float)
        magnitudes = np.abs(weights)
        cursors = np.zeros(len(dimensions), int)
        partial_scores = np.where(allowed, 0.0, -np.inf)
        for exponent in range(
            int(magnitudes.max(initial=0) * _QUANTISATION_LEVELS).bit_length() - 1,
            -1,
            -1,
        ):
            if len(candidates) <= rescore_limit:
                break
            levels = (
                np.ceil(2.0**exponent / magnitudes)
                .clip(1, _QUANTISATION_LEVELS + 1)
                .astype(int)
            )
            ends = self._ends[dimensions, levels]
            for dimension, weight, start, end in zip(
                dimensions, weights, cursors, ends
            ):
                if start < end:
                    contributions = weight * self._levels[dimension, start:end]
                    np.add.at(
                        partial_scores, self._rows[dimension, start:end], contributions
                    )
            cursors = ends
            threshold = self.scores(
                query, np.argpartition(partial_scores, -k)[-k:]
            ).min()
            upper_bounds = (partial_scores + magnitudes @ (levels - 0.499)) * self._step
            candidates = np.flatnonzero(
                allowed & (upper_bounds.clip(_INT64_INFO.min) >= threshold)
            )
        return candidates


def _partition_vectors(df: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Assign valid rows IDs and partitions of about ``size``; also return the partition count."""
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
    )
    df = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    df = materialise(df.withColumn("row", monotonically_increasing_id()))
    num_partitions = max(1, math.ceil(df.count() / size))
    return (
        df.withColumn("part", pmod(xxhash64("row"), lit(num_partitions))),
        num_partitions,
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((4, 0), np.int64)]
    if len(block) and len(shard):
        queries = _to_matrix(block["vector"])
        vectors = _to_matrix(shard["vector"])
        num_dims = min(queries.shape[1], vectors.shape[1])
        index = ImpactIndex(vectors[:, :num_dims])
        vec_ids = shard["vec_id"].to_numpy()
        row_ids = block["row"].to_numpy()
        query_ids = block["vec_id"].to_numpy()
        for row_id, query_id, query in zip(row_ids, query_ids, queries[:, :num_dims]):
            candidates = index.possible_members(query, vec_ids != query_id, k)
            scores = index.scores(query, candidates)
            top_k = np.lexsort((vec_ids[candidates], ~scores))[:k]
            results.append(
                np.broadcast_arrays(
                    row_id, query_id, vec_ids[candidates[top_k]], scores[top_k]
                )
            )
    return pa.table(list(np.hstack(results)), ["query", "query_id", "vec_id", "score"])


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    sizes = pc.list_value_length(column).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    return matrix
