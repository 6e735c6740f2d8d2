"""Tests for exact top-k search against brute-force all-pairs scoring."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barmill.llm.top_k import ImpactIndex, to_fixed_point, top_inner_products
from tests.helpers import collect_column, make_df
from tests.llm.brute_force import top_scores


def search_top_k(spark, queries, vectors, **options):
    schema = "vec_id long, vector array<long>, row int, shard int, score int"
    dfs = (make_df(spark, schema, rows) for rows in (queries, vectors))
    return sorted(top_inner_products(*dfs, **options).collect())


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 3, 700, 10**6, 2**62]),
    st.integers(0, 12),
)
def test_pruning_keeps_all_top_k_rows_including_ties(seed, max_abs, n_dims):
    rng = np.random.default_rng(seed)
    query, *vectors = rng.integers(-max_abs, max_abs + 1, (301, n_dims))
    index = ImpactIndex(np.array(vectors))
    allowed = rng.random(300) < 0.9
    scores = index.scores(query, np.arange(300))
    top_k_rows = np.flatnonzero(allowed & (scores >= np.sort(scores[allowed])[-5]))
    candidates = index.possible_members(query, allowed, 5)
    assert set(top_k_rows) <= set(candidates) and allowed[candidates].all()


def test_pruning_leaves_few_candidates_to_rescore():
    vectors = np.random.default_rng(0).normal(0, 128, (8000, 64)).astype(int)
    assert (
        len(ImpactIndex(vectors).possible_members(vectors[0], np.arange(8000) > 0, 10))
        <= 500
    )


def test_matches_brute_force_across_shards_and_blocks_with_duplicate_vectors(spark):
    matrix = np.random.default_rng(1).integers(-600, 600, (700, 12))
    matrix[::3], matrix[50] = matrix[0], 0
    vectors = list(enumerate(matrix.tolist(), -100))
    actual = search_top_k(spark, vectors[::25], vectors, shard_rows=250, block_rows=10)
    assert actual == top_scores(vectors[::25], vectors)


def test_handles_ragged_vectors_nulls_overflow_and_empty_input(spark):
    valid_rows = [
        (0, [2, -1]),
        (1, []),
        (2, [5]),
        (2, [5]),
        (3, [1, 1, 9]),
        (4, [0, 4]),
        (0, [1, 1]),
    ]
    rows = [*valid_rows, (None, [9, 9]), (5, None), (6, [9, None])]
    assert search_top_k(spark, rows, rows) == top_scores(valid_rows, valid_rows)
    assert search_top_k(spark, [(0, [2**62])], [(1, [4]), (2, [-4])]) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, -(2**63)),
    ]
    assert search_top_k(spark, [], rows) == search_top_k(spark, rows, []) == []


def test_fixed_point_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001, 1e30], [], None, [None], [1, math.nan], [-math.inf]]
    df = make_df(spark, "id long, vector array<float>", list(enumerate(vectors)))
    scaled = collect_column(
        df.withColumn("vector", to_fixed_point(col("vector"))), "vector", ["id"]
    )
    assert scaled == [[512, -1, 2**63 - 1], [], None, None, None, None]
