"""Tests for generic operators, using brute-force reference results and skewed keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, rank, struct

from barmill.functions.frames import preceding_window
from barmill.operators import merge
from barmill.operators.graphs import connected_components, resolve_chains
from barmill.operators.merge import latest_per_key, lookup_join, salted_join
from barmill.operators.slices import SlicedGroups, with_rank
from tests.helpers import assert_same_rows, make_df, physical_plan, records


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, of which a third have key 0 and half share the same value."""
    return spark.range(6_000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 500) AS key",
        "if(id % 2 = 0, 40, pmod(hash(id), 90)) AS value",
    )


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark, "key int, at int, value int", [(1, 1, 5), (1, 2, None), (1, None, 7)]
    )
    latest = latest_per_key(df, ["key"], ["at"], copies=count("*"))
    assert records(latest) == [{"key": 1, "at": 2, "value": None, "copies": 3}]


def test_latest_per_key_uses_partial_aggregation_before_shuffle(skewed):
    plan = physical_plan(latest_per_key(skewed, ["key"], ["id"]))
    assert plan.index("Exchange") < plan.index("partial_max_by")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "strategy"), [(250, "BroadcastHashJoin"), (249, "_salt")]
)
def test_lookup_join_matches_regular_join(
    spark, skewed, monkeypatch, how, limit, strategy
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_ROWS", limit)
    monkeypatch.setattr(merge, "ROWS_PER_SALT", 5)
    lookup = spark.range(0, 500, 2).selectExpr("id AS key", "-id AS label")
    joined = lookup_join(skewed, lookup, ["key"], spread_by=["id"], how=how)
    assert strategy in physical_plan(joined)
    assert_same_rows(joined.toArrow(), skewed.join(lookup, "key", how).toArrow())


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="repeat"):
        salted_join(skewed, skewed, ["key"], spread_by=["id"], how="full")


def test_sliced_groups_match_window_functions_and_split_hot_key(skewed):
    groups = SlicedGroups.of(skewed, ["key"], ["value", "id"], slice_rows=50)
    assert (
        groups.rows.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 150
    )

    sort_key = struct("value", "id")
    is_odd = col("id") % 2 == 1
    window = preceding_window(Window.partitionBy("key").orderBy("value", "id"))
    expected = skewed.withColumns(
        {"previous": F.max(sort_key).over(window), "odd": count_if(is_odd).over(window)}
    )
    actual = (
        groups.with_max_before(previous=sort_key).with_count_before(odd=is_odd).result()
    )
    assert sorted(actual.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("slice_rows", [1, 50, 50_000])
def test_ranks_are_independent_of_slice_size(skewed, slice_rows):
    window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {
            "place": rank().over(window.orderBy("value")),
            "group_rows": count("*").over(window),
        }
    )
    ranked = with_rank(skewed, ["key"], "value", "id", slice_rows)
    assert records(ranked, "id") == records(expected, "id")


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    edges = {node: node + 1 for node in range(150)}
    edges |= {node: random.Random(node).randrange(200, 330) for node in range(200, 320)}
    edges |= {400: 401, 401: 402, 402: 401, 403: 403}

    def walk(start):
        node, hops = start, 0
        while node in edges and hops <= len(edges):
            node, hops = edges[node], hops + 1
        return (start, None, None) if node in edges else (start, node, hops)

    resolved = resolve_chains(make_df(spark, "node int, target int", edges.items()))
    assert sorted(map(tuple, resolved.collect())) == [
        walk(node) for node in sorted(edges)
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000), 120)
    edges = [
        *zip(path, path[1:]),
        *((1999, leaf) for leaf in range(1500, 1700)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ]

    roots = {node: node for edge in edges for node in edge}
    for src, dst in edges:
        new_root, old_root = sorted([roots[src], roots[dst]])
        roots = {
            node: new_root if label == old_root else label
            for node, label in roots.items()
        }

    components = connected_components(make_df(spark, "a int, b int", edges + edges[:9]))
    assert sorted(components.collect()) == sorted(
        item for item in roots.items() if item[0] != item[1]
    )
