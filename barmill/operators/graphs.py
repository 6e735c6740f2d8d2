"""Iterative graph operators. Each pass is checkpointed, so executor loss recomputes only one pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, greatest, least, posexplode

from barmill.operators.merge import lookup_join, salted_join
from barmill.session import checkpoint, checkpoint_with_count


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its terminal node by following ``target`` links, one per node.

    Returns ``node``, ``end`` and ``hops``; the last two are null if the path enters a cycle. Pointer
    jumping doubles the distance covered in each pass, so a chain of n links takes log2(n) passes. A
    terminating chain has nodes at every distance from its end, so once a pass resolves no nodes,
    all remaining paths lead to cycles.
    """
    first_hops = links.selectExpr("node", "target", "1L AS hops", "false AS is_done")
    paths, num_unresolved = checkpoint_with_count(first_hops)
    prev_num_unresolved = None
    while num_unresolved not in (0, prev_num_unresolved):
        unresolved = paths.filter("NOT is_done")
        prev_num_unresolved = num_unresolved
        successors = paths.toDF("target", "next_target", "next_hops", "next_is_done")
        joined = salted_join(
            unresolved, successors, ["target"], ["node"], "left", size=num_unresolved
        )
        extended = joined.selectExpr(
            "node",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_is_done, true) AS is_done",
        )
        resolved = paths.filter("is_done")
        paths, num_unresolved = checkpoint_with_count(
            resolved.unionByName(extended), "NOT is_done"
        )
    return paths.selectExpr(
        "node", "if(is_done, target, NULL) AS end", "if(is_done, hops, NULL) AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns and is undirected. Large-star and small-star steps alternate until
    every component is a star (Kiveris et al., *Connected Components in MapReduce and Beyond*,
    2014). The edge count never grows, and a high-degree node's neighbours are never collected.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("other")
    )
    edges = checkpoint(edges.filter("node != other").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("other", "node")).alias("is_larger", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_larger").alias("is_larger"), count("*").alias("n")
    )
    return degrees.filter("is_larger = 1 AND n > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "least")
    joined = lookup_join(
        edges, min_neighbours, ["other"], spread_by=["node"], how="left"
    )
    return joined.selectExpr("node", "coalesce(least, other) AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    joined = lookup_join(edges, min_neighbours, ["node"], spread_by=["other"])
    return joined.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()
