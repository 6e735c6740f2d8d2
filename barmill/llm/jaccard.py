"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar documents are grouped, and each group's matrix row is the union of its members' shingles.
A query's overlap with that union is an upper bound on its overlap with any member, so only groups
whose bound meets the threshold are expanded (Li, Yu and Koudas, *LES3*, 2021).

Three optimisations avoid an all-pairs comparison without losing any matches:

- A shingle unique to one document only contributes to its set size. Documents with too many unique
  shingles cannot match and are pruned, and identical sets are deduplicated into one node.
- Sets that match the same leader form a cluster (``family``) and are never compared with each
  other, so each near-duplicate costs about one comparison, however many there are. Large clusters
  are split into groups, and small, similar clusters share a group. A split cluster or a shared
  group is a block (``side``).
- Prefix filtering: two matching sets must share one of their rarest shingles, so only blocks that
  do so become candidate pairs.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from barmill.llm.arrays import mix64, concat_ranges, run_offsets, window_hashes
from barmill.llm.exchange import Hits, Prints, find_shared_positions
from barmill.llm.frames import (
    Stage,
    group_by_partition_id,
    let,
    assign_row_ids,
    staging,
    materialise,
    text_bytes,
    unwrap_docs,
)
from barmill.llm.texts import Texts, slice_batches
from barmill.operators.graphs import connected_components
from barmill.operators.merge import salted_join

GROUP_TOKENS = 1 << 14
_MAX_LEADER_ATTEMPTS = 3
_UNMATCHED_THRESHOLD = 16
_EDGES_PER_BATCH = 1 << 20
_SHINGLES_PER_BYTE = 1 / 5
# Approximate cost of comparing two sets or two groups, relative to processing an ordinary row.
_SET_WEIGHT, _GROUP_WEIGHT = 50, 500
_SHINGLE_SET_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "tokens": pa.list_(pa.int64()),
        "signatures": pa.list_(pa.int64()),
        "typicality": pa.int64(),
    }
)


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Find connected components of texts with shingle Jaccard similarity of at least ``min_percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    is a single shingle. Shingles are compared by 64-bit hash. Adds ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` in the component) and ``is_representative``, which is true for exactly
    one row per component, chosen from the rows with that id.

    Null text or text without words has no shingles and matches nothing. Each row is a separate
    document, so duplicate rows match each other. ``component_id`` is null only if every id in the
    component is null. Empty input produces an empty result.
    """
    corpus, total_bytes = assign_row_ids(docs)
    with staging(docs.sparkSession) as stage:
        index = _build_index(corpus, total_bytes, shingle_words, min_percent, stage)
        components = materialise(
            _find_components(
                index, _find_edges(index.groups, min_percent, stage), stage
            )
        )
    return unwrap_docs(
        corpus.join(components, "row"),
        "n_shingles",
        "component_id",
        "is_representative",
    )


def find_similar_documents(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the edges behind ``near_duplicate_components``: ``doc_id``, ``other_id``, ``jaccard``.

    Documents with identical sets are represented by the smallest id, and each of the others gets a
    single edge to that id. Every edge between distinct sets is listed once. This expands every
    qualifying group, so unlike finding components, the cost is quadratic in cluster size.
    """
    corpus, total_bytes = assign_row_ids(docs)
    with staging(docs.sparkSession) as stage:
        index = _build_index(corpus, total_bytes, shingle_words, min_percent, stage)
        self_pairs = index.groups.selectExpr(
            "side AS asking", "side AS asked"
        ).distinct()
        group_pairs = _explode_group_pairs(
            self_pairs.union(_find_candidate_pairs(index.groups, min_percent, stage))
        )
        query = col("query")
        overlap_sql = "size(array_intersect(query.tokens, one.tokens))"
        matching_members = F.filter(
            "members", lambda member: _can_meet_threshold(query, member, min_percent)
        )
        edges = (
            _expand_candidate_groups(group_pairs, index.groups, min_percent, stage)
            .select("query", "asking", "asked", explode(matching_members).alias("one"))
            .filter("asking != asked OR query.first < one.first")
            .selectExpr(
                "least(query.first, one.first).doc_id",
                "greatest(query.first, one.first).doc_id",
                f"{overlap_sql} / (query.size + one.size - {overlap_sql})",
            )
        )
        duplicates = _with_representative(index.sets, index.nodes).filter(
            "row != first.row"
        )
        edges = edges.union(
            duplicates.selectExpr("first.doc_id", "doc_id AS other_id", "1D")
        )
        return materialise(edges.toDF("doc_id", "other_id", "jaccard"))


class _SimilarityIndex(NamedTuple):
    """Tables mapping rows to groups, and a salted ``join`` sized for up to one row per node."""

    sets: DataFrame
    nodes: DataFrame
    families: DataFrame
    groups: DataFrame
    join: Callable[..., DataFrame]


def _build_index(
    corpus: DataFrame, size: int, length: int, min_percent: int, stage: Stage
) -> _SimilarityIndex:
    if length < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be at least 1 and min_percent between 1 and 100"
        )
    texts = corpus.select(
        "row", col("doc.doc_id").cast("long").alias("doc_id"), text_bytes()
    )
    hits = find_shared_positions(
        texts, partial(_fingerprint_shingles, length), int(size * _SHINGLES_PER_BYTE)
    )
    sets = stage(
        _build_sets(texts.join(stage(hits), "row", "left"), length, min_percent)
    )
    nodes = stage(_deduplicate_sets(sets))
    join = partial(salted_join, size=nodes.count())
    clusters = _cluster_by_leader(nodes, min_percent, stage, join)
    return _SimilarityIndex(
        sets, nodes, clusters, stage(_build_groups(nodes, clusters, join)), join
    )


def _shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = Texts.of(column).lowered().words()
    word_hashes = words.hashes()
    shingles = window_hashes(word_hashes, length)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < length:
            yield window_hashes(word_hashes[start:end], end - start, seed=end - start)
        else:
            sorted_shingles = np.sort(shingles[start : end - length + 1])
            yield sorted_shingles[run_offsets(sorted_shingles)[:-1]]


def _fingerprint_shingles(length: int, batch: pa.RecordBatch) -> Iterator[Prints]:
    sets = list(_shingle_sets(batch["text"], length))
    sizes = np.array([len(shingles) for shingles in sets])
    row_ids = np.repeat(batch["row"].to_numpy(), sizes)
    yield Prints.of(
        row_ids, concat_ranges(np.zeros_like(sizes), sizes), np.concatenate(sets)
    )


def _build_sets(texts: DataFrame, length: int, min_percent: int) -> DataFrame:
    """Compute each row's set ``size``, plus ``_summarise_set`` if it shares enough shingles to match."""

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hits = Hits.of(batch["hits"])
            sizes = []
            summaries = []
            offsets = np.searchsorted(hits.texts, np.arange(len(batch) + 1))
            for shingles, (start, end) in zip(
                _shingle_sets(batch["text"], length), pairwise(offsets)
            ):
                can_match = end > start and 100 * (end - start) >= min_percent * len(
                    shingles
                )
                row_hits = hits.positions[start:end], hits.counts[start:end]
                sizes.append(len(shingles))
                summaries.append(
                    _summarise_set(shingles, *row_hits) if can_match else None
                )
            columns = [
                *batch.columns[:2],
                pa.array(sizes),
                *pa.array(summaries, _SHINGLE_SET_TYPE).flatten(),
            ]
            yield pa.record_batch(
                columns, ["row", "doc_id", "size", *_SHINGLE_SET_TYPE.names]
            )

    summary_schema = (
        "digest binary, tokens array<long>, signatures array<long>, typicality long"
    )
    return texts.mapInArrow(
        summarise_batches, f"row long, doc_id long, size long, {summary_schema}"
    )


def _summarise_set(
    shingles: np.ndarray, shared_positions: np.ndarray, counts: np.ndarray
) -> dict:
    """Return a set's digest, its shared ``tokens`` (rarest first) and its clustering features.

    The MinHash ``signatures`` exclude unusually rare shingles, which come from document-specific
    edits. ``typicality`` is highest for the set with the most common shingles and the fewest edits.
    """
    tokens = shingles[shared_positions]
    order = np.lexsort((tokens, counts))
    common_tokens = tokens[2 * counts >= counts[order[len(order) // 2]]]
    multipliers = mix64(np.arange(2 * _MAX_LEADER_ATTEMPTS)) | 1
    min_hashes = (multipliers[:, None] * common_tokens).min(axis=1)
    return {
        "digest": hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
        "tokens": tokens[order].view(np.int64),
        "signatures": (min_hashes[::2] ^ min_hashes[1::2]).view(np.int64),
        "typicality": 2 * len(common_tokens) - len(shingles),
    }


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct matchable set, with its representative row as ``first``."""
    set_cols = ("size", "tokens", "signatures", "typicality")
    return (
        sets.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("row").alias("node"),
            expr("min(struct(doc_id IS NULL AS unnamed, doc_id, row)) AS first"),
            *(any_value(name).alias(name) for name in set_cols),
        )
    )


def _can_meet_threshold(query: Column, other: Column, min_percent: int) -> Column:
    """Check whether a set drawn from ``other``'s tokens, of at least its size, could match ``query``.

    This is an upper bound for a group, and exact when ``other`` is a single set.
    """

    def meets_threshold(overlap: Column) -> Column:
        return 100 * overlap >= min_percent * (
            query["size"] + greatest(other["size"], overlap) - overlap
        )

    return let(
        F.size(array_intersect(other["tokens"], query["tokens"])).cast("long"),
        meets_threshold,
    )


def _cluster_by_leader(
    nodes: DataFrame, min_percent: int, stage: Stage, join: Callable
) -> DataFrame:
    """Assign each ``node`` a cluster (``family``), a matching leader or itself, and drop its tokens.

    The set with the highest ``typicality`` per signature is the leader. If many sets fail to match
    it, they are retried with the next signature. This is only an optimisation: ``_find_edges``
    finds any matches missed here.
    """
    attempt_results = []
    for attempt in range(_MAX_LEADER_ATTEMPTS):
        with_signature = nodes.withColumn("signature", col("signatures")[attempt])
        node_struct = struct("node", "size", "tokens")
        leader = max_by(node_struct, struct("typicality", "digest")).alias("leader")
        leaders = stage(with_signature.groupBy("signature").agg(leader))
        cluster_id = when(
            _can_meet_threshold(col("leader"), node_struct, min_percent),
            col("leader.node"),
        )
        with_leader = join(
            with_signature, leaders, ["signature"], ["node"], weight=_SET_WEIGHT
        )
        assignments = stage(
            with_leader.withColumn("family", cluster_id).drop("tokens", "leader")
        )
        unmatched = assignments.filter("family IS NULL")
        retry_signatures = (
            unmatched.groupBy("signature")
            .count()
            .filter(col("count") > _UNMATCHED_THRESHOLD)
        )
        if (
            attempt == _MAX_LEADER_ATTEMPTS - 1
            or (retry_signatures := stage(retry_signatures)).isEmpty()
        ):
            attempt_results.append(assignments)
            break
        retry_nodes = stage(
            join(unmatched, retry_signatures, ["signature"], ["node"], "left_semi")
        )
        attempt_results.append(assignments.join(retry_nodes, "node", "left_anti"))
        nodes = stage(nodes.join(retry_nodes, "node", "left_semi"))
    all_assignments = reduce(DataFrame.unionByName, attempt_results)
    return stage(all_assignments.withColumn("family", coalesce("family", "node")))


def _build_groups(nodes: DataFrame, clusters: DataFrame, join: Callable) -> DataFrame:
    """Build the token-group matrix, with ``parts`` size-bounded groups per block (``side``).

    Clusters that fit in one group are pooled by signature. A group's ``hull`` holds the union of its
    members' tokens and their minimum size.
    """
    cluster_sizes = clusters.groupBy("family").agg(
        F.sum("size").alias("total"),
        least(ceil(F.sum("size") / GROUP_TOKENS), count("*")).alias("parts"),
        expr("max_by(signatures[0], node = family) AS signature"),
    )
    pooled_size = F.sum(when(col("parts") == 1, col("total")))
    pool_counts = cluster_sizes.groupBy("signature").agg(
        ceil(pooled_size / GROUP_TOKENS).alias("pools")
    )
    block_id_sql = (
        "if(parts > 1, family, xxhash64(signature, pmod(xxhash64(family), pools)))"
    )
    blocks = join(cluster_sizes, pool_counts, ["signature"], ["family"])
    blocks = blocks.selectExpr("family", f"(parts, {block_id_sql} AS id) AS side")
    token_union_sql = "array_distinct(flatten(members.tokens))"
    return (
        join(clusters, blocks, ["family"], ["node"])
        .selectExpr(
            "node", "family", "side", "pmod(xxhash64(node), side.parts) AS part"
        )
        .join(nodes, "node")
        .groupBy("side", "part")
        .agg(collect_list(struct("family", "first", "size", "tokens")).alias("members"))
        .withColumn(
            "hull",
            expr(
                f"struct({token_union_sql} AS tokens, array_min(members.size) AS size)"
            ),
        )
    )


def _find_candidate_pairs(
    groups: DataFrame, min_percent: int, stage: Stage
) -> DataFrame:
    """Find pairs of blocks that may contain a match; ``asking`` is the one with fewer groups.

    The overlap of two sets is at most the number of tokens from their rarest shared token onwards.
    This gives an upper bound, ``reach``, on the size of the other set. For the smaller of the two
    sets, ``reach`` must also be at least its own size, which holds for few tokens.
    """
    prefix_sql = (
        f"slice(tokens, 1, int(size(tokens) - ({min_percent} * size - 1) div 100))"
    )
    max_size_sql = (
        f"bigint(shared - pos) * {100 + min_percent} div {min_percent} - size"
    )
    prefix_index = stage(
        groups.selectExpr("side", "inline(members)")
        .selectExpr(
            "side", "size", "size(tokens) AS shared", f"posexplode({prefix_sql})"
        )
        .selectExpr("col AS token", "side", "size", f"{max_size_sql} AS reach")
        .groupBy("token", "side")
        .agg(F.min("size"), F.max("reach"), F.max(col("reach") >= col("size")))
        .toDF("token", "side", "least", "reach", "may_be_smaller")
    )
    smaller_entries = prefix_index.filter("may_be_smaller").select(
        "token", struct("*").alias("other")
    )
    return (
        salted_join(
            prefix_index, smaller_entries, ["token"], ["side"], weight=_SET_WEIGHT
        )
        .filter("side != other.side AND reach >= other.least AND other.reach >= least")
        .selectExpr(
            "least(side, other.side) AS asking", "greatest(side, other.side) AS asked"
        )
        .distinct()
    )


def _explode_group_pairs(block_pairs: DataFrame) -> DataFrame:
    with_query_part = block_pairs.selectExpr(
        "*", "explode(sequence(0L, asking.parts - 1)) AS asking_part"
    )
    return with_query_part.selectExpr(
        "*", "explode(sequence(0L, asked.parts - 1)) AS part"
    )


def _expand_candidate_groups(
    group_pairs: DataFrame, groups: DataFrame, min_percent: int, stage: Stage
) -> DataFrame:
    """Pair each ``query`` with the ``members`` of target groups whose ``hull`` meets the threshold."""
    query_groups = groups.selectExpr(
        "side AS asking", "part AS asking_part", "members AS queries"
    )
    query_keys = ["asking", "asking_part"]
    target_keys = ["asked", "part"]
    group_pairs = stage(group_pairs)
    join = partial(salted_join, weight=_GROUP_WEIGHT, size=group_pairs.count())
    joined = join(group_pairs, query_groups, query_keys, spread_by=target_keys)
    joined = join(
        joined,
        groups.withColumnRenamed("side", "asked"),
        target_keys,
        spread_by=query_keys,
    )
    candidate_queries = F.filter(
        "queries", lambda query: _can_meet_threshold(query, col("hull"), min_percent)
    )
    return joined.select(
        *group_pairs.columns, explode(candidate_queries).alias("query"), "members"
    )


def _find_edges(groups: DataFrame, min_percent: int, stage: Stage) -> DataFrame:
    """Find the pairs of clusters connected by at least one match.

    One match is enough, so a large cluster's first group is checked first. Its remaining groups are
    only checked against clusters that have not matched yet (those not in ``settled``).
    """
    query = col("query")
    pair_keys = ["asking", "asked"]

    def is_cross_cluster_match(member: Column) -> Column:
        return when(
            member["family"] != query["family"],
            _can_meet_threshold(query, member, min_percent),
        )

    def verify_pairs(group_pairs: DataFrame) -> DataFrame:
        matched_clusters = explode(
            array_distinct(F.filter("members", is_cross_cluster_match)["family"])
        )
        return stage(
            _expand_candidate_groups(group_pairs, groups, min_percent, stage)
            .filter("array_contains(settled, query.family) IS NOT TRUE")
            .select(
                *pair_keys,
                query["family"].alias("one"),
                matched_clusters.alias("other"),
            )
            .distinct()
        )

    pooled_self_pairs = groups.filter(
        "size(array_distinct(members.family)) > 1"
    ).select("side", "side")
    block_pairs = stage(
        _find_candidate_pairs(groups, min_percent, stage).union(pooled_self_pairs)
    )
    first_group_exprs = ("0L AS asking_part", "0L AS part", "array(-1L) AS settled")
    first_pass_edges = verify_pairs(block_pairs.selectExpr("*", *first_group_exprs))
    already_matched = first_pass_edges.groupBy(*pair_keys).agg(
        collect_set("one").alias("settled")
    )
    remaining_pairs = block_pairs.join(already_matched, pair_keys, "left").filter(
        "asked.parts > 1 AND (settled IS NULL OR asking.parts = 1)"
    )
    second_pass_edges = verify_pairs(
        _explode_group_pairs(remaining_pairs).filter("asking_part + part > 0")
    )
    return first_pass_edges.union(second_pass_edges).select("one", "other")


def _contract_edges(links: pa.Table) -> pa.Table:
    """Contract each connected component into a star centred on its smallest cluster id."""
    cluster_ids, endpoints = np.unique(
        [links["one"], links["other"]], return_inverse=True
    )
    roots = np.arange(len(cluster_ids))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.table({"one": cluster_ids, "other": cluster_ids[roots]})


def _find_components(
    index: _SimilarityIndex, links: DataFrame, stage: Stage
) -> DataFrame:
    """Assign rows to components, contracting edges in bounded batches to reduce full-graph passes."""
    num_batches = 1 + links.count() // _EDGES_PER_BATCH
    links = group_by_partition_id(
        links.withColumn("lot", pmod(xxhash64("one"), lit(num_batches))),
        "lot",
        num_batches,
    )
    roots = connected_components(
        links.applyInArrow(_contract_edges, "one long, other long")
    )
    node_roots = index.join(
        index.families, roots.toDF("family", "root"), ["family"], ["node"], "left"
    )
    node_roots = stage(
        node_roots.selectExpr("digest", "first", "coalesce(root, family) AS root")
    )
    representatives = node_roots.groupBy("root").agg(F.min("first").alias("first"))
    labelled_nodes = index.join(
        node_roots.drop("first"), representatives, ["root"], ["digest"]
    )
    labelled_rows = _with_representative(index.sets, labelled_nodes)
    labelled_rows = labelled_rows.selectExpr(
        "row", "size", "first.doc_id", "row = first.row"
    )
    singletons = index.sets.filter("digest IS NULL").selectExpr(
        "row", "size", "doc_id", "true"
    )
    return labelled_rows.union(singletons).toDF(
        "row", "n_shingles", "component_id", "is_representative"
    )


def _with_representative(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each row that has a node to that node's representative, ``first``."""
    matchable_sets = sets.filter("digest IS NOT NULL").select(
        "row", "doc_id", "size", "digest"
    )
    return salted_join(
        matchable_sets, nodes.select("digest", "first"), ["digest"], ["row"]
    )
