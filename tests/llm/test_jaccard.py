"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import pytest

from barmill.llm import jaccard
from barmill.llm.jaccard import near_duplicate_components, find_similar_documents
from barmill.operators import merge
from tests.llm.brute_force import components, links, shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_random_text,
    results,
)


def run_similarity_join(spark, texts, *args):
    components_df = near_duplicate_components(documents(spark, texts), *args)
    rows = results(components_df, "n_shingles", "component_id", "is_representative")
    assert [is_representative for *_, is_representative in rows] == [
        row[1] == doc_id for doc_id, row in enumerate(rows)
    ]
    return [row[:2] for row in rows]


def test_components_with_threshold_boundaries_chains_and_extreme_lengths(spark):
    words = make_random_text("edge", 200).split(" ")
    long_text = make_random_text("long", 60_000)
    at_threshold = [" ".join(words[:14]), " ".join(words[:12])]
    below_threshold = [" ".join(words[50:153]), " ".join(words[50:133])]
    chain = [make_random_text("chain", 150)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 2))
    short_texts = [
        "One two",
        "one \n TWO",
        "one two three",
        "É",
        "é",
        "a " * 5,
        "a " * 6,
        "a " * 4,
    ]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain[::-1],
        *short_texts,
        long_text,
        apply_random_edits(long_text, 0, 900),
    ]
    texts += EDGE_CASE_TEXTS * 2
    actual = run_similarity_join(spark, texts)
    assert actual[:4] == [(10, 0), (8, 0), (99, 2), (79, 3)]
    assert actual == components(texts)


def test_large_clusters_stay_connected_when_split_into_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "GROUP_TOKENS", 600)
    monkeypatch.setattr(merge, "ROWS_PER_SALT", 25)
    base = make_random_text("base", 90)
    footer = make_random_text("footer", 40)
    bases = [
        base,
        apply_random_edits(base, "cousin", 3),
        " ".join(base.split(" ")[:65]),
    ]
    texts = [apply_random_edits(bases[n % 3], n, n % 5) for n in range(450)]
    texts += [f"{make_random_text(n, n % 12)} {footer}" for n in range(100)]
    texts += [
        apply_random_edits(make_random_text("no clean copy", 50), n, 1)
        for n in range(150)
    ]
    assert run_similarity_join(spark, texts) == components(texts)


@pytest.mark.parametrize(("length", "percent"), [(1, 65), (2, 100)])
def test_custom_shingle_length_and_threshold_with_small_vocabulary(
    spark, length, percent
):
    texts = [make_random_text(n, 1 + n % 14, vocabulary=24) for n in range(250)]
    assert run_similarity_join(spark, texts, length, percent) == components(
        texts, length, percent
    )


def test_pairs_include_all_similar_distinct_sets_and_each_duplicate_once(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "GROUP_TOKENS", 600)
    texts = [
        apply_random_edits(make_random_text(n % 2, 80), n, n % 5) for n in range(150)
    ] + EDGE_CASE_TEXTS
    sets = shingle_sets(texts, 5)
    first_ids = [sets.index(shingles) for shingles in sets]
    expected = [
        (i, j, s)
        for i, j, s in links(sets, 80)
        if first_ids[i] == i and first_ids[j] in (i, j)
    ]
    assert sorted(find_similar_documents(documents(spark, texts)).collect()) == expected
