"""Tests for line-level deduplication across documents."""

import random

from barmill.llm.line_dedup import remove_shared_lines
from barmill.operators import merge
from tests.llm.brute_force import without_shared_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, results

LINES = [
    "nine long",
    "ten long..",
    " TEN long..\r",
    "É" * 9,
    "É" * 10,
    "é" * 10,
    "",
    " ",
]


def test_matches_brute_force_with_line_variants_skew_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(merge, "ROWS_PER_SALT", 20)
    rng = random.Random(0)
    long_doc_lines = [f"line number {n}" for n in range(50_000)]
    texts = [
        "\n".join(rng.choices([*LINES, f"only in text {n}"], k=n % 9))
        for n in range(100)
    ]
    texts += [
        "\n".join(long_doc_lines[::2]),
        "\n".join(long_doc_lines),
        *EDGE_CASE_TEXTS * 2,
    ]
    actual = results(
        remove_shared_lines(documents(spark, texts)), "n_lines", "n_dropped", "kept"
    )
    assert actual == without_shared_lines(texts)


def test_threshold_counts_distinct_documents_and_first_occurrence_can_be_dropped(spark):
    texts = ["in all three\nin two of them\nin two of them"] * 2 + ["in all three"]
    deduped_df = remove_shared_lines(
        documents(spark, texts), min_documents=3, keep_first=False
    )
    assert results(deduped_df, "kept") == [("in two of them\nin two of them",)] * 2 + [
        ("",)
    ]
