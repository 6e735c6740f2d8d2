"""Tests for benchmark decontamination against a brute-force sliding-window search."""

from barmill.llm.decontamination import find_passages, flag_contamination
from barmill.operators import merge
from tests.helpers import make_df
from tests.llm.brute_force import contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_texts_with_duplicates,
    make_random_text,
    results,
)

COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return make_df(spark, "item_id long, text string, words int, phrase int", items)


def test_window_matching_edge_case_items_and_contamination_threshold(spark):
    source_words = make_random_text(1, 400).split(" ")
    question = make_random_text("question", 13)
    items = [
        (9, question),
        (10, question),
        (10, question),
        (None, "no id"),
        (3, "Été, X!"),
    ]
    items += [(n, " ".join(source_words[n : n + 30])) for n in (100, 110, 300)]
    items += list(enumerate([None, "", "?!", "𝄞"], 20))
    texts = [
        f"{question} {make_random_text(0, 247)}",
        f"{question} {make_random_text(0, 248)}",
    ]
    texts += ["NO_ID", "été x", "Été-x"]
    texts += [
        question.replace(" ", ";\n").replace("w", "W"),
        question.rpartition(" ")[0],
        "a 𝄞",
    ]
    texts += [
        f"{make_random_text('long', 100_000)} {question}",
        *make_texts_with_duplicates(1, 60),
    ]
    actual = results(
        flag_contamination(documents(spark, texts), benchmark(spark, items)), *COLUMNS
    )
    assert actual[:2] == [(260, 13, ["10", "9"], True), (261, 13, ["10", "9"], False)]
    assert actual == contamination(texts, items)


def test_skewed_words_with_benchmark_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(merge, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(merge, "ROWS_PER_SALT", 100)
    texts = [make_random_text(n, n, vocabulary=3) for n in range(60)] + EDGE_CASE_TEXTS
    items = [(n, make_random_text(f"item {n}", n, vocabulary=3)) for n in range(3, 9)]
    flagged_df = flag_contamination(
        documents(spark, texts), benchmark(spark, items), window=5
    )
    assert results(flagged_df, *COLUMNS) == contamination(texts, items, window=5)


def test_proximity_search_matches_within_slop(spark):
    texts = [
        "so rare b c d",
        "so rare b extra c d",
        "so rare c b d",
        "rare b x x c d",
        "b c d",
    ]
    docs = documents(spark, texts)
    items = benchmark(spark, [(7, "rare b c d")])
    matches_df = find_passages(docs, items, slop=1)
    assert sorted(matches_df.collect()) == [
        (0, 7, 1, 5, True),
        (1, 7, 1, 5, False),
        (2, 7, 1, 5, False),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contamination(
        documents(spark, ["a b", None]), benchmark(spark, [])
    )
    assert results(flagged_df, *COLUMNS) == [(2, 0, [], False), (0, 0, [], False)]
