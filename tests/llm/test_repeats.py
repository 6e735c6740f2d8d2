"""Tests for byte- and word-level substring deduplication against brute-force window counts."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.llm import exchange
from barmill.llm.exchange import SATURATED_COUNT, Prints, find_shared_positions
from barmill.llm.substring_dedup import remove_repeated_words
from barmill.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes
from barmill.llm.texts import Texts
from tests.helpers import records
from tests.llm.brute_force import (
    without_repeated_bytes,
    without_repeated_words,
    split_words,
)
from tests.llm.corpora import (
    documents,
    make_texts_with_duplicates,
    make_random_text,
    results,
)

parametrize_repeat_operators = pytest.mark.parametrize(
    ("operator", "brute_force", "size"),
    [
        (remove_repeated_bytes, without_repeated_bytes, "n_bytes"),
        (remove_repeated_words, without_repeated_words, "n_words"),
    ],
    ids=["bytes", "words"],
)


@pytest.fixture(params=["direct", "relayed"])
def route(request, monkeypatch):
    if request.param == "relayed":
        monkeypatch.setattr(exchange, "MAX_DIRECT_BUCKETS", 1)


def collect_results(df, size):
    rows = results(df, size, "n_removed", "spans", "kept")
    return [
        (n, n_removed, [tuple(s.values()) for s in spans], kept)
        for n, n_removed, spans, kept in rows
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=40), min_size=1, max_size=5), st.integers(1, 30)
)
def test_suffixes_are_sorted_and_share_a_bucket_only_if_equal(texts, depth):
    order, pointers = sort_suffixes(Texts.of(pa.array(texts)), depth)
    suffixes = [text[i : i + depth] for text in texts for i in range(len(text))]
    assert [suffixes[i] for i in order] == sorted(suffixes)
    assert pointers.tolist() == [sorted(suffixes).index(suffix) for suffix in suffixes]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aé\0 \n\x1c", max_size=60), min_size=1))
def test_words_respect_text_boundaries_and_hash_without_collisions(texts):
    words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    expected = [word.encode() for text in texts for word in split_words(text)]
    hashes = words.hashes().tolist()
    assert words.strings().to_pylist() == expected
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_all_occurrences_of_a_fingerprint_get_the_same_count(spark, route):
    def compute_fingerprints(batch):
        row_ids = batch["row"].to_numpy()
        yield Prints.of(row_ids, row_ids % 5, batch["value"].to_numpy())

    value_expr = (
        "CASE WHEN id < 40 OR id = 99 THEN 0 WHEN id IN (45, 70, 71) THEN 1 ELSE id END"
    )
    df = spark.range(0, 100, 1, 2).selectExpr(
        "id AS row", "'' AS text", f"{value_expr} AS value"
    )
    actual = {
        row["row"]: row["hits"]
        for row in records(find_shared_positions(df, compute_fingerprints, 100))
    }
    counts = dict.fromkeys([*range(40), 99], SATURATED_COUNT) | dict.fromkeys(
        [45, 70, 71], 3
    )
    assert actual == {
        row_id: [row_id % 5 << 8 | count] for row_id, count in counts.items()
    }


@parametrize_repeat_operators
def test_matches_brute_force_with_duplicates_boilerplate_and_long_texts(
    spark, route, operator, brute_force, size
):
    rng = random.Random(0)
    notice = make_random_text("notice", 20)
    long_text = make_random_text("long", 70_000)
    boilerplate_texts = [
        f"{make_random_text(n % 300, 12)} {notice} {make_random_text(rng.randrange(9), 12)}"
        for n in range(400)
    ]
    texts = [
        *make_texts_with_duplicates(1, 60),
        *boilerplate_texts,
        long_text,
        long_text[300_000:400_000],
        long_text[-500:],
    ]
    assert collect_results(operator(documents(spark, texts)), size) == brute_force(
        texts
    )


@parametrize_repeat_operators
@pytest.mark.parametrize("length", [1, 12, 17])
def test_short_windows_with_two_letter_alphabet(
    spark, operator, brute_force, size, length
):
    rng = random.Random(length)
    separator = " " * (size == "n_words")
    texts = [
        separator.join(rng.choices("ab", k=rng.randrange(60))) for _ in range(120)
    ] + ["c"]
    assert collect_results(
        operator(documents(spark, texts), length), size
    ) == brute_force(texts, length)


def test_repeat_must_reach_minimum_length_within_one_document(spark):
    text = random.Random(0).randbytes(600).hex()
    at_threshold = text[:200]
    below_threshold = text[200:399]
    split_passage = text[400:700]
    texts = [
        f"é{at_threshold}",
        f"©{at_threshold}!",
        f"<{below_threshold}>",
        f"({below_threshold})",
        split_passage,
        split_passage[:150],
        split_passage[150:],
    ]
    actual = results(
        remove_repeated_bytes(documents(spark, texts)), "n_removed", "kept"
    )
    assert actual == [
        (201, b"\xc3"),
        (201, b"\xc2!"),
        *((0, text.encode()) for text in texts[2:]),
    ]
