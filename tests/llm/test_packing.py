"""Tests for tokenisation and packing: exact round trips and near-optimal sequence counts."""

import math
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barmill.llm.bins import plan_bins
from barmill.llm.packing import DEFAULT_TOKENIZER, assemble_sequences, pack_documents
from barmill.llm.tokens import TOKEN_DTYPE, Encoder
from tests.helpers import records
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text

FRAGMENTS = [
    *"aZsé'.,:!9 \n\x0b\x1c\x85\u00a0\u0301\u030cJİΣ𝄞",
    "'re",
    "<|endoftext|>",
    "ing",
]
FRAGMENTS += ["\u1100", "\u1161", "\u212b", "ß", "ǅ", "語"]


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def both_encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def count_bins_used(histogram, capacity, groups=64):
    runs = plan_bins(histogram, capacity, groups)
    packed = Counter()
    for run in runs:
        assert run.count > 0 and run.room >= 0
        assert (
            sum(length * count for length, count in run.contents) == capacity - run.room
        )
        for length, count in run.contents:
            packed[length] += count * run.count
    assert packed == Counter(histogram)
    return sum(run.count for run in runs)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    _, encoded = encoder.encode([pa.array(texts[:1]), pa.array(texts)])
    actual = [
        ids.view(TOKEN_DTYPE).tolist()
        for ids in np.split(encoded.data, encoded.bounds[1:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**10)), st.integers(1, 20))
def test_bin_plan_packs_every_item_exactly_once(histogram, groups):
    total_length = sum(length * count for length, count in histogram.items())
    assert count_bins_used(histogram, 50, groups) <= 2 * total_length / 50 + 1


def test_bin_configurations_are_optimal_where_best_fit_is_not():
    # Best-fit decreasing uses 11/9 of the optimal number of bins on these lengths.
    assert count_bins_used({510: 6000, 270: 6000, 260: 6000, 230: 12000}, 1000) == 9000


def test_bin_plan_is_near_optimal_for_a_billion_documents():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 0.9, 100_000).astype(int) % 2048 + 1
    )
    histogram = {
        length: 10_000 * count for length, count in Counter(lengths.tolist()).items()
    }
    assert count_bins_used(histogram, 2048) < 1.001 * 10_000 * lengths.sum() / 2048


def test_packing_round_trips_every_document(spark):
    texts = [make_random_text(n, 3 * n) for n in range(150)] + [
        "a " * n for n in (2046, 2047, 2048, 90_000)
    ]
    texts += EDGE_CASE_TEXTS
    ids = [*range(len(texts)), 5, None, None]
    texts += [texts[5], "no id", None]
    docs = documents(spark, texts, ids).selectExpr(
        "*", "1 AS length", "2 AS rank", "3 AS task"
    )
    pieces_df = pack_documents(docs)
    rows = records(pieces_df, "sequence_id", "offset")

    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    expected = Counter()
    for doc_id, text in zip(ids, texts):
        tokens = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        for start in range(0, len(tokens), 2048):
            expected[
                doc_id, start // 2048, start, tokens[start : start + 2048].tobytes()
            ] += 1
    assert (
        Counter((r["doc_id"], r["piece"], r["start"], r["ids"]) for r in rows)
        == expected
    )

    sequences = {}
    for row in rows:
        prefix = sequences.get(row["sequence_id"], b"")
        assert (4 * row["offset"], 4 * row["length"]) == (len(prefix), len(row["ids"]))
        assert (
            row["ids_crc32"] == zlib.crc32(row["ids"])
            and row["offset"] + row["length"] <= 2048
        )
        sequences[row["sequence_id"]] = prefix + row["ids"]
    assert {
        r["sequence_id"]: r["ids"] for r in records(assemble_sequences(pieces_df))
    } == sequences
    assert len(sequences) <= math.ceil(1.02 * sum(row["length"] for row in rows) / 2048)


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).collect() == []
