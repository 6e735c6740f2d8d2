"""Text scoring with a neural language model trained on the full corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The softmax
is class-factored: each frequent token has its own symbol (class), and the rest are grouped into
symbols by suffix. The network predicts the symbol. Within a symbol, a token's probability is
proportional to its smoothed count, with one extra pseudocount covering all unknown tokens. This
keeps the network size fixed. The token count table grows with the corpus, so it is joined rather
than collected to the driver.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    substring,
    xxhash64,
)

from barmill.llm.arrays import segment_sums, concat_ranges
from barmill.llm.frames import (
    group_by_partition_id,
    assign_row_ids,
    staging,
    materialise,
    text_bytes,
    unwrap_docs,
)
from barmill.llm.log_bilinear import CONTEXT_SIZE, LogBilinear
from barmill.llm.texts import Texts, slice_batches
from barmill.session import ship_to_executors

SMOOTHING = 0.1
SHARD_BYTES = 12 << 20
_SUFFIX_BYTES = 2
# Texts are hashed into 16 buckets. Each round trains on a bucket range, then averages the task models.
_ROUND_BOUNDS = (0, 1, 4, 16)
_BATCH_SIZES, _LEAST_STEPS = (64, 4096), 1000


class Vocabulary(NamedTuple):
    """Symbol table, ordered as frequent ``tokens``, frequent suffixes (``endings``) and a fallback."""

    tokens: list[bytes]
    endings: list[bytes]
    masses: np.ndarray

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Map each token to its symbol ID."""
        suffixes = pc.binary_slice(tokens, -_SUFFIX_BYTES)
        suffix_ids = pc.index_in(suffixes, pa.array(self.endings, tokens.type))
        suffix_ids = pc.add(suffix_ids.fill_null(len(self.endings)), len(self.tokens))
        token_ids = pc.index_in(tokens, pa.array(self.tokens, tokens.type))
        return pc.coalesce(token_ids, suffix_ids).to_numpy().astype(np.uint16)


class LanguageModel(NamedTuple):
    """A fitted model. ``counts`` holds the ``count`` per training ``token``, summing to ``total``."""

    counts: DataFrame
    total: int
    distinct: int
    symbols: Vocabulary
    network: LogBilinear


def fit_language_model(
    docs: DataFrame, tokens: int = 384, endings: int = 127
) -> LanguageModel:
    """Fit a language model on the ``text`` column.

    ``tokens`` and ``endings`` set how many frequent tokens and suffixes get their own symbol.
    Training runs for one epoch split into three rounds. In each round, tasks start from the same
    parameters and train on their own partition, then their models are averaged. Null text is
    treated as empty, and rows are not deduplicated.
    """
    if not 0 <= min(tokens, endings) <= tokens + endings < 2048:
        raise ValueError("tokens and endings must be fewer than 2048 together")
    texts = docs.select(text_bytes("text"))
    counts = texts.mapInArrow(
        ship_to_executors(_count_tokens), "token binary, count long"
    )
    counts = materialise(counts.groupBy("token").agg(F.sum("count").alias("count")))
    n_tokens, n_distinct = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    vocab = _build_vocabulary(
        counts, n_tokens + SMOOTHING * n_distinct, tokens, endings
    )
    network = LogBilinear(vocab.masses / vocab.masses.sum())
    batch_size = int(np.clip(n_tokens // _LEAST_STEPS, *_BATCH_SIZES))
    bucket = pmod(xxhash64("text"), lit(_ROUND_BOUNDS[-1]))
    for start, end in pairwise(_ROUND_BOUNDS):
        network = _train_and_average(
            network, texts.filter(bucket.between(start, end - 1)), vocab, batch_size
        )
    return LanguageModel(counts, n_tokens, n_distinct, vocab, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``score`` column with the log10 probability of each full ``text``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (the log10
    probability under a smoothed unigram baseline). Null or empty text is scored as a single end
    token. Rows are scored independently, so duplicate rows get the same result. Empty input returns
    an empty DataFrame. A model with no training data has only the unknown token and scores every
    text 0.
    """
    corpus, total_bytes = assign_row_ids(docs)
    n_shards = max(1, math.ceil(total_bytes / SHARD_BYTES))
    shard = pmod(xxhash64("row"), lit(n_shards)).alias("shard")
    shards = group_by_partition_id(
        corpus.select(shard, "row", text_bytes()), "shard", n_shards
    )
    vocab = model.symbols
    noise_probs = model.network.noise
    state = model.network.state
    log_normalisers = model.network.log_normalisers()
    log_total_mass = math.log10(model.total + SMOOTHING * (model.distinct + 1))

    def score_shard(texts: pa.Table, counts: pa.Table) -> pa.Table:
        network = LogBilinear(noise_probs, state)
        results = []
        batches = list(slice_batches(texts.to_batches()))
        tokens, batch_offsets = zip(*(_tokenize(batch["text"]) for batch in batches))
        encoded = pa.chunked_array(tokens).dictionary_encode().chunks
        dictionary = encoded[-1].dictionary
        indices = pc.index_in(
            dictionary, counts["token"].cast(dictionary.type).combine_chunks()
        )
        train_counts = counts["count"].take(indices).fill_null(0).to_numpy()
        symbols = vocab.of(dictionary)
        log_counts = np.log10(train_counts + SMOOTHING)
        log_masses = np.log10(vocab.masses)
        for batch, chunk, offsets in zip(batches, encoded, batch_offsets, strict=True):
            ids = chunk.indices.to_numpy()
            ngrams = _build_ngrams(symbols[ids], offsets)
            log_count_sums = segment_sums(log_counts[ids], offsets)
            log_probs = network.log_probabilities(ngrams, log_normalisers) / math.log(
                10
            )
            columns = {
                "row": batch["row"],
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums(train_counts[ids] > 0, offsets),
                "base_score": log_count_sums - np.diff(offsets) * log_total_mass,
                "score": log_count_sums
                + segment_sums(
                    log_probs - log_masses[ngrams[:, CONTEXT_SIZE]], offsets
                ),
            }
            results.append(pa.record_batch(columns))
        return pa.Table.from_batches(results)

    with staging(docs.sparkSession) as stage:
        shard_tokens = shards.applyInArrow(
            ship_to_executors(_distinct_tokens), "shard int, token binary"
        )
        shard_counts = group_by_partition_id(
            stage(shard_tokens.join(model.counts, "token")), "shard", n_shards
        )
        schema = (
            "row long, n_tokens long, n_known long, base_score double, score double"
        )
        scores = materialise(
            shards.cogroup(shard_counts).applyInArrow(score_shard, schema)
        )
    return unwrap_docs(corpus.join(scores, "row"), *scores.columns[1:])


def _tokenize(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat token array and each text's offsets into it. The end token is an empty string."""
    texts = Texts.of(column).lowered()
    words = texts.words()
    starts, ends = (
        np.insert(offsets, words.bounds[1:], texts.bounds[1:]) for offsets in words[1:3]
    )
    return texts.cut_apart(starts, ends), words.bounds + np.arange(len(words.bounds))


def _build_ngrams(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one n-gram per symbol, holding its context followed by the symbol itself.

    Contexts are padded at the start of each text with -1, which indexes the last context embedding.
    """
    positions = concat_ranges(np.zeros(len(offsets) - 1, int), np.diff(offsets))
    ngrams = np.empty((len(symbols), CONTEXT_SIZE + 1), np.int16)
    for lag in range(CONTEXT_SIZE + 1):
        ngrams[:, CONTEXT_SIZE - lag] = np.roll(symbols, lag)
        ngrams[positions < lag, CONTEXT_SIZE - lag] = -1
    return ngrams


def _tokenize_batches(batches: list[pa.RecordBatch]) -> pa.ChunkedArray:
    return pa.chunked_array(
        [_tokenize(batch["text"])[0] for batch in slice_batches(batches)]
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SHARD_BYTES):
        tokens, counts = _tokenize_batches([batch]).value_counts().flatten()
        yield pa.record_batch({"token": tokens.cast(pa.binary()), "count": counts})


def _distinct_tokens(texts: pa.Table) -> pa.Table:
    tokens = _tokenize_batches(texts.to_batches()).unique().cast(pa.binary())
    return pa.table(
        {"shard": pa.repeat(texts["shard"][0], len(tokens)), "token": tokens}
    )


def _build_vocabulary(
    counts: DataFrame, total_mass: float, tokens: int, endings: int
) -> Vocabulary:
    """Select the symbols and compute their smoothed counts.

    ``total_mass`` is the sum of the smoothed counts of all known tokens.
    """
    smoothed = counts.select("token", (col("count") + SMOOTHING).alias("mass"))
    token_rows = smoothed.orderBy(desc("mass"), "token").limit(tokens).collect()
    top_tokens = [bytes(row.token) for row in token_rows]
    suffix_rows = (
        smoothed.filter(
            ~F.hex("token").isin([token.hex().upper() for token in top_tokens])
        )
        .groupBy(substring("token", -_SUFFIX_BYTES, _SUFFIX_BYTES).alias("ending"))
        .agg(F.round(F.sum("mass"), 1).alias("mass"))
        .orderBy(desc("mass"), "ending")
        .limit(endings)
        .collect()
    )
    masses = np.array([row.mass for row in token_rows + suffix_rows])
    masses = np.append(masses, max(0, total_mass - masses.sum()))
    masses[len(token_rows) :] += SMOOTHING
    return Vocabulary(top_tokens, [bytes(row.ending) for row in suffix_rows], masses)


def _train_and_average(
    network: LogBilinear, texts: DataFrame, vocab: Vocabulary, batch_size: int
) -> LogBilinear:
    """Train one model replica per partition and average the parameters, weighted by token count."""
    noise_probs, state = network.noise, network.state

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = LogBilinear(noise_probs, state)
        n_tokens = 0
        for batch in slice_batches(batches):
            tokens, offsets = _tokenize(batch["text"])
            n_tokens += len(tokens)
            replica.train(
                _build_ngrams(vocab.of(tokens), offsets),
                batch_size,
                np.random.default_rng(n_tokens),
            )
        if n_tokens:
            yield pa.record_batch({"tokens": [n_tokens], "state": [replica.state]})

    averages = (
        texts.mapInArrow(train_partition, "tokens long, state array<float>")
        .select("tokens", posexplode("state"))
        .groupBy("pos")
        .agg(expr("sum(double(col) * tokens) / sum(tokens) AS value"))
        .toArrow()
    )
    return (
        LogBilinear(noise_probs, averages.sort_by("pos")["value"].to_numpy())
        if averages
        else network
    )
