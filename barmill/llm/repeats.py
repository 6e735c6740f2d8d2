"""Shared pipeline for detecting repeated windows of units, where a unit is a byte or a word.

Both variants fingerprint short *anchors*, chosen so that identical windows always contain the same
anchor. Then:

1. Anchors that occur only once are filtered out, which prunes most of the corpus.
2. Each window that still contains an anchor selects its minimizer, the anchor with the lowest hash.
   Adjacent windows with the same minimizer are extracted as one *excerpt*, so identical windows end
   up in excerpts with the same key.
3. Identical excerpts are marked as repeated in full and deduplicated.
4. The variant's ``compare`` function compares the few distinct excerpts for each key.
5. A hot (``crowded``) anchor may have any number of distinct excerpts. These are not grouped by
   key; their windows are counted using two independent 64-bit hashes instead.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    flatten,
    get,
    shiftright,
    struct,
    transform,
)

from barmill.llm.arrays import (
    sizes_to_offsets,
    sliding_argmin,
    segment_ids,
    segment_sums,
    chunk_segments,
    run_offsets,
    window_hashes,
)
from barmill.llm.exchange import SATURATED_COUNT, Hits, Prints, find_shared_positions
from barmill.llm.frames import assign_row_ids, staging, materialise, text_bytes
from barmill.llm.texts import Texts, Words, to_list_array, slice_batches, text_sizes
from barmill.session import ship_to_executors

SPANS_TYPE = "array<struct<start: long, end: long>>"
_CHUNK_UNITS = 1 << 15
_COMPARE_BATCH_BYTES = 1 << 18
_EXCERPT_SCHEMA = (
    "row long, start long, end long, key long, lead long, crowded boolean, text binary"
)


class Chunk(NamedTuple):
    """A bounded slice of units that may span texts, keeping working arrays small for long texts.

    ``symbols`` holds the unit hashes, with enough lookahead to complete the last window. For each
    unit, ``texts`` holds its text index, ``positions`` its offset in that text and ``left`` the
    number of units from it to the end of that text.
    """

    first: int
    symbols: np.ndarray
    texts: np.ndarray
    positions: np.ndarray
    left: np.ndarray


class Search(NamedTuple):
    """Configuration for finding repeated windows of ``length`` units.

    ``anchors`` takes a chunk and the row ID of each unit, and returns about ``anchors_per_byte``
    fingerprints per byte. ``compare`` takes the excerpts' units and anchor offsets, and returns the
    sorted start positions of all windows that occur more than once among them.
    """

    length: int
    anchor_length: int
    anchors_per_byte: float
    units: Callable[[pa.Array], Texts | Words]
    anchors: Callable[["Search", Chunk, np.ndarray], Prints]
    compare: Callable[["Search", Texts | Words, np.ndarray], np.ndarray]


class Spans(NamedTuple):
    """Sorted unit ranges and their text indices. Ranges within a text never overlap or touch."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def merged(cls, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> "Spans":
        """Merge overlapping or adjacent ranges in each text. Offsets are global across texts."""
        order = np.argsort(starts, kind="stable")
        texts = texts[order]
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (texts[1:] != texts[:-1])
        return cls(
            texts[is_boundary[:-1]], starts[is_boundary[:-1]], max_ends[is_boundary[1:]]
        )

    @classmethod
    def of(cls, column: pa.Array, offsets: np.ndarray) -> "Spans":
        """Build merged spans from a ``spans`` column and the unit ``offsets`` of its texts."""
        texts = segment_ids(
            sizes_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy())
        )
        starts, ends = (
            field.to_numpy() + offsets[texts] for field in column.flatten().flatten()
        )
        return cls.merged(texts, starts, ends)

    def report(self, offsets: np.ndarray) -> dict:
        """Return each text's ``n_removed`` unit count and its ``spans``, relative to its start."""
        span_offsets = np.searchsorted(self.texts, np.arange(len(offsets)))
        text_starts = offsets[self.texts]
        spans = pa.record_batch(
            {"start": self.starts - text_starts, "end": self.ends - text_starts}
        )
        return {
            "n_removed": segment_sums(self.ends - self.starts, span_offsets),
            "spans": to_list_array(span_offsets, spans.to_struct_array()),
        }


def with_repeated_spans(docs: DataFrame, search: Search) -> DataFrame:
    """Return each ``doc`` with ``spans``: unit ranges covering its repeated windows, or null."""
    if search.length < 1:
        raise ValueError("a window needs a length of at least 1")
    corpus, total_bytes = assign_row_ids(docs)
    texts = corpus.select("row", text_bytes())
    with staging(docs.sparkSession) as stage:
        expected_anchors = int(total_bytes * search.anchors_per_byte)
        hits = stage(
            find_shared_positions(
                texts, partial(_select_anchors, search), expected_anchors
            )
        )
        extract = partial(ship_to_executors(_extract_excerpts), search)
        excerpts = stage(texts.join(hits, "row").mapInArrow(extract, _EXCERPT_SCHEMA))
        distinct = stage(
            excerpts.groupBy("key", "lead", "crowded", "text").agg(
                expr("if(count(*) = 1, min(row), -1) AS row"),
                F.min("start").alias("start"),
            )
        )
        duplicates = excerpts.join(
            distinct.filter("row >= 0"), ["row", "start"], "left_anti"
        )
        matches = _compare_excerpts_by_key(distinct.filter("NOT crowded"), search)
        spans = (
            matches.union(duplicates.select(*matches.columns))
            .selectExpr("row", "array((start, end)) AS spans")
            .union(_find_repeats_by_count(distinct.filter("crowded"), search))
            .groupBy("row")
            .agg(flatten(collect_list("spans")).alias("spans"))
        )
        return corpus.join(materialise(spans), "row", "left")


def _iter_chunks(units: Texts | Words, length: int) -> Iterator[Chunk]:
    offsets = units.bounds
    for start in range(0, offsets[-1], _CHUNK_UNITS):
        end = min(start + _CHUNK_UNITS, offsets[-1])
        symbols = np.zeros(end - start + length - 1, np.uint64)
        hashes = units.hashes(start, start + len(symbols))
        symbols[: len(hashes)] = hashes
        texts = segment_ids(offsets.clip(start, end))
        indices = np.arange(start, end)
        yield Chunk(
            start,
            symbols,
            texts,
            indices - offsets[texts],
            offsets[1:][texts] - indices,
        )


def _select_anchors(search: Search, batch: pa.RecordBatch) -> Iterator[Prints]:
    row_ids = batch["row"].to_numpy()
    for chunk in _iter_chunks(search.units(batch["text"]), search.length):
        yield search.anchors(search, chunk, row_ids[chunk.texts])


def _extract_excerpts(
    search: Search, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        units = search.units(batch["text"])
        hits = Hits.of(batch["hits"])
        counts = np.zeros(units.bounds[-1] + search.length, np.uint8)
        counts[units.bounds[hits.texts] + hits.positions] = hits.counts
        for chunk in _iter_chunks(units, search.length):
            hashes = window_hashes(chunk.symbols, search.anchor_length)
            chunk_counts = counts[chunk.first : chunk.first + len(hashes)]
            ranks = np.where(chunk_counts, hashes >> 32, 1 << 32)
            minimizers = sliding_argmin(ranks, search.length - search.anchor_length + 1)
            minimizers[
                (chunk_counts[minimizers] == 0) | (chunk.left < search.length)
            ] = -1
            offsets = _find_window_runs(chunk, minimizers, hashes, chunk_counts)
            has_anchor = minimizers[offsets[:-1]] >= 0
            starts = offsets[:-1][has_anchor]
            ends = offsets[1:][has_anchor] + search.length - 1
            anchors = minimizers[starts]
            texts = units.cut(chunk.first + starts, chunk.first + ends)
            yield pa.record_batch(
                {
                    "row": batch["row"].take(chunk.texts[starts]),
                    "start": chunk.positions[starts],
                    "end": chunk.positions[starts] + ends - starts,
                    "key": hashes[anchors].view(np.int64),
                    "lead": anchors - starts,
                    "crowded": chunk_counts[anchors] == SATURATED_COUNT,
                    "text": texts.cast(pa.binary()),
                }
            )


def _find_window_runs(
    chunk: Chunk, minimizers: np.ndarray, hashes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the offsets of the runs of windows to extract together.

    Periodic text selects the same hot anchor at successive positions. These windows also form a
    single run, because excerpts of hot anchors are not aligned on their anchor.
    """
    offsets = run_offsets(minimizers)
    anchors = minimizers[offsets[:-1]]
    keys = hashes[anchors]
    is_hot = (anchors >= 0) & (counts[anchors] == SATURATED_COUNT)
    continues_run = is_hot[1:] & is_hot[:-1] & (keys[1:] == keys[:-1])
    return np.delete(
        offsets,
        np.flatnonzero(continues_run & (chunk.positions[offsets[1:-1]] > 0)) + 1,
    )


def _compare_excerpts_by_key(excerpts: DataFrame, search: Search) -> DataFrame:
    """Return the repeated spans of excerpts that have no exact duplicate (``row >= 0``)."""
    partitioned = (
        excerpts.drop("crowded").repartition("key").sortWithinPartitions("key")
    )
    return partitioned.mapInArrow(
        partial(_compare_batches, search), "row long, start long, end long"
    )


def _compare_batches(
    search: Search, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_key(batches):
        key_offsets = run_offsets(batch["key"].to_numpy())
        needs_comparison = segment_sums(batch["row"].to_numpy() >= 0, key_offsets) > 0
        batch = batch.filter(needs_comparison[segment_ids(key_offsets)])
        key_offsets = run_offsets(batch["key"].to_numpy())
        for start, end in chunk_segments(
            sizes_to_offsets(text_sizes(batch["text"]))[key_offsets],
            _COMPARE_BATCH_BYTES,
        ):
            sub_batch = batch.slice(
                key_offsets[start], key_offsets[end] - key_offsets[start]
            )
            units = search.units(sub_batch["text"])
            windows = search.compare(search, units, sub_batch["lead"].to_numpy())
            spans = Spans.merged(
                segment_ids(units.bounds)[windows], windows, windows + search.length
            )
            shift = (sub_batch["start"].to_numpy() - units.bounds[:-1])[spans.texts]
            row_ids = sub_batch["row"].to_numpy()[spans.texts]
            columns = {
                "row": row_ids,
                "start": spans.starts + shift,
                "end": spans.ends + shift,
            }
            yield pa.record_batch(columns).filter(row_ids >= 0)


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no key is split across batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_key_start = run_offsets(batch["key"].to_numpy())[-2]
        yield batch.slice(0, last_key_start)
        pending = [batch.slice(last_key_start)]
    yield from pending


def _find_repeats_by_count(excerpts: DataFrame, search: Search) -> DataFrame:
    """Find repeated windows by fingerprint count, keeping only enough to cover each run."""
    total_bytes = excerpts.agg(F.sum(F.length("text"))).first()[0] or 0
    texts = excerpts.select("row", "start", "text")
    hits = find_shared_positions(
        texts, partial(_fingerprint_windows, search), total_bytes
    )

    def get_start(hit: Column) -> Column:
        return shiftright(hit, 8)

    def is_needed(hit: Column, index: Column) -> Column:
        before, after = (
            get_start(get("hits", index + step)) - step for step in (-1, 1)
        )
        is_interior = before.eqNullSafe(get_start(hit)) & after.eqNullSafe(
            get_start(hit)
        )
        return ~is_interior | (get_start(hit) % search.length == 0)

    def to_span(hit: Column) -> Column:
        return struct(
            get_start(hit).alias("start"), (get_start(hit) + search.length).alias("end")
        )

    return hits.select(
        "row", transform(F.filter("hits", is_needed), to_span).alias("spans")
    )


def _fingerprint_windows(search: Search, batch: pa.RecordBatch) -> Iterator[Prints]:
    row_ids = batch["row"].to_numpy()
    starts = batch["start"].to_numpy()
    for chunk in _iter_chunks(search.units(batch["text"]), search.length):
        is_full_window = chunk.left >= search.length
        texts = chunk.texts[is_full_window]
        hashes = [
            window_hashes(chunk.symbols, search.length, seed)[is_full_window]
            for seed in (1, 2)
        ]
        yield Prints.of(
            row_ids[texts], starts[texts] + chunk.positions[is_full_window], *hashes
        )
