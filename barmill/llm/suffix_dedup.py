"""Byte-level substring deduplication using suffix arrays built by bucket-pointer refinement.

A single suffix array over the corpus would shuffle eight bytes per input byte, several times.
Instead, suffixes are partitioned by minimizer (the lowest-hash anchor in their leading bytes),
which co-locates suffixes with a common prefix. Suffixes with a unique minimizer are already known
to be unique. Each task sorts its remaining suffixes in small arrays, following
Schürmann and Stoye, *An incomplex algorithm for fast suffix array construction* (2007).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barmill.llm.arrays import (
    doubling_steps,
    sliding_argmin,
    run_offsets,
    window_hashes,
)
from barmill.llm.exchange import Prints
from barmill.llm.frames import apply_text_udf, text_bytes, unwrap_docs
from barmill.llm.repeats import SPANS_TYPE, Search, Spans, Chunk, with_repeated_spans
from barmill.llm.texts import Texts, to_list_array

_Q = 7


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every sequence of ``length`` bytes in ``text`` that occurs more than once.

    All occurrences are removed, including the first. They may overlap or fall within one text, but
    never span texts, and are detected on the original input. Adds ``n_bytes``, ``n_removed``,
    ``spans`` (maximal removed byte ranges, end exclusive) and ``kept``, which is binary because
    removing a span may split a multi-byte character.

    Each row is a separate document regardless of its ID, so duplicate rows have their text removed.
    A null text is treated as empty, and a text shorter than ``length`` is unchanged. Empty input
    produces empty output.
    """
    anchor_length = max(1, length // 3)
    density = 2 / (length - anchor_length + 2)
    search = Search(
        length,
        anchor_length,
        density,
        Texts.of,
        _select_minimizers,
        _find_repeated_suffixes,
    )
    schema = f"n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    deduplicated = apply_text_udf(
        _remove_spans, schema, text=text_bytes(), spans="spans"
    )
    result_df = with_repeated_spans(docs, search).withColumn("cut", deduplicated)
    return unwrap_docs(
        result_df, "cut.n_bytes", "cut.n_removed", "cut.spans", "cut.kept"
    )


def sort_suffixes(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted on the first ``depth`` bytes and each suffix's bucket pointer.

    A suffix stops at the end of its text. A bucket is a range of the array whose suffixes share the
    prefix compared so far, and its pointer is the start of that range. Suffixes are initially
    bucketed by q-gram. Each bucket is refined by sorting its suffixes on the pointers of the
    suffixes a fixed offset later, and the updated pointers are then used to refine its sub-buckets.
    All unresolved buckets are refined in one vectorised step, so the offset doubles at each level.
    """
    positions = np.arange(len(texts.data))
    suffix_lengths = np.repeat(texts.bounds[1:], np.diff(texts.bounds)) - positions
    sorted_depth = min(_Q, depth)
    sizes = np.minimum(suffix_lengths, sorted_depth)
    qgrams = texts.octets(positions, sizes).byteswap() | sizes.astype(np.uint64)
    suffix_array = np.argsort(qgrams)
    pointers = np.empty(len(positions), np.int64)

    def split_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Create a bucket for each run of equal keys and return the slots still unresolved."""
        offsets = run_offsets(keys)
        suffixes = suffix_array[slots]
        bucket_sizes = np.diff(offsets)
        pointers[suffixes] = np.repeat(slots[offsets[:-1]], bucket_sizes)
        return slots[
            np.repeat(bucket_sizes > 1, bucket_sizes)
            & (suffix_lengths[suffixes] >= sorted_depth)
        ]

    slots = split_buckets(positions, qgrams[suffix_array])
    for offset in doubling_steps(sorted_depth, depth):
        suffixes = suffix_array[slots]
        next_ranks = pointers.take(suffixes + offset, mode="clip") + 1
        keys = pointers[suffixes] << 32 | np.where(
            suffix_lengths[suffixes] > offset, next_ranks, 0
        )
        order = np.argsort(keys, kind="stable")
        suffix_array[slots] = suffixes[order]
        sorted_depth += offset
        slots = split_buckets(slots, keys[order])
    return suffix_array, pointers


def _select_minimizers(search: Search, stretch: Chunk, rows: np.ndarray) -> Prints:
    hashes = window_hashes(stretch.symbols, search.anchor_length)
    minimizers = sliding_argmin(hashes >> 32, search.length - search.anchor_length + 1)
    minimizers[stretch.left < search.length] = -1
    windows = run_offsets(minimizers)[:-1]
    windows = windows[minimizers[windows] >= 0]
    anchors = minimizers[windows]
    return Prints.of(
        rows[windows], stretch.positions[windows] + anchors - windows, hashes[anchors]
    )


def _find_repeated_suffixes(
    search: Search, excerpts: Texts, _leads: np.ndarray
) -> np.ndarray:
    """Return the starts of suffixes at least one window long that share their final bucket."""
    _, pointers = sort_suffixes(excerpts, search.length)
    candidates = np.flatnonzero(np.bincount(pointers)[pointers] > 1)
    ends = np.repeat(excerpts.bounds[1:], np.diff(excerpts.bounds))
    return candidates[candidates + search.length <= ends[candidates]]


def _remove_spans(batch: pa.RecordBatch) -> dict:
    texts = Texts.of(batch["text"])
    spans = Spans.of(batch["spans"], texts.bounds)
    starts = np.sort(np.append(texts.bounds[:-1], spans.ends))
    ends = np.sort(np.append(spans.starts, texts.bounds[1:]))
    text_indices = np.arange(len(texts.bounds))
    segments = to_list_array(
        text_indices + np.searchsorted(spans.texts, text_indices),
        texts.cut_apart(starts, ends),
    )
    return {
        "n_bytes": np.diff(texts.bounds),
        **spans.report(texts.bounds),
        "kept": pc.binary_join(segments.cast(pa.list_(pa.binary())), b""),
    }
