"""Word-level substring deduplication using fixed-size blocks as anchors.

Each text is split into blocks of half a window, so every window contains a complete block. The
blocks are indexed, and the index is probed with the n-gram of the same length at every position.
Hits are then extended word by word in both directions. All hits for a block are extended together
by refining equivalence classes, so the cost scales with the number of hits rather than pairs.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barmill.llm.arrays import segment_ids, concat_ranges, run_offsets, window_hashes
from barmill.llm.exchange import Prints
from barmill.llm.frames import apply_text_udf, text_bytes, unwrap_docs
from barmill.llm.repeats import SPANS_TYPE, Search, Spans, Chunk, with_repeated_spans
from barmill.llm.texts import Texts, Words, to_list_array

_WORDS_PER_BYTE = 1 / 5


def remove_repeated_words(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every sequence of ``length`` words in ``text`` that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first. They may overlap or fall within one text, and are detected on the original input.
    Adds ``n_words``, ``n_removed``, ``spans`` (maximal removed word ranges, end exclusive) and
    ``kept`` (the remaining words joined by single spaces).

    Each row is a separate document regardless of its ID, so duplicate rows have their text removed.
    A null text has no words, and a text with fewer than ``length`` words keeps them all. Empty
    input produces empty output.
    """
    search = Search(
        length,
        (length + 1) // 2,
        _WORDS_PER_BYTE,
        _tokenize,
        _fingerprint_blocks,
        _extend_hits,
    )
    schema = f"n_words long, n_removed long, spans {SPANS_TYPE}, kept binary"
    deduplicated = apply_text_udf(
        _remove_spans, schema, text=text_bytes(), spans="spans"
    )
    result_df = with_repeated_spans(docs, search).withColumn("cut", deduplicated)
    kept_text = col("cut.kept").cast("string")
    return unwrap_docs(
        result_df, "cut.n_words", "cut.n_removed", "cut.spans", kept=kept_text
    )


def _tokenize(column: pa.Array) -> Words:
    return Texts.of(column).words()


def _fingerprint_blocks(search: Search, stretch: Chunk, rows: np.ndarray) -> Prints:
    """Fingerprint all block-length n-grams in texts that fit a window; index the aligned ones."""
    block_size = search.anchor_length
    word_counts = stretch.positions + stretch.left
    starts = np.flatnonzero(
        (stretch.left >= block_size) & (word_counts >= search.length)
    )
    positions = stretch.positions[starts]
    hashes = window_hashes(stretch.symbols, block_size)[starts]
    return Prints.of(
        rows[starts], positions, hashes, indexed=positions % block_size == 0
    )


def _extend_hits(search: Search, hits: Words, leads: np.ndarray) -> np.ndarray:
    """Extend each block in both directions and return the starts of windows shared by hits.

    A longer repeat also contains the next block, so that block's hits cover the remainder.
    """
    block_size = search.anchor_length
    margin = search.length - search.anchor_length
    word_ids = hits.strings().dictionary_encode().indices.to_numpy() + 1
    block_starts = hits.bounds[:-1] + leads
    positions = block_starts + np.arange(-margin, block_size + margin)[:, None]
    in_bounds = (positions >= hits.bounds[:-1]) & (positions < hits.bounds[1:])
    words = np.where(in_bounds, word_ids.take(positions, mode="clip"), 0)

    block_classes = _refine_equivalence_classes(
        np.zeros(len(leads), np.int64), words[margin : margin + block_size]
    )[-1]
    left_classes = _refine_equivalence_classes(block_classes, words[:margin][::-1])
    right_classes = _refine_equivalence_classes(
        block_classes, words[margin + block_size :]
    )
    windows = []
    for lead in range(margin + 1):
        classes = _refine_equivalence_classes(
            left_classes[lead], [right_classes[margin - lead]]
        )[-1]
        is_full_window = (
            in_bounds[margin - lead] & in_bounds[margin - lead + search.length - 1]
        )
        windows.append(
            block_starts[is_full_window & (np.bincount(classes)[classes] > 1)] - lead
        )
    return np.sort(np.concatenate(windows))


def _refine_equivalence_classes(
    initial: np.ndarray, steps: Iterable[np.ndarray]
) -> list[np.ndarray]:
    """Return each hit's equivalence class ID, initially and after each additional word."""
    classes = [initial]
    for words in steps:
        keys = classes[-1] << 32 | words
        order = np.argsort(keys, kind="stable")
        classes.append(np.empty_like(initial))
        classes[-1][order] = segment_ids(run_offsets(keys[order]))
    return classes


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = _tokenize(batch["text"])
    spans = Spans.of(batch["spans"], words.bounds)
    kept_indices = np.delete(
        np.arange(words.bounds[-1]),
        concat_ranges(spans.starts, spans.ends - spans.starts),
    )
    strings = words.texts.cut_apart(
        words.starts[kept_indices], words.ends[kept_indices]
    ).cast(pa.binary())
    return {
        "n_words": np.diff(words.bounds),
        **spans.report(words.bounds),
        "kept": pc.binary_join(
            to_list_array(np.searchsorted(kept_indices, words.bounds), strings), b" "
        ),
    }
