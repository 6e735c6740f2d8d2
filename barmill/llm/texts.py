"""Flat NumPy representations of Arrow text columns, used to avoid per-word Python loops."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barmill.llm.arrays import (
    sizes_to_offsets,
    mix64,
    segment_sums,
    chunk_segments,
    concat_ranges,
)

SLICE_BYTES = 1 << 20

# Lookup tables marking word bytes: either everything except ASCII whitespace, or ASCII letters,
# digits and all non-ASCII bytes.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(bytes([value]).isalnum() or value > 127 for value in range(256))


class Texts(NamedTuple):
    """Concatenated UTF-8 bytes of several texts; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return self._replace(data=np.frombuffer(self.data.tobytes().lower(), np.uint8))

    def words(self, alphabet: bytes = NOT_SPACE) -> "Words":
        """Split each text into words, defined as maximal runs of bytes marked in ``alphabet``."""
        is_word_byte = np.frombuffer(self.data.tobytes().translate(alphabet), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each byte in ``[start, end)``."""
        return mix64(np.arange(256)).take(self.data[start:end])

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte ranges as a binary column."""
        sizes = ends - starts
        return _to_binary_array(
            self.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def cut_apart(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract sorted, non-overlapping byte ranges; several times faster than ``cut``."""
        offsets = np.append(np.column_stack([starts, ends]), len(self.data))
        return _to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def octets(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Pack each range's first 1-8 bytes into a little-endian uint64. Ranges must be sorted."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        padded = np.append(self.data[starts[0] : starts[-1] + 8], np.zeros(8, np.uint8))
        unaligned = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
        return unaligned[starts - starts[0]] & masks.take(sizes, mode="clip")


class Words(NamedTuple):
    """Byte ranges of the words in ``texts``; text i contains words ``bounds[i]:bounds[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as a binary column."""
        return self.texts.cut_apart(self.starts, self.ends)

    def hashes(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word in ``[start, end)``."""
        starts = self.starts[start:end]
        sizes = self.ends[start:end] - starts
        hashes = self.texts.octets(starts, sizes) ^ mix64(sizes)
        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) // 8
        indices = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tails = self.texts.octets(
            starts[indices] + offsets, sizes[indices] - offsets
        ) ^ mix64(offsets, seed=1)
        hashes[long_words] += segment_sums(mix64(tails), sizes_to_offsets(tail_counts))
        return mix64(hashes)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the text of each word range, including the separators between words."""
        return self.texts.cut(self.starts[starts], self.ends[ends - 1])


def text_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each text, or zero for nulls."""
    return pc.binary_length(column).fill_null(0).to_numpy()


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of ``text`` to limit memory usage."""
    for batch in batches:
        for start, end in chunk_segments(
            sizes_to_offsets(text_sizes(batch["text"])), size
        ):
            yield batch.slice(start, end - start)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build a list column by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
