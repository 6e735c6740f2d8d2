"""Numpy idioms for the work inside tasks: ragged ranges, runs and 64-bit hashes."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + size)``, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the part that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each part; zero for an empty one."""
    filled = bounds[:-1] < bounds[1:]
    found = np.add.reduceat(values, bounds[:-1][filled])
    sums = np.zeros(len(filled), found.dtype)
    sums[filled] = found
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def chunk_segments(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole parts that hold at most ``size`` together; a larger part stands alone."""
    first = 0
    while first < len(bounds) - 1:
        last = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        )
        yield first, last
        first = last


def lookup_sorted(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's index in the sorted ``table``, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    places = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[places] == values, places, -1)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble integers one to one into 64 bits."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * int(_GOLDEN) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def doubling_steps(known: int, length: int) -> Iterator[int]:
    """Steps that grow ``known`` to exactly ``length``, none longer than what is known by then."""
    while known < length:
        step = min(known, length - known)
        yield step
        known += step


def window_hashes(symbols: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of every ``length`` consecutive ``symbols``, which are 64-bit hashes themselves."""
    hashes = symbols
    for step, factor in zip(doubling_steps(1, length), mix64(np.arange(64), seed) | 1):
        head = hashes[:-step] * factor
        head ^= head >> 32
        head += hashes[step:]
        hashes = head
    return hashes


def sliding_argmin(ranks: np.ndarray, length: int) -> np.ndarray:
    """The index of the first smallest among every ``length`` consecutive 33-bit ``ranks``."""
    least = ranks.astype(np.uint64, copy=False) << 31 | np.arange(
        len(ranks), dtype=np.uint64
    )
    for step in doubling_steps(1, length):
        least = np.minimum(least[:-step], least[step:])
    return (least & (2**31 - 1)).view(np.int64)


def log_sum_exp(scores: np.ndarray) -> np.ndarray:
    """The logarithm of each row's sum of exponentials."""
    peak = scores.max(axis=1, keepdims=True)
    shifted = scores - peak
    return peak[:, 0] + np.log(np.exp(shifted, out=shifted).sum(axis=1))


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * scores)
