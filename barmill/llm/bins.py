"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram.

Bins with identical contents are handled as one group, so time and memory depend only on the
capacity and not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

_SMALL_ITEM_DIVISORS = (8, 4, 3)
_TOLERANCE = 1e-4


class BinGroup(NamedTuple):
    """``count`` identical bins with free capacity ``room`` and (length, quantity) ``contents``."""

    room: int
    contents: tuple[tuple[int, int], ...]
    count: int


def plan_bins(
    histogram: dict[int, int], capacity: int, num_groups: int = 64
) -> list[BinGroup]:
    """Pack ``histogram[length]`` items of each length from 1 to ``capacity`` into few bins.

    Large items are split into ``num_groups`` equal-count groups and rounded up to their group's
    maximum length. A linear program finds the best mix of configurations for those sizes. Actual
    items then replace the rounded ones, and small items are added by best-fit decreasing. The best
    small-item threshold depends on the length distribution, so several are tried.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    plans = (
        _build_plan(counts, capacity // divisor, capacity, num_groups)
        for divisor in _SMALL_ITEM_DIVISORS
    )
    return min(plans, key=lambda plan: sum(group.count for group in plan))


def _build_plan(
    counts: np.ndarray, small_threshold: int, capacity: int, num_groups: int
) -> list[BinGroup]:
    large_counts = np.zeros_like(counts)
    large_counts[small_threshold + 1 : capacity] = counts[
        small_threshold + 1 : capacity
    ]
    other_counts = counts - large_counts
    bin_groups = []
    if large_counts.any():
        for slots, num_bins in _solve_configuration_lp(
            *_round_up_lengths(large_counts, num_groups), capacity
        ):
            bin_groups += _fill_slots(slots, num_bins, large_counts, capacity)
    return _best_fit_decreasing(bin_groups, other_counts + large_counts, capacity)


def _round_up_lengths(
    counts: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the groups' maximum lengths, ascending, and the number of items rounded to each."""
    cumulative = np.cumsum(counts)
    sizes = np.unique(
        np.searchsorted(
            cumulative, -(-cumulative[-1] * np.arange(1, num_groups + 1) // num_groups)
        )
    )
    return sizes, np.diff(cumulative[sizes], prepend=0)


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP and return (slot sizes, bin count) pairs, counts rounded down.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). The demand is
    perturbed to avoid degenerate pivots.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    bin_counts = inverse @ (
        demand + np.random.default_rng(0).uniform(1e-3, 2e-3, len(sizes))
    )
    while True:
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        ratios = np.where(direction > 1e-9, bin_counts / direction.clip(1e-9), np.inf)
        leaving = ratios.argmin()
        pivot = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot)
        bin_counts -= ratios[leaving] * direction
        basis[leaving], inverse[leaving], bin_counts[leaving] = (
            entering,
            pivot,
            ratios[leaving],
        )
    slots = (np.repeat(sizes, quantities)[::-1].tolist() for quantities in basis)
    return sorted(zip(slots, bin_counts.astype(int).tolist()), reverse=True)


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the optimal quantity of each size."""
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, int)
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        residual = capacities[:, None] - sizes
        candidates = np.where(residual >= 0, best[residual] + values, 0)
        best[capacities], choice[capacities] = candidates.max(axis=1).clip(
            0
        ), candidates.argmax(axis=1)
    quantities = np.zeros(len(sizes), int)
    free_space = capacity
    while best[free_space] > 0:
        quantities[choice[free_space]] += 1
        free_space -= sizes[choice[free_space]]
    return quantities


def _fill_slots(
    slots: list[int], num_bins: int, remaining: np.ndarray, capacity: int
) -> Iterator[BinGroup]:
    """Fill up to ``num_bins`` bins of one configuration, decrementing ``remaining`` in place.

    Each slot takes the longest item that leaves space for the later slots, so slack from rounding
    carries over to the next slot. Any space left after the last slot is filled the same way.
    """
    while num_bins:
        contents, free_space = Counter(), capacity - sum(slots)
        for slot in chain(slots, repeat(0)):
            free_space += slot
            if len(candidates := np.flatnonzero(remaining[: free_space + 1])):
                length = int(candidates[-1])
                contents[length] += 1
                remaining[length] -= 1
                free_space -= length
            elif not slot:
                break
        if not contents:
            return
        extra_bins = int(
            min(
                num_bins - 1,
                *(
                    remaining[length] // quantity
                    for length, quantity in contents.items()
                ),
            )
        )
        for length, quantity in contents.items():
            remaining[length] -= extra_bins * quantity
        num_bins -= extra_bins + 1
        yield BinGroup(free_space, tuple(contents.items()), extra_bins + 1)


def _best_fit_decreasing(
    bin_groups: list[BinGroup], counts: np.ndarray, capacity: int
) -> list[BinGroup]:
    """Place each item, longest first, in the fullest bin it fits, opening a new bin if needed."""
    bin_groups = sorted(bin_groups)
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(bin_groups, length, key=lambda group: group.room)
            group = (
                bin_groups.pop(index)
                if index < len(bin_groups)
                else BinGroup(capacity, (), remaining)
            )
            per_bin = min(group.room // length, remaining)
            num_bins = min(group.count, remaining // per_bin)
            insort(
                bin_groups,
                BinGroup(
                    group.room - length * per_bin,
                    (*group.contents, (length, per_bin)),
                    num_bins,
                ),
            )
            if group.contents and num_bins < group.count:
                insort(bin_groups, group._replace(count=group.count - num_bins))
            remaining -= num_bins * per_bin
    return bin_groups
