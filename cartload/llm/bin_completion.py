"""Bin packing by bin completion, a branch-and-bound search that fills one bin at a time.

From Korf, "An Improved Algorithm for Optimal Bin Packing" (2003). Each node takes the largest remaining item and
branches on the undominated completions of its bin. Best-fit decreasing provides the initial incumbent. A branch is
pruned when its total wasted space exceeds what a packing with fewer bins allows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np

Bin = list[int]

STEPS_PER_ITEM = 20

_MIN_SEARCH_STEPS = 50_000


def pack_bins(
    sizes: Sequence[int], capacity: int, steps_per_item: int = STEPS_PER_ITEM
) -> list[Bin]:
    """Pack items into as few bins as the search can find. Sizes must be positive and at most `capacity`.

    The result is optimal if the search completes or reaches the lower bound within its step budget. Otherwise it is
    the best packing found, which includes every item and is never worse than best-fit decreasing.
    """
    best, min_bins, total_size = (
        best_fit_decreasing(sizes, capacity),
        lower_bound(sizes, capacity),
        sum(sizes),
    )
    unpacked = _UnpackedItems(
        sizes, capacity, max(_MIN_SEARCH_STEPS, steps_per_item * len(sizes))
    )
    packed_bins: list[Bin] = []
    total_waste = 0

    def get_waste_budget() -> int:
        return (len(best) - 1) * capacity - total_size - total_waste

    branches = [unpacked.fillings(get_waste_budget())]
    while branches and len(best) > min_bins:
        completion = next(branches[-1], None) if get_waste_budget() >= 0 else None
        if completion:
            unpacked.take(completion)
            packed_bins.append(completion)
            total_waste += capacity - sum(completion)
            if not unpacked.sizes and len(packed_bins) < len(best):
                best = list(packed_bins)
            branches.append(unpacked.fillings(get_waste_budget()))
        elif unpacked.steps_left <= 0:
            return min(
                best,
                packed_bins + best_fit_decreasing(unpacked.counts.elements(), capacity),
                key=len,
            )
        else:
            branches.pop()
            if packed_bins:
                total_waste -= capacity - sum(packed_bins[-1])
                unpacked.put_back(packed_bins.pop())
    return best


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(open_bins, (size,))
        if index == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = open_bins.pop(index)
        bins[bin_id].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute the Martello-Toth bound on bin count from total size plus unavoidable waste in bins with large items."""
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    all_sizes = np.arange(capacity + 1)
    residual_counts = np.where(2 * all_sizes < capacity, counts[::-1], 0)
    min_waste = np.cumsum((residual_counts - counts) * all_sizes).max()
    return -(-int(counts @ all_sizes + min_waste) // capacity)


class _UnpackedItems:
    """Multiset of unpacked items. Before resuming a `fillings` generator, restore the items it started with."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)
        self.capacity = capacity
        self.steps_left = max_steps
        self._in_stock = sum(1 << size for size in self.sizes)

    def take(self, items: Bin) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]
                self._in_stock ^= 1 << size

    def put_back(self, items: Bin) -> None:
        for size in items:
            if not self.counts[size]:
                insort(self.sizes, size)
                self._in_stock |= 1 << size
            self.counts[size] += 1

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated completions of the largest item's bin, in bands of increasing waste: 0, 1, 2-3, 4-7..."""
        largest, band_min = self.sizes[-1], 0
        free_space = self.capacity - largest
        while band_min <= min(max_waste, free_space - 1):
            band_max = min(max(2 * band_min - 1, band_min), max_waste)
            for subset in self._subsets(
                free_space - band_max, free_space - band_min, len(self.sizes)
            ):
                if not self._is_dominated(subset, free_space):
                    yield [largest, *subset]
            band_min = band_max + 1
        if free_space <= max_waste and not self._is_dominated([], free_space):
            yield [largest]

    def _subsets(self, low: int, high: int, n_sizes: int) -> Iterator[Bin]:
        """Yield non-empty item subsets with a sum in `[low, high]`, using only the `n_sizes` smallest sizes."""
        sizes = self.sizes
        n_fitting = bisect_right(sizes, high, hi=n_sizes)
        n_too_small = bisect_left(sizes, low, hi=n_fitting)
        n_extendable = bisect_right(sizes, high - sizes[0], hi=n_too_small)
        for index in chain(
            reversed(range(n_too_small, n_fitting)), reversed(range(n_extendable))
        ):
            size = sizes[index]
            for n in range(min(self._n_free(size), high // size), 0, -1):
                self.steps_left -= 1
                if self.steps_left <= 0 or high // sizes[0] * size < low:
                    return
                if n * size >= low:
                    yield [size] * n
                if index and high - n * size >= sizes[0]:
                    yield from (
                        [size] * n + rest
                        for rest in self._subsets(
                            low - n * size, high - n * size, index
                        )
                    )

    def _is_dominated(self, subset: Bin, free_space: int) -> bool:
        """Return whether an excluded item could be added to `subset`, or replace items with no greater total size.

        Sets of sizes and subset sums are represented as integer bitsets.
        """
        excluded_sizes = self._in_stock
        subset_sizes = 0
        multi_item_sums = 0
        for size, n_used in Counter([self.sizes[-1], *subset]).items():
            if n_used == self.counts[size]:
                excluded_sizes ^= 1 << size
        for size in subset:
            multi_item_sums |= (multi_item_sums | subset_sizes) << size
            subset_sizes |= 1 << size
        slack = free_space - sum(subset)
        replacements = (1 | subset_sizes | multi_item_sums) << 1 if slack else 0
        span = 1
        while span < slack:
            replacements |= replacements << min(span, slack - span)
            span *= 2
        return bool((replacements | multi_item_sums) & excluded_sizes)

    def _n_free(self, size: int) -> int:
        """Count the available items of this size, excluding the largest item, which is already in the bin."""
        return self.counts[size] - (size == self.sizes[-1])
