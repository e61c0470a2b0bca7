"""Bin completion (Korf, 2003): branch and bound over whole bins, seeded with best-fit decreasing.

Each step takes the largest remaining item and tries the undominated completions of its bin, fullest
first. A branch is pruned once it wastes too much capacity to improve on the best known packing.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bin = list[int]

# The search is exact but exponential in the worst case. It returns the best packing found within
# a budget of STEPS_PER_ITEM steps per item, with a minimum of MIN_STEPS in total.
STEPS_PER_ITEM = 100
MIN_STEPS = 100_000


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin that can hold it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def bin_count_lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count, accounting for unusable space next to large items.

    For any size threshold, items at least that large cannot fit in smaller gaps (Martello and
    Toth, 1990).
    """
    counts = np.bincount(np.fromiter(sizes, np.int64), minlength=capacity + 1)
    small_sizes = np.arange(capacity // 2 + 1)
    gap_counts = np.where(
        capacity - small_sizes > small_sizes, counts[capacity - small_sizes], 0
    )
    overflow = np.cumsum(((counts[small_sizes] - gap_counts) * small_sizes)[::-1]).max(
        initial=0
    )
    return int(gap_counts.sum() + -(-overflow // capacity))


def pack_sizes(
    sizes: Sequence[int], capacity: int, steps_per_item: int = STEPS_PER_ITEM
) -> list[Bin]:
    """Return the best packing found for positive ``sizes``, no worse than best-fit decreasing."""
    return _BinCompletionSearch(
        sizes, capacity, max(steps_per_item * len(sizes), MIN_STEPS)
    ).run()


class _BinCompletionSearch:
    """Depth-first search that treats items of equal size as interchangeable."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self.capacity = capacity
        self.steps = max_steps
        self.volume = sum(sizes)
        self.left = Counter(sizes)
        self.sizes = sorted(self.left)
        self.best = best_fit_decreasing(sizes, capacity)
        self.bound = bin_count_lower_bound(sizes, capacity)
        self.path: list[Bin] = []
        self.wasted = 0

    def run(self) -> list[Bin]:
        stack = [self._branch()]
        while stack and len(self.best) > self.bound and self.steps > 0:
            if not next(stack[-1], False):
                stack.pop()
            elif self._is_promising():
                stack.append(self._branch())
        return self.best

    def _is_promising(self) -> bool:
        """Decide whether to expand this path, trying best fit whenever the bin budget halves."""
        bin_budget = len(self.best) - 1 - len(self.path)
        if self.sizes and bin_budget & (bin_budget - 1):
            return True
        remaining = [size for size in self.sizes for _ in range(self.left[size])]
        self.steps -= len(remaining)
        best_fit_bins = best_fit_decreasing(remaining, self.capacity)
        if len(best_fit_bins) <= bin_budget:
            self.best = self.path + best_fit_bins
        return len(self.path) + bin_count_lower_bound(remaining, self.capacity) < len(
            self.best
        )

    def _branch(self) -> Iterator[bool]:
        """Push each undominated bin with the largest item onto the path, yield, then backtrack."""
        largest, waste = self.sizes[-1], 0
        self._take(largest, 1)
        while (
            waste <= min(self.capacity - largest, self._waste_allowed())
            and self.steps > 0
        ):
            for completion in self._fillings(self.capacity - largest - waste):
                if not self._is_dominated(completion, waste):
                    self.path.append([largest, *completion])
                    self.wasted += waste
                    yield True
                    self.wasted -= waste
                    self.path.pop()
            waste += 1
            self.steps -= 1
        self._take(largest, -1)

    def _waste_allowed(self) -> int:
        return (len(self.best) - 1) * self.capacity - self.volume - self.wasted

    def _fillings(self, total: int) -> Iterator[Bin]:
        """Yield subsets summing to ``total``, fewest items first, reserving each while in use."""
        if total == 0:
            yield []
        elif self.sizes:
            for count in range(-(-total // self.sizes[-1]), total // self.sizes[0] + 1):
                yield from self._subsets(total, count, total)

    def _subsets(self, total: int, count: int, max_size: int) -> Iterator[Bin]:
        """Yield sets of ``count`` items up to ``max_size``, balanced first to save small items."""
        self.steps -= 1
        if count == 0 or not self.sizes:
            yield from [[]] if total == count == 0 else []
            return
        start = bisect_left(self.sizes, -(-total // count))
        stop = bisect_right(
            self.sizes, min(max_size, total - (count - 1) * self.sizes[0])
        )
        for index in range(start, stop):
            size = self.sizes[index]
            for copies in range(min(self.left[size], count, total // size), 0, -1):
                if self.steps <= 0:
                    return
                self._take(size, copies)
                for subset in self._subsets(
                    total - copies * size, count - copies, size - 1
                ):
                    yield [size] * copies + subset
                self._take(size, -copies)

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check if an unpacked item fits, or can replace a smaller item or a subset no larger."""
        self.steps -= len(completion)
        subset_sums, multi_item_sums = 0, 0
        for size in completion:
            multi_item_sums |= subset_sums << size
            subset_sums |= subset_sums << size | 1 << size
        ranges = [(1, waste), *((size + 1, size + waste) for size in set(completion))]
        while multi_item_sums:
            total = multi_item_sums.bit_length() - 1
            ranges.append((total, total + waste))
            multi_item_sums ^= 1 << total
        return any(
            bisect_left(self.sizes, lo) < bisect_right(self.sizes, hi)
            for lo, hi in ranges
        )

    def _take(self, size: int, copies: int) -> None:
        """Remove items from the remaining pool, or restore them if ``copies`` is negative."""
        if not self.left[size]:
            insort(self.sizes, size)
        self.left[size] -= copies
        if not self.left[size]:
            del self.sizes[bisect_left(self.sizes, size)]
