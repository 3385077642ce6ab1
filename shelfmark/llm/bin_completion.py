"""Bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

A branch-and-bound search that fills one bin at a time. It places the largest remaining item in the bin
and branches on the undominated completions, fullest first. Using fewer bins than the incumbent puts
an upper bound on total wasted capacity, and branches that exceed it are pruned.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

from shelfmark.llm.arrays import lengths_to_offsets, parent_row_indices
from shelfmark.llm.best_fit import best_fit_decreasing

BinCompletion = tuple[int, ...]


def complete_bins(lengths: np.ndarray, capacity: int, max_steps: int) -> np.ndarray:
    """Return each item's zero-based bin ID in the best packing found within ``max_steps`` search steps.

    Best-fit decreasing is the initial incumbent, so the result is never worse than that. It is optimal
    if it meets :func:`lower_bound` or if the search finishes before reaching the step limit.
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    improved = _BinCompletionSearch(lengths, capacity, max_steps).below(
        int(incumbent.max(initial=-1)) + 1
    )
    if improved:
        incumbent[np.argsort(lengths, kind="stable")] = parent_row_indices(
            [*map(len, improved)]
        )[np.argsort(np.concatenate(improved))]
    return incumbent


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bin count, treating space that large items leave and others cannot fill as waste."""
    sizes = np.arange(capacity + 1)
    residual_counts = np.bincount(
        capacity - lengths[2 * lengths > capacity], minlength=capacity + 1
    )
    waste = lengths_to_offsets(
        (residual_counts - np.bincount(lengths, minlength=capacity + 1)) * sizes
    ).max()
    return int(-(-(lengths.sum() + waste) // capacity))


class _RemainingItems:
    """Multiset of unpacked item lengths, with a bitset and a reversed bitset of the lengths present."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.counts = Counter(lengths.tolist())
        self._capacity = capacity
        self.present = sum(1 << length for length in self.counts)
        self._mirrored = sum(1 << capacity - length for length in self.counts)

    def change(self, length: int, delta: int) -> None:
        old_count = self.counts[length]
        self.counts[length] = old_count + delta
        if not old_count or not old_count + delta:
            self.present ^= 1 << length
            self._mirrored ^= 1 << self._capacity - length

    def smallest(self) -> int:
        return (
            (self.present & -self.present).bit_length() - 1
            if self.present
            else self._capacity + 1
        )

    def with_partner(self, total: int) -> int:
        """Return a bitset of the remaining lengths for which ``total - length`` is also present."""
        return self.present & self._mirrored >> self._capacity - total


class _BinCompletionSearch:
    """Depth-first search. A yielded completion's items stay out of the remaining items until its generator resumes."""

    def __init__(self, lengths: np.ndarray, capacity: int, max_steps: int):
        self._stock = _RemainingItems(lengths, capacity)
        self._capacity = capacity
        self._steps = max_steps
        self._total = int(lengths.sum())
        self._bound = lower_bound(lengths, capacity)
        self._bins = 0

    def below(self, num_bins: int) -> list[BinCompletion]:
        """Return the best packing found with fewer than ``num_bins`` bins, or an empty list if none is found."""
        self._bins, best, path, waste_stack = num_bins, [], [], [0]
        stack, max_depth = [self._fillings(0)], 0
        while stack and self._bins > self._bound:
            completion = next(stack[-1], None)
            if completion:
                path.append(completion)
                waste_stack.append(waste_stack[-1] + self._capacity - sum(completion))
                stack.append(self._fillings(waste_stack[-1]))
                continue
            if len(path) > max_depth or not self._stock.present:
                max_depth = max(max_depth, len(path))
                packing = path + self._best_fit_rest()
                if len(packing) < self._bins:
                    self._bins, best = len(packing), packing
            del stack[-1], path[-1:], waste_stack[-1]
        return best

    def _fillings(self, waste: int) -> Iterator[BinCompletion]:
        """Yield undominated completions of the largest item's bin that can still beat the incumbent, fullest first."""
        if not self._stock.present:
            return
        largest = self._stock.present.bit_length() - 1
        self._stock.change(largest, -1)
        residual = self._capacity - largest
        for slack in range(residual + 1):
            if (
                waste + slack > (self._bins - 1) * self._capacity - self._total
                or self._steps <= 0
            ):
                break
            if self._stock.counts[residual - slack]:
                # This item dominates every subset whose total length is at most its own.
                yield from (
                    (largest, *subset)
                    for subset in self._subsets(residual - slack, 1, residual)
                )
                break
            for count in range((residual - slack) // self._stock.smallest() + 1):
                for subset in self._subsets(residual - slack, count, residual):
                    if not self._is_dominated(subset, slack):
                        yield largest, *subset
        self._stock.change(largest, 1)

    def _subsets(
        self, total: int, count: int, max_length: int
    ) -> Iterator[BinCompletion]:
        """Yield descending tuples of ``count`` lengths, each at most ``max_length``, that sum to ``total``.

        The most balanced subsets come first, which saves small items for bins that nothing else can complete.
        """
        self._steps -= 1
        if not count or not total:
            if count == total:
                yield ()
            return
        min_length = -(-total // count)
        candidates = (
            self._stock.with_partner(total) if count == 2 else self._stock.present
        ) & (2 << min(max_length, total)) - 1
        candidates &= -1 << min_length
        while candidates and self._steps > 0:
            first = (candidates & -candidates).bit_length() - 1
            candidates ^= 1 << first
            self._stock.change(first, -1)
            for rest in self._subsets(total - first, count - 1, first):
                yield first, *rest
            self._stock.change(first, 1)

    def _is_dominated(self, subset: BinCompletion, slack: int) -> bool:
        """Check whether an unpacked item could be added to ``subset``, or replace several items or a smaller one."""
        single_sums, multi_sums = 0, 0
        for length in subset:
            multi_sums |= (single_sums | multi_sums) << length
            single_sums |= 1 << length
        dominating_lengths = _dilate_bits(multi_sums, slack + 1) | _dilate_bits(
            (single_sums | 1) << 1, slack
        )
        return bool(dominating_lengths & self._stock.present)

    def _best_fit_rest(self) -> list[BinCompletion]:
        lengths = np.fromiter(self._stock.counts.elements(), np.int64)
        self._steps -= len(lengths)
        lengths_by_bin: dict[int, list[int]] = {}
        for bin_id, length in zip(
            best_fit_decreasing(lengths, self._capacity).tolist(), lengths.tolist()
        ):
            lengths_by_bin.setdefault(bin_id, []).append(length)
        return [*map(tuple, lengths_by_bin.values())]


def _dilate_bits(bits: int, width: int) -> int:
    """Expand each set bit into a run of ``width`` bits, extending toward the most significant bit."""
    covered = 1
    while covered < width:
        bits |= bits << min(covered, width - covered)
        covered *= 2
    return bits if width else 0
