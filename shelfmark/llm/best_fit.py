"""Best-fit-decreasing bin packing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024)."""

from collections import defaultdict

import numpy as np


class BinCapacityTree:
    """Segment tree that indexes bins by remaining capacity.

    Each node stores the maximum remaining capacity of any bin in its range, so finding the best-fit
    bin for an item takes ``O(log(capacity))`` time, regardless of the number of bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._set(remaining, remaining)

    def pop_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for a positive ``length``. Return its ID and remaining capacity, or None if none fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining

    def _set(self, leaf: int, value: int) -> None:
        node = self._leaves + leaf
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin ID. Lengths must be in ``1 .. capacity``; ties are packed in input order."""
    assignments = np.empty(len(lengths), np.int64)
    open_bins = BinCapacityTree(capacity)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, remaining = open_bins.pop_tightest(length) or (num_bins, capacity)
        open_bins.add(bin_id, remaining - length)
        assignments[item], num_bins = bin_id, max(num_bins, bin_id + 1)
    return assignments
