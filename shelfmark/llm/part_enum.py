"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets have similar sizes and a small Hamming distance. Set sizes are bucketed into bands. For
each band, the domain is hash-partitioned into enough groups that any similar pair has a group with at
most ``omitted`` differences. Each group is partitioned again into ``parts``, and every combination of
``omitted`` parts yields one signature: the hash of the set's elements in the remaining parts. At least
one combination omits all the differences, so the pair is guaranteed to share a signature.
"""

from fractions import Fraction
from itertools import combinations
from math import ceil, comb

import numpy as np

from shelfmark.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
)

MAX_SET_SIZE = 2**31
BAND_RATIO = Fraction(3, 2)
# Use more groups than the recall guarantee requires, so that a set can drop its most frequent signatures.
SURPLUS = 1.15


class PartEnum:
    """Signature scheme for finding pairs with a Jaccard similarity of at least ``threshold``.

    A pair is matched in the size band of its larger set. Each set therefore emits signatures for its
    own band (``step`` 0) and, if a similar set can be that large, for the next band (``step`` 1).
    """

    STEPS = (0, 1)

    def __init__(self, threshold: float, parts: int = 3, omitted: int = 1):
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        if not 0 < self.threshold <= 1 or not 0 <= omitted < parts:
            raise ValueError(
                "the threshold must lie in (0, 1], and a signature must keep at least one part"
            )
        self.parts, self.omitted = parts, omitted
        upper_bounds = [4]
        while upper_bounds[-1] * self.threshold < MAX_SET_SIZE:
            upper_bounds.append(
                ceil(upper_bounds[-1] * max(BAND_RATIO, 1 / self.threshold))
            )
        self._tops = np.array(upper_bounds)
        self._groups = np.ceil(
            SURPLUS * (self._distance(2 * self._tops) + 1) / (omitted + 1)
        ).astype(np.int64)
        self._subsets = np.array(list(combinations(range(parts), parts - omitted)))

    def is_similar(
        self, intersection_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the threshold. ``total_size`` is the sum of the two set sizes."""
        return (
            self.threshold.denominator * intersection_size
            >= self.threshold.numerator * (total_size - intersection_size)
        )

    def signatures(
        self, elements: np.ndarray, offsets: np.ndarray, step: int
    ) -> tuple[np.ndarray, ...]:
        """Return the row index, group index and hash of each signature for a ragged array of sets.

        Sets that can only match exact duplicates get no signatures.
        """
        sizes = np.diff(offsets)
        bands, max_distances = self._bands(sizes, step)
        group_counts = np.where(max_distances > 0, self._groups[bands], 0)
        eligible_sizes = np.where(max_distances > 0, sizes, 0)
        elements = elements[concat_ranges(offsets[:-1], eligible_sizes)]
        part_indices = (elements >> 1).view(np.int64) % np.repeat(
            group_counts * self.parts, eligible_sizes
        )
        part_sums = np.zeros(group_counts.sum() * self.parts, np.uint64)
        np.add.at(
            part_sums,
            part_indices
            + np.repeat(
                lengths_to_offsets(group_counts)[:-1] * self.parts, eligible_sizes
            ),
            elements,
        )

        n_subsets = len(self._subsets)
        projections = (
            part_sums.reshape(-1, self.parts)[:, self._subsets].sum(axis=2).ravel()
        )
        rows = parent_row_indices(group_counts * n_subsets)
        signature_indices = concat_ranges(0, group_counts * n_subsets)
        return (
            rows,
            signature_indices // n_subsets,
            mix64(
                projections + mix64(signature_indices * len(self._tops) + bands[rows])
            ),
        )

    def spare(self, sizes: np.ndarray, step: int) -> np.ndarray:
        """Return each set's budget for pruning signatures, in units of Hamming distance.

        A group with no shared signature implies at least ``omitted + 1`` differences. Summed over all
        groups, this lower bound exceeds the maximum distance to a similar set. Pruning can use up the
        slack and the set will still share a signature with every similar set.
        """
        bands, max_distances = self._bands(sizes, step)
        return self._groups[bands] * (self.omitted + 1) - (max_distances + 1)

    def costly_ranks(self) -> list[int]:
        """Return the ranks n at which dropping a group's n-th signature costs one unit of pruning budget."""
        return [
            comb(self.parts - self.omitted + prior_cost, prior_cost)
            for prior_cost in range(self.omitted + 1)
        ]

    def _bands(self, sizes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's band at this step and its maximum Hamming distance to a similar set matched there."""
        base_bands = np.searchsorted(self._tops, sizes)
        max_match_sizes = np.minimum(
            sizes * self.threshold.denominator // self.threshold.numerator,
            self._tops[base_bands + step],
        )
        return base_bands + step, np.where(
            max_match_sizes > step * self._tops[base_bands],
            self._distance(sizes + max_match_sizes),
            0,
        )

    def _distance(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between similar sets whose sizes sum to ``total_size``."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return total_size * ratio.numerator // ratio.denominator
