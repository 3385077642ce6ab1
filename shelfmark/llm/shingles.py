"""Vectorised 64-bit hashing of words and word shingles.

A word is a run of bytes other than ASCII whitespace.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfmark.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_view,
    changes,
    mix64,
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

_IS_WORD_BYTE = np.array([not bytes([code]).isspace() for code in range(256)])
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_PREFIX_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def marked_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and length of each run of True in ``mask``, and each text's offsets into those runs."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return (
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts,
        np.searchsorted(starts, offsets),
    )


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return marked_spans(_IS_WORD_BYTE[data], offsets)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span, reading it in 8-byte blocks."""
    block_counts = (lengths + 7) // 8
    block_starts = concat_ranges(0, block_counts) * 8
    remaining_bytes = np.repeat(lengths, block_counts) - block_starts
    blocks = (
        uint64_windows(data)[np.repeat(starts, block_counts) + block_starts]
        & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return row_sums(
        mix64(blocks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(block_counts),
    )


def shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle of ``width`` consecutive words. A shorter, non-empty text yields one shingle of all its words."""
    word_counts = np.diff(offsets)
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row of a ragged array."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = changes(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes after ASCII lowercasing. Null or blank texts have none."""
    data, offsets = byte_view(texts)
    starts, lengths, word_offsets = word_spans(data, offsets)
    return distinct(
        *shingle_hashes(
            span_hashes(_LOWER_CASE[data], starts, lengths), word_offsets, width
        )
    )
