"""Suffix array and LCP array construction for a shard of bytes, and merging of sorted runs."""

import numpy as np

from shelfmark.llm.arrays import changes, uint64_windows

# Pack two ranks and a position into one 64-bit key, because NumPy's sort is much faster than argsort.
_BITS = 21
MAX_SHARD_BYTES = 2**_BITS - 1
_INITIAL_DEPTH = 5
_LANE_BYTES = 128


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes by at least their first ``depth`` bytes using Larsson-Sadakane prefix doubling.

    Each pass doubles the sorted depth h by ordering tied suffixes by the group of the suffix h bytes
    ahead. Singleton groups are skipped in later passes. Returns the suffix array and each position's
    group id, which is the 1-based index of the group's first entry in the suffix array.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes, not {size}")
    suffixes = np.empty(size, np.int32)
    group_ids = np.zeros(size + 1, np.int32)
    active_indices = np.arange(size, dtype=np.int32)
    prefixes = (
        uint64_windows(data)[:size].byteswap() >> (64 - 8 * _INITIAL_DEPTH)
    ).view(np.int64)
    keys = (
        prefixes << 3 | np.minimum(size - active_indices, _INITIAL_DEPTH)
    ) << _BITS | active_indices
    sorted_depth = _INITIAL_DEPTH
    while len(active_indices):
        keys.view(np.uint64).sort()
        positions = keys & MAX_SHARD_BYTES
        is_group_start = changes(keys >> _BITS)
        ranks = np.maximum.accumulate(active_indices * is_group_start) + 1
        suffixes[active_indices], group_ids[positions] = positions, ranks
        if sorted_depth >= depth:
            break
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        active_indices = active_indices[is_tied]
        positions = positions[is_tied]
        next_ranks = group_ids.take(positions + sorted_depth, mode="clip")
        keys = (
            ranks[is_tied].astype(np.int64) << _BITS | next_ranks
        ) << _BITS | positions
        sorted_depth *= 2
    return suffixes, group_ids[:size]


def compute_lcp_array(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, capped at ``depth``.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one per position, so each comparison
    resumes from there. The text is split into lanes that are processed in lockstep. Suffixes left tied
    by the sort have an LCP of ``depth``; their order is unresolved, so the next position cannot reuse it.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    is_tied = group_ids == np.append(group_ids, 0)[predecessors]
    lcp = np.zeros(size + 1, np.int64)
    words = uint64_windows(data)
    for step in range(min(_LANE_BYTES, size)):
        positions = step + np.flatnonzero(~is_tied[step::_LANE_BYTES]) * _LANE_BYTES
        prev_positions = predecessors[positions]
        max_length = np.minimum(size - np.maximum(positions, prev_positions), depth)
        length = np.clip(lcp[positions - 1] - 1, 0, max_length)
        while len(positions):
            diff_bits = words[positions + length] ^ words[prev_positions + length]
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            lcp[positions] = length = np.minimum(length + equal_bytes, max_length)
            active = (diff_bits == 0) & (length < max_length)
            positions = positions[active]
            prev_positions = prev_positions[active]
            max_length = max_length[active]
            length = length[active]
    return np.where(is_tied, depth, lcp[:size])[suffixes]


def merge_runs(
    windows: np.ndarray, run_ids: np.ndarray, window_ids: np.ndarray
) -> np.ndarray:
    """Merge sorted runs by binary search and return the ids of windows that duplicate one with a lower id.

    ``windows`` has one row of bytes per window. ``run_ids`` counts up from 0, and the windows in each run
    must be distinct and ascending. Runs are merged pairwise. Each window is prefixed with its pair id,
    so a single search handles all pairs in a merge pass.
    """
    keys = np.empty(
        len(windows), [("pair", ">u4"), ("window", np.uint8, windows.shape[1:])]
    )
    keys["window"], window_ids = windows, window_ids.copy()
    key_dtype = keys.dtype
    keys = keys.view(f"S{keys.itemsize}")
    duplicate_ids = [window_ids[:0]]
    while run_ids.any():
        keys.view(key_dtype)["pair"] = run_ids // 2
        left = np.flatnonzero(run_ids % 2 == 0)
        right = np.flatnonzero(run_ids % 2)
        insertion_points = np.searchsorted(keys[left], keys[right])
        candidates = left.take(insertion_points, mode="clip")
        is_match = keys[candidates] == keys[right]
        matched_ids = window_ids[candidates[is_match]], window_ids[right[is_match]]
        duplicate_ids.append(np.maximum(*matched_ids))
        window_ids[candidates[is_match]] = np.minimum(*matched_ids)
        merge_order = np.insert(left, insertion_points[~is_match], right[~is_match])
        keys = keys[merge_order]
        window_ids = window_ids[merge_order]
        run_ids = run_ids[merge_order] // 2
    return np.sort(np.concatenate(duplicate_ids))
