"""Winnowing fingerprints (anchors) for finding duplicate byte windows without emitting a record per window.

A window's anchor is the minimum hash of its k-grams (Schleimer, Wilkerson and Aiken, "Winnowing",
2003). Identical windows have the same anchor, and adjacent windows usually do too, so one record
represents a whole *span* of consecutive windows. A window whose anchor occurs once has no duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfmark.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_view,
    changes,
    mix64,
    uint64_windows,
    run_offsets,
)

MAX_SPAN_WINDOWS = 2**16
SPAN_SCHEMA = "key long, doc_id long, start int, windows int"


def expected_windows_per_span(width: int) -> int:
    """Return the expected number of windows per span in non-repetitive text."""
    return (width - _anchor_bytes(width) + 2) // 2


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` bytes."""
    initial_width = min(width, 8)
    hashes = uint64_windows(data)[: len(data) - initial_width + 1] << np.uint64(
        64 - 8 * initial_width
    )
    for step in _doubling_shifts(initial_width, width):
        hashes = (hashes[:-step] ^ hashes[:-step] >> 29) * GOLDEN_RATIO_64 + hashes[
            step:
        ]
    return mix64(hashes)


def stretches(documents: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Yield batches of spans covering all document windows. ``repeats`` flags spans in which the anchor recurs."""
    data, offsets = byte_view(documents["text"])
    doc_boundaries = np.sort(np.concatenate([offsets, offsets - width + 1]))
    for chunk_start in range(0, len(data) - width + 1, MAX_SPAN_WINDOWS):
        anchors = hashes = window_hashes(
            data[chunk_start : chunk_start + MAX_SPAN_WINDOWS + width - 1],
            _anchor_bytes(width),
        )
        for step in _doubling_shifts(1, width - _anchor_bytes(width) + 1):
            anchors = np.minimum(anchors[:-step], anchors[step:])
        is_span_start = changes(anchors)
        is_span_start[
            doc_boundaries[
                slice(
                    *np.searchsorted(
                        doc_boundaries, [chunk_start, chunk_start + len(is_span_start)]
                    )
                )
            ]
            - chunk_start
        ] = True
        has_repeated_anchor = (hashes[: len(anchors)] == anchors) & ~np.roll(
            is_span_start, -1
        )

        span_offsets = run_offsets(is_span_start)
        starts = chunk_start + span_offsets[:-1]
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        columns = {
            "key": anchors[is_span_start].view(np.int64),
            "doc_id": documents["doc_id"].take(row_indices),
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "windows": np.diff(span_offsets).astype(np.int32),
            "repeats": np.logical_or.reduceat(has_repeated_anchor, span_offsets[:-1]),
        }
        yield pa.record_batch(columns).filter(
            starts + width <= offsets[row_indices + 1]
        )


def _anchor_bytes(width: int) -> int:
    return (width + 1) // 2


def _doubling_shifts(current_width: int, width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from ``current_width`` to ``width`` by doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step
