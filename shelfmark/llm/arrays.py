"""NumPy views of Arrow columns and vectorized operations on ragged arrays.

A ragged array is a flat array with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTES_PER_ROW = 16


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_value_length(lists).fill_null(0), np.int64)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode a text column to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array of booleans, counts or hashes. Hash sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a boolean mask of run starts to ragged array offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset, including ``len(data)``, as a little-endian uint64."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def chunks(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], np.ndarray],
    max_size: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream so row sizes total at most ``max_size`` per batch. An oversized row gets its own batch."""
    pending, remaining = [], max_size
    for batch in batches:
        offsets = lengths_to_offsets(size_fn(batch))
        start = 0
        while start < len(batch):
            fit_end = (
                int(np.searchsorted(offsets, offsets[start] + remaining, "right")) - 1
            )
            stop = max(fit_end, start if pending else start + 1)
            pending.append(batch.slice(start, stop - start))
            remaining = remaining - (offsets[stop] - offsets[start])
            start = stop
            if start < len(batch):
                yield pa.concat_batches(pending)
                pending, remaining = [], max_size
    if pending:
        yield pa.concat_batches(pending)


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch to at most ``max_bytes`` of text in ``column`` per batch, to bound the size of derived arrays."""

    def get_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return np.asarray(pc.binary_length(batch[column]).fill_null(0)) + _BYTES_PER_ROW

    release_memory()
    yield from chunks(batches, get_row_sizes, max_bytes)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. In reused workers, Arrow and NumPy would each retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
