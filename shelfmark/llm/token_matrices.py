"""Tokenisation and best-fit packing of documents into binary training matrices.

No shuffle is needed: each task buffers a bounded pool of tokens, packs it and emits the sequences.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.arrays import (
    binary_array,
    byte_view,
    chunks,
    list_array,
    list_lengths,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
)
from shelfmark.llm.best_fit import best_fit_decreasing
from shelfmark.llm.frames import select_id_and_text
from shelfmark.llm.tokens import SEQUENCE_TOKENS, CachingEncoder, Pieces, Vocabulary

TOKENS_PER_POOL = 2**23
_TOKENS_PER_MATRIX = 2**19

_SEQUENCE_SCHEMA = "capacity int, input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, pieces array<int>"


class PackedBatch(NamedTuple):
    """A model input batch. ``cu_seqlens`` holds the segment boundaries in the flattened matrices, including padding."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray
    n_tokens: np.ndarray


def pack_sequences(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    pool: int = TOKENS_PER_POOL,
) -> DataFrame:
    """Pack whole document pieces into right-padded training sequences, one row per sequence.

    ``input_ids`` and ``position_ids`` each hold one matrix row of ``capacity`` little-endian integers,
    16-bit if the values fit and 32-bit otherwise. Positions restart at 0 for every segment; padding
    uses the end token at position 0. ``cu_seqlens`` is 0 followed by each segment's end offset.
    ``doc_ids`` and ``pieces`` identify the segments: concatenating a document's pieces in order gives
    exactly its token ids plus the end token. Only documents longer than a sequence are split.

    Every input row is treated as a document, even if its id is null or duplicated. Null or empty text
    produces only the end token. Other columns are ignored, and empty input produces no sequences.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = map(
            _pieces_to_record_batch,
            CachingEncoder(vocabulary).pieces(batches, capacity),
        )
        for pooled in chunks(pieces, lambda batch: list_lengths(batch["ids"]), pool):
            bin_ids = best_fit_decreasing(list_lengths(pooled["ids"]), capacity)
            order = np.argsort(bin_ids, kind="stable")
            segment_counts = np.bincount(bin_ids)
            bin_offsets = lengths_to_offsets(segment_counts)
            batch_size = max(1, _TOKENS_PER_MATRIX // capacity)
            for start in range(0, len(segment_counts), batch_size):
                segments = pooled.take(
                    order[
                        bin_offsets[start] : bin_offsets[
                            min(start + batch_size, len(segment_counts))
                        ]
                    ]
                )
                yield _build_sequences(
                    segments,
                    segment_counts[start : start + batch_size],
                    capacity,
                    vocabulary.end_id,
                )

    sequences = select_id_and_text(documents).mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def write_sequences(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet to a new directory. Spark commits each task's file, so executor loss leaves no partial files."""
    sequences.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="zstd"
    )


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"sequence_id long, {_SEQUENCE_SCHEMA}").parquet(path)


def as_matrices(sequences: pa.RecordBatch) -> PackedBatch:
    """Convert a non-empty Arrow batch of stored sequences to model inputs. The id matrices are zero-copy views."""
    shape = len(sequences), sequences["capacity"][0].as_py()
    buffers = [byte_view(sequences[name])[0] for name in ("input_ids", "position_ids")]
    input_ids, position_ids = (
        data.view(f"<u{len(data) // np.prod(shape)}").reshape(shape) for data in buffers
    )
    counts = list_lengths(sequences["cu_seqlens"])
    ends = np.asarray(sequences["cu_seqlens"].flatten())
    boundaries = np.union1d(
        parent_row_indices(counts) * shape[1] + ends, [input_ids.size]
    )
    return PackedBatch(
        input_ids,
        position_ids,
        boundaries.astype(np.int32),
        ends[np.cumsum(counts) - 1],
    )


def _pieces_to_record_batch(pieces: Pieces) -> pa.RecordBatch:
    columns = [
        pieces.doc_ids,
        pieces.numbers.astype(np.int32),
        list_array(pieces.ids, pieces.offsets),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "ids"])


def _build_sequences(
    segments: pa.RecordBatch, counts: np.ndarray, capacity: int, pad_id: int
) -> pa.RecordBatch:
    """Build padded sequences, where sequence i holds the next ``counts[i]`` segments."""
    tokens = np.asarray(segments["ids"].flatten())
    lengths = list_lengths(segments["ids"])
    row_offsets = lengths_to_offsets(counts)
    token_offsets = lengths_to_offsets(lengths)
    token_mask = np.arange(capacity) < np.diff(token_offsets[row_offsets])[:, None]
    input_ids = np.full(token_mask.shape, pad_id, tokens.dtype)
    position_ids = np.zeros(token_mask.shape, "<u2" if capacity <= 2**16 else "<u4")
    input_ids[token_mask], position_ids[token_mask] = tokens, concat_ranges(0, lengths)
    cu_seqlens = token_offsets[concat_ranges(row_offsets[:-1], counts + 1)] - np.repeat(
        token_offsets[row_offsets[:-1]], counts + 1
    )
    return pa.record_batch(
        {
            "capacity": np.full(len(counts), capacity, np.int32),
            "input_ids": _binary_rows(input_ids),
            "position_ids": _binary_rows(position_ids),
            "cu_seqlens": list_array(
                cu_seqlens.astype(np.int32), lengths_to_offsets(counts + 1)
            ),
            "doc_ids": list_array(segments["doc_id"], row_offsets),
            "pieces": list_array(segments["piece"], row_offsets),
        }
    )


def _binary_rows(matrix: np.ndarray) -> pa.Array:
    return binary_array(
        matrix.ravel().view(np.uint8), np.arange(len(matrix) + 1) * matrix[0].nbytes
    )
