"""Sequence packing: assign documents to as few training sequences as a bounded search can find.

The shuffle carries chunk lengths rather than tokens. Chunks are hash-partitioned into pools of bounded
size, so each pool reflects the corpus's length distribution. Each pool is packed using bin completion.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.arrays import changes, lengths_to_offsets
from shelfmark.llm.bin_completion import complete_bins
from shelfmark.llm.frames import select_id_and_text
from shelfmark.llm.tokens import SEQUENCE_TOKENS, CachingEncoder, Vocabulary
from shelfmark.sources.scratch import materialize

PIECES_PER_POOL = 20_000
STEPS_PER_POOL = 400_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def plan_sequences(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    pool: int = PIECES_PER_POOL,
    max_steps: int = STEPS_PER_POOL,
) -> DataFrame:
    """Assign every document chunk a position in a sequence of at most ``capacity`` tokens.

    Each document is encoded as its token ids plus an EOS token. Only documents longer than ``capacity``
    are split; the first chunk may be partial and the rest are full. Each output row has the chunk's
    ``doc_id``, index (``piece``), ``start`` within the document, ``length``, ``ids_crc32`` (checksum of its
    token ids as little-endian uint32), ``sequence_id`` and ``offset``. ``max_steps`` limits the search
    for a better packing in each pool; every chunk is packed regardless.

    Every row is treated as a document, even if its id is null or duplicated. Null or empty text yields
    only the EOS token. Other columns are ignored. Empty input returns an empty result.
    """
    chunks = materialize(
        _measure_pieces(documents, vocabulary, capacity).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    n_pools = chunks.count() // pool + 1

    def pack_pool(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("row").drop_columns(["row", "pool"])
        bin_ids = complete_bins(np.asarray(table["length"]), capacity, max_steps)
        table = table.take(np.argsort(bin_ids, kind="stable"))
        bin_ids = np.sort(bin_ids)
        pool_offsets = lengths_to_offsets(np.asarray(table["length"]))[:-1]
        table = table.append_column(
            "sequence_id", pa.array(bin_ids * n_pools + key[0].as_py())
        )
        return table.append_column(
            "offset", pa.array(pool_offsets - pool_offsets[changes(bin_ids)][bin_ids])
        )

    pooled_chunks = chunks.withColumn("pool", F.pmod(F.xxhash64("row"), F.lit(n_pools)))
    return pooled_chunks.groupBy("pool").applyInArrow(
        pack_pool, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def _measure_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    def compute_chunk_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in CachingEncoder(vocabulary).pieces(batches, capacity):
            token_ids = chunks.ids.astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": chunks.doc_ids,
                    "piece": chunks.numbers.astype(np.int32),
                    "start": chunks.starts,
                    "length": np.diff(chunks.offsets),
                    "ids_crc32": [
                        zlib.crc32(token_ids[start:end])
                        for start, end in pairwise(chunks.offsets.tolist())
                    ],
                }
            )

    return select_id_and_text(documents).mapInArrow(
        compute_chunk_metadata, _PIECE_SCHEMA
    )
