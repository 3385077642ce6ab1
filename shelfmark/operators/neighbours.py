"""Nearest neighbours by cosine similarity.

Inputs have a unique ``id`` and a valid ``vector``. Results have ``id``, ``neighbour``, the
``cosine`` rounded to six decimals, and a ``rank`` by cosine and then neighbour.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from shelfmark.operators.kernels import (
    best_matches,
    cell_paths,
    rebatch,
    normalize_rows,
)
from shelfmark.operators.ranking import top_per_group
from shelfmark.operators.tiles import search_in_blocks
from shelfmark.schemas import BIGINT, DOUBLE, struct_of, with_fields
from shelfmark.session import task_count
from shelfmark.sources.scratch import materialize

MAX_BROADCAST_QUERIES = 20_000
ROWS_PER_TILE = 16_384
ROWS_PER_CELL = 512
LEVELS, DIRECTIONS_PER_LEVEL = 8, 32
INITIAL_TREES = 4
_CELLS_PER_TASK = 8


def exact_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    max_broadcast: int = MAX_BROADCAST_QUERIES,
) -> DataFrame:
    """Return the ``k`` nearest candidates for each query.

    Up to ``max_broadcast`` queries are broadcast, so the candidates are scanned once without a
    shuffle. Larger query sets are compared with the candidates block by block.
    """
    queries = queries.select("id", "vector")
    candidates = candidates.select("id", "vector")
    query_head = queries.limit(max_broadcast + 1).toArrow()
    schema = _match_schema(queries, candidates)
    if len(query_head) <= max_broadcast:
        return _top_k_by_cosine(_scan_candidates(query_head, candidates, k, schema), k)
    return _top_k_by_cosine(
        search_in_blocks(
            queries, candidates, partial(best_matches, k=k), schema, ROWS_PER_TILE
        ),
        k,
    )


def approximate_neighbours(
    vectors: DataFrame, k: int, recall: float = 0.85, cell: int = ROWS_PER_CELL
) -> DataFrame:
    """Return each vector's approximate ``k`` nearest neighbours, excluding itself, with exact cosines.

    Each random projection tree partitions the vectors recursively. Vectors are sorted by tree path
    and compared pairwise within cells of ``cell`` consecutive rows, so cell sizes are unaffected by
    skew. No training is needed and every vector is indexed. The forest grows by 50% per iteration
    until at least ``recall`` of all matches from the new trees are already known.
    """
    vectors = materialize(vectors.select("id", "vector"))
    num_vectors = vectors.count()
    num_trees = INITIAL_TREES
    nearest = materialize(
        _top_k_by_cosine(
            _search_trees(vectors, num_vectors, range(num_trees), k, cell), k
        )
    )
    while True:
        thresholds = nearest.filter(F.col("rank") == k).selectExpr(
            "id", "cosine + 5e-7 AS floor"
        )
        queries = vectors.join(thresholds, "id", "left").fillna({"floor": -1.0})
        matches = materialize(
            _search_trees(
                queries,
                num_vectors,
                range(num_trees, num_trees := num_trees + num_trees // 2),
                k,
                cell,
            )
        )
        new_matches = matches.join(nearest, ["id", "neighbour"], "left_anti")
        has_converged = new_matches.count() <= (1 - recall) * matches.count()
        nearest = _top_k_by_cosine(nearest.drop("rank").unionByName(new_matches), k)
        if has_converged:
            return nearest
        nearest = materialize(nearest)


def _search_trees(
    vectors: DataFrame, size: int, trees: range, k: int, cell: int
) -> DataFrame:
    """Return the distinct matches from ``trees``, using the optional ``floor`` column as a minimum cosine."""

    def assign_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = normalize_rows(batch["vector"])
            for tree in trees:
                path_columns = np.full(len(batch), tree), *cell_paths(
                    unit_vectors, tree, LEVELS, DIRECTIONS_PER_LEVEL
                )
                yield pa.record_batch(
                    [*batch.columns, *path_columns],
                    [*batch.column_names, "tree", "path", "place"],
                )

    def match_within_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _CELLS_PER_TASK * cell):
            tree_boundaries = np.flatnonzero(np.diff(np.asarray(batch["tree"]))) + 1
            for tree_indices in np.split(np.arange(len(batch)), tree_boundaries):
                for cell_indices in np.array_split(
                    tree_indices, -(-len(tree_indices) // cell)
                ):
                    cell_rows = batch.slice(cell_indices[0], len(cell_indices))
                    yield from best_matches(cell_rows, cell_rows, k + 1).to_batches()

    with_paths = vectors.mapInArrow(
        assign_paths,
        with_fields(vectors.schema, tree=BIGINT, path=BinaryType(), place=DOUBLE),
    )
    num_partitions = min(
        task_count(vectors.sparkSession),
        size * len(trees) // (_CELLS_PER_TASK * cell) + 1,
    )
    order = "tree", "path", "place", "id"
    partitioned = (
        with_paths.repartitionByRange(num_partitions, *order)
        .sortWithinPartitions(*order)
        .drop("path", "place")
    )
    matches = partitioned.mapInArrow(
        match_within_cells, _match_schema(vectors, vectors)
    ).filter("id != neighbour")
    return matches.groupBy("id", "neighbour").agg(F.max("cosine").alias("cosine"))


def _scan_candidates(
    queries: pa.Table, candidates: DataFrame, k: int, schema: StructType
) -> DataFrame:
    """Broadcast a small query set and return each query's top ``k`` matches per candidate batch."""
    broadcast_queries = candidates.sparkSession.sparkContext.broadcast(queries)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, ROWS_PER_TILE):
            yield from best_matches(broadcast_queries.value, batch, k).to_batches()

    return candidates.filter(F.lit(len(queries) > 0)).mapInArrow(match_batches, schema)


def _match_schema(queries: DataFrame, candidates: DataFrame) -> StructType:
    return struct_of(
        id=queries.schema["id"].dataType,
        neighbour=candidates.schema["id"].dataType,
        cosine=DOUBLE,
    )


def _top_k_by_cosine(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["id"], [F.desc("cosine"), "neighbour"], k)
