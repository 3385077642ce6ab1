"""NumPy kernels that run on executors, each on one bounded batch of rows.

This module is pickled by value, so the library does not need to be installed on executors.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COSINE_DECIMALS = 6
SCORES_PER_STEP = 2**18


def rebatch(batches: Iterable[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine a stream of small batches into tables of about ``target_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with unit L2 norm rows. Zero vectors stay zero."""
    matrix = np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def nearest_rows(vectors: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of the ``k`` most similar targets for each vector, nearest first."""
    return np.vstack(
        [
            _top_k_indices(block @ targets.T, k)
            for block in _split_into_blocks(vectors, len(targets))
        ]
    )


def best_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates by rounded cosine similarity, breaking ties by lowest id.

    Both tables have ``id, vector``. An optional ``floor`` column sets each query's minimum similarity.
    """
    candidates = candidates.sort_by("id")
    targets = normalize_rows(candidates["vector"])
    num_candidates = len(candidates)
    indices, scores = [], []
    for block in _split_into_blocks(normalize_rows(queries["vector"]), num_candidates):
        scaled_scores = np.rint(block @ targets.T * 10**COSINE_DECIMALS)
        top_indices = _top_k_indices(
            scaled_scores * num_candidates - np.arange(num_candidates), k
        )
        indices.append(top_indices)
        scores.append(np.take_along_axis(scaled_scores, top_indices, axis=1))
    cosines = np.vstack(scores) / 10**COSINE_DECIMALS + 0.0
    thresholds = (
        np.asarray(queries["floor"])[:, None]
        if "floor" in queries.column_names
        else -np.inf
    )
    meets_threshold = cosines >= thresholds
    return pa.table(
        {
            "id": queries["id"].take(np.nonzero(meets_threshold)[0]),
            "neighbour": candidates["id"].take(np.vstack(indices)[meets_threshold]),
            "cosine": cosines[meets_threshold],
        }
    )


def cell_paths(
    vectors: np.ndarray, seed: int, num_levels: int, num_directions: int
) -> tuple[pa.Array, np.ndarray]:
    """Return each vector's path in a random projection tree (one byte per level) and a sort key within its leaf.

    Each level splits its cells by the nearest of a set of random directions and their negations.
    """
    planes = np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], num_levels * num_directions)
    )
    projected = (vectors @ (planes / np.linalg.norm(planes, axis=0))).reshape(
        len(vectors), num_levels, num_directions
    )
    branches = (
        np.concatenate([projected, -projected], axis=2).argmax(axis=2).astype(np.uint8)
    )
    paths = pa.Array.from_buffers(
        pa.binary(num_levels), len(vectors), [None, pa.py_buffer(branches)]
    )
    return paths.cast(pa.binary()), projected[:, -1, -1]


def best_overlaps(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates by Jaccard similarity, then largest intersection, then lowest id.

    Both tables have ``id``, ``size`` and ``members``, which lists only the members that can be shared.
    """
    candidates = candidates.sort_by([("size", "descending"), ("id", "ascending")])
    members = pc.unique(pc.list_flatten(candidates["members"]))
    k = min(k, len(candidates))
    query_matrix, candidate_matrix = (
        _incidence_matrix(table["members"], members) for table in (queries, candidates)
    )
    query_sizes = np.asarray(queries["size"], np.float64)
    candidate_sizes = np.asarray(candidates["size"], np.float64)
    pairs = []
    for block in _split_into_blocks(np.arange(len(queries)), len(candidates)):
        intersection = query_matrix[block] @ candidate_matrix.T
        jaccard = intersection / (
            query_sizes[block, None] + candidate_sizes - intersection
        )
        rows, columns = np.nonzero(
            (jaccard >= np.partition(jaccard, -k, axis=1)[:, [-k]]) & (intersection > 0)
        )
        columns = columns[np.lexsort([-jaccard[rows, columns], rows])]
        is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        pairs.append(
            np.array([block[rows], columns, intersection[rows, columns]], np.int64)[
                :, is_top_k
            ]
        )
    query_indices, candidate_indices, intersection = np.hstack(pairs)
    matches = candidates.select(["id", "size"]).take(candidate_indices)
    return pa.table(
        [queries["id"].take(query_indices), *matches.columns, intersection],
        ["item", "other", "other_size", "shared"],
    )


def component_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``0 .. num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def contract_to_stars(edges: pa.Table) -> pa.Table:
    """Replace ``node, leader`` edges with one edge from each non-root node to the smallest node in its component."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["leader"].chunks)
    nodes = pc.unique(endpoints).sort()
    roots = component_roots(
        *np.split(np.asarray(pc.index_in(endpoints, nodes)), 2), len(nodes)
    )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(non_roots), "leader": nodes.take(roots[non_roots])}
    )


class TfidfMatrix:
    """A sparse TF-IDF matrix with one unit-norm row per tokenized document. Out-of-vocabulary terms are ignored."""

    def __init__(
        self, documents: pa.Array, vocabulary: np.ndarray, term_weights: np.ndarray
    ):
        self.shape = len(documents), len(vocabulary)
        doc_indices = np.repeat(
            np.arange(len(documents)), np.asarray(pc.list_value_length(documents))
        )
        term_indices = np.asarray(
            pc.index_in(pc.list_flatten(documents), pa.array(vocabulary)).fill_null(-1)
        )
        flat_indices, counts = np.unique(
            (doc_indices * self.shape[1] + term_indices)[term_indices >= 0],
            return_counts=True,
        )
        self.rows, self.columns = np.divmod(flat_indices, self.shape[1])
        values = (1 + np.log(counts)) * term_weights[self.columns]
        self.values = values / np.sqrt(np.bincount(self.rows, values**2))[self.rows]

    def project(self, axes: np.ndarray) -> np.ndarray:
        """Project the documents onto the given term-space axes, returning one row per axis."""
        return np.array(
            [
                np.bincount(self.rows, self.values * axis[self.columns], self.shape[0])
                for axis in axes
            ]
        )

    def combine(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the document vectors for each row of ``weights``."""
        return np.array(
            [
                np.bincount(self.columns, self.values * row[self.rows], self.shape[1])
                for row in weights
            ]
        )


def _incidence_matrix(lists: pa.ChunkedArray, values: pa.Array) -> np.ndarray:
    """Return a binary matrix indicating which of ``values`` each list contains."""
    matrix = np.zeros((len(lists), len(values) + 1), np.float32)
    columns = np.asarray(pc.index_in(pc.list_flatten(lists), values).fill_null(-1))
    matrix[
        np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists))),
        columns,
    ] = 1
    return matrix[:, :-1]


def _split_into_blocks(vectors: np.ndarray, num_targets: int) -> list[np.ndarray]:
    block_size = max(1, SCORES_PER_STEP // num_targets)
    return [
        vectors[start : start + block_size]
        for start in range(0, len(vectors), block_size)
    ]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    k = min(k, scores.shape[1])
    indices = np.argpartition(scores, -k, axis=1)[:, -k:]
    return np.take_along_axis(
        indices,
        np.argsort(-np.take_along_axis(scores, indices, axis=1), axis=1),
        axis=1,
    )
