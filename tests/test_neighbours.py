"""Tests comparing nearest-neighbour search with a brute-force reference."""

import numpy as np
import pytest

from shelfmark.expected_sql import expected_sql
from shelfmark.operators import neighbours
from shelfmark.plans.discovery.queries import approx_nearest_books
from tests.support import create_df, run_duckdb_sql, collect_sorted_rows

SCHEMA = "id int, vector array<float>"


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left, right = (
        np.float64(matrix) / np.linalg.norm(np.float64(matrix), axis=1, keepdims=True)
        for matrix in (left, right)
    )
    return np.round(left @ right.T, 6)


def validate_and_compute_recall(results: list[tuple], vectors: np.ndarray) -> float:
    """Validate ``(id, rank, neighbour, cosine)`` rows and return recall@10 against exact search."""
    similarities = cosine_similarities(vectors, vectors)
    np.fill_diagonal(similarities, -2)
    top10_thresholds = np.sort(similarities, axis=1)[:, -10]
    assert all(
        abs(cosine - similarities[query_id, neighbour_id]) < 1e-9
        for query_id, _, neighbour_id, cosine in results
    )
    assert results == sorted(set(results), key=lambda row: (row[0], -row[3], row[2]))
    assert max(rank for _, rank, _, _ in results) == 10
    return sum(
        similarities[query_id, neighbour_id] >= top10_thresholds[query_id]
        for query_id, _, neighbour_id, _ in results
    ) / (10 * len(vectors))


@pytest.mark.parametrize("max_broadcast", [100, 5])
def test_exact_search_with_and_without_broadcast(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(neighbours, "ROWS_PER_TILE", 16)
    rng = np.random.default_rng(3)
    queries = np.float32(rng.normal(size=(40, 8)))
    candidates = np.float32(rng.normal(size=(30, 8))).repeat(4, axis=0)
    expected = [
        (query_id, rank, neighbour_id)
        for query_id, similarities in enumerate(
            cosine_similarities(queries, candidates)
        )
        for rank, neighbour_id in enumerate(
            np.argsort(-similarities, kind="stable")[:6], 1
        )
    ]
    input_dfs = (
        create_df(spark, SCHEMA, enumerate(vectors.tolist()))
        for vectors in (queries, candidates)
    )
    assert (
        collect_sorted_rows(
            neighbours.exact_neighbours(*input_dfs, 6, max_broadcast),
            "id",
            "rank",
            "neighbour",
        )
        == expected
    )


def test_recall_on_unclustered_vectors_with_one_third_collinear(spark):
    rng = np.random.default_rng(4)
    collinear_vectors = rng.normal(size=32) * rng.uniform(0.5, 2, size=(500, 1))
    vectors = np.float32(np.vstack([rng.normal(size=(1000, 32)), collinear_vectors]))
    neighbours_df = neighbours.approximate_neighbours(
        create_df(spark, SCHEMA, enumerate(vectors.tolist())), 10
    )
    assert (
        validate_and_compute_recall(
            collect_sorted_rows(neighbours_df, "id", "rank", "neighbour", "cosine"),
            vectors,
        )
        > 0.88
    )


def test_comparisons_grow_subquadratically_on_unclustered_vectors(spark, monkeypatch):
    comparison_counts = {}
    original_search_trees = neighbours._search_trees

    def search_trees_spy(vectors, size, trees, k, cell):
        comparison_counts[size] = trees.stop * size * cell
        return original_search_trees(vectors, size, trees, k, cell)

    monkeypatch.setattr(neighbours, "_search_trees", search_trees_spy)
    for size in (1000, 8000):
        vectors = np.float32(np.random.default_rng(size).normal(size=(size, 32)))
        neighbours_df = neighbours.approximate_neighbours(
            create_df(spark, SCHEMA, enumerate(vectors.tolist())), 10, cell=128
        )
        assert (
            validate_and_compute_recall(
                collect_sorted_rows(neighbours_df, "id", "rank", "neighbour", "cosine"),
                vectors,
            )
            > 0.88
        )
    assert comparison_counts[8000] < 8**1.5 * comparison_counts[1000]


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_approx_nearest_books_meets_recall_threshold(spark, request, data):
    data_dir = request.getfixturevalue(data)
    books = [
        row
        for row in run_duckdb_sql(
            expected_sql("usable_embeddings"), data_dir
        ).to_pylist()
        if row["book_id"]
    ]
    books.sort(key=lambda row: row["book_id"])
    index_by_book_id = {row["book_id"]: index for index, row in enumerate(books)}
    results = collect_sorted_rows(
        approx_nearest_books(spark, data_dir),
        "book_id",
        "rank",
        "similar_book_id",
        "cosine",
    )
    results = [
        (index_by_book_id[book_id], rank, index_by_book_id[similar_book_id], cosine)
        for book_id, rank, similar_book_id, cosine in results
    ]
    assert (
        validate_and_compute_recall(results, np.array([row["vector"] for row in books]))
        > 0.88
    )
