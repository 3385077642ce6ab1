"""Tests for the rating, recommendation and embedding models on held-out reviews and unseen data."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfmark.expected_sql import prepend_ctes
from shelfmark.operators import topics
from shelfmark.plans.learning import queries
from shelfmark.plans.learning.descriptions import DescriptionIndex
from shelfmark.plans.learning.recommendations import recommend_books
from tests.support import (
    append_parquet_file,
    create_df,
    run_duckdb_sql,
    collect_sorted_rows,
)

DATED_REVIEWS_SQL = prepend_ctes("""
    SELECT user_id, book_id, stars, created < TIMESTAMP '2024-01-25' AS past FROM current_reviews
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND created IS NOT NULL
    """)


def test_predictions_beat_mean_baseline_on_held_out_reviews(spark, medium_data):
    ratings = [
        (stars, is_train)
        for _, _, stars, is_train in collect_sorted_rows(
            run_duckdb_sql(DATED_REVIEWS_SQL, medium_data)
        )
        if stars
    ]
    stars, predicted = np.array(
        collect_sorted_rows(
            queries.predict_ratings(spark, medium_data), "stars", "predicted_stars"
        )
    ).T
    train_mean = np.mean([rating for rating, is_train in ratings if is_train])
    assert sorted(stars) == sorted(
        rating for rating, is_train in ratings if not is_train
    )
    assert 1 <= predicted.min() and predicted.max() <= 5
    assert np.linalg.norm(stars - predicted) < 0.85 * np.linalg.norm(stars - train_mean)


def test_held_out_ratings_do_not_leak_into_training(spark, tmp_path):
    train_reviews = [("u", "a", 5.0), ("v", "a", 4.0), ("v", "b", 1.0), ("w", "b", 2.0)]
    held_out_reviews = [("new", "new", 1.0), ("x", "a", 1.0), ("y", "a", 5.0)]
    rows = [
        {
            "id": f"{user} {book}",
            "user_id": user,
            "book_id": book,
            "rating": rating,
            "created_at": created_at,
        }
        for created_at, reviews in (
            ("2024-01-24T23:59:59", train_reviews),
            ("2024-01-25T00:00:00", held_out_reviews),
        )
        for user, book, rating in reviews
    ]
    append_parquet_file(tmp_path, "review_records", rows)
    predicted = dict(
        collect_sorted_rows(
            queries.predict_ratings(spark, str(tmp_path)), "user_id", "predicted_stars"
        )
    )
    assert predicted["new"] == 3
    assert predicted["x"] == predicted["y"] > 3


def test_recommendations_are_unread_diverse_and_beat_popularity_baseline(
    spark, medium_data
):
    read_books = defaultdict(set)
    train_likes = defaultdict(set)
    held_out_likes = defaultdict(set)
    for user, book, stars, is_train in collect_sorted_rows(
        run_duckdb_sql(DATED_REVIEWS_SQL, medium_data)
    ):
        if is_train:
            read_books[user].add(book)
        if stars and stars >= 4:
            (train_likes if is_train else held_out_likes)[user].add(book)
    like_counts = Counter(book for books in train_likes.values() for book in books)
    recommendations = defaultdict(list)
    for user, *entry in collect_sorted_rows(
        queries.recommend_books(spark, medium_data)
    ):
        recommendations[user].append(entry)

    assert recommendations.keys() == train_likes.keys()
    for user, entries in recommendations.items():
        ranks, books, scores = zip(*entries)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(books) - read_books[user]) == 10 and all(
            book in like_counts for book in books
        )
    popular_books = [book for book, _ in like_counts.most_common(400)]
    eval_users = train_likes.keys() & held_out_likes.keys()
    hits = sum(
        any(book in held_out_likes[user] for _, book, _ in recommendations[user])
        for user in eval_users
    )
    baseline_hits = sum(
        bool(
            held_out_likes[user]
            & set([b for b in popular_books if b not in read_books[user]][:10])
        )
        for user in eval_users
    )
    assert hits > 1.1 * baseline_hits
    assert (
        len({book for entries in recommendations.values() for _, book, _ in entries})
        > 500
    )


def test_recommends_remaining_books_when_user_has_read_almost_all(spark):
    rows = [(f"fan of {book}", book, 5) for book in range(1500)] + [
        ("critic", 1, 2),
        ("critic", 9999, 3),
    ]
    rows += [("voracious", book, 5 if book == 3 else None) for book in range(1, 1498)]
    recommendations_df = recommend_books(
        create_df(spark, "user_id string, book_id int, rating int", rows)
    )
    assert collect_sorted_rows(
        recommendations_df.filter("user_id NOT LIKE 'fan%'"), "user_id", "book_id"
    ) == [("voracious", b) for b in (0, 1498, 1499)]


@pytest.mark.parametrize("tasks_per_partial_sum", [256, 2])
def test_embeddings_ignore_case_and_whitespace(
    spark, monkeypatch, tasks_per_partial_sum
):
    monkeypatch.setattr(topics, "TASKS_PER_PARTIAL_SUM", tasks_per_partial_sum)
    texts = [
        "Große Élvan  river",
        " GROSSE élvan\n RIVER",
        "霧灯",
        "river " * 20_000 + "kiln",
        "river",
        "123 !",
        "",
        None,
    ]
    texts_df = create_df(spark, "id int, text string", enumerate(texts))
    embeddings = dict(
        collect_sorted_rows(topics.embed_texts(texts_df, "id", "text", 8, passes=1))
    )
    assert list(embeddings) == [0, 1, 2, 3, 4]
    assert embeddings[0] == embeddings[1] and embeddings[3] != embeddings[4]
    assert np.allclose(np.linalg.norm(list(embeddings.values()), axis=1), 1)
    assert (
        abs(np.dot(embeddings[0], embeddings[2]))
        < 0.01
        < np.dot(embeddings[0], embeddings[4])
    )


def test_persisted_model_embeds_new_books_and_search_terms(spark, tmp_path):
    def create_books_df(**descriptions):
        return create_df(
            spark, "book_id string, description string", descriptions.items()
        )

    DescriptionIndex(spark, str(tmp_path)).learn(
        create_books_df(a="river boats", b="kiln clay glaze", c="clay river", d=None)
    )
    index = DescriptionIndex(spark, str(tmp_path))
    initial_vectors = collect_sorted_rows(index.vectors())
    index.add(create_books_df(e="glaze boats unheard"))
    assert collect_sorted_rows(index.vectors())[:-1] == initial_vectors

    terms = enumerate(
        ["kiln clay glaze", " KILN  Clay\tglaze", "boats glaze", "unheard", "?!", None]
    )
    results = collect_sorted_rows(
        index.search(create_df(spark, "search_id int, term string", terms), k=1)
    )
    assert results == [(0, 1, "b", 1.0), (1, 1, "b", 1.0), (2, 1, "e", 1.0)]
