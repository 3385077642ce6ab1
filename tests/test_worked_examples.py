"""Tests that compare query output with hand-calculated results on a synthetic three-book catalog."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest

from shelfmark.named_queries import named_queries
from tests.support import (
    VALID_RECORDS,
    utc_timestamp,
    make_bronze_file_row,
    day,
    append_parquet_file,
    response,
    collect_sorted_rows,
)

NOON = utc_timestamp(31, 12)
DECEMBER = date(2023, 12, 1)


def landed(columns: str, *rows: tuple) -> list[dict]:
    return [
        {
            "ingestion_date": day(31),
            "ingestion_timestamp": NOON,
            **dict(zip(columns.split(), row)),
        }
        for row in rows
    ]


def make_author_refs(*author_ids: str) -> list[dict]:
    return [{"id": author_id} for author_id in author_ids]


TABLES = {
    "genre_records": landed(
        "id name parent_id", ("g1", "Fiction"), ("g2", "Sea", "g1")
    ),
    "author_records": landed(
        "id name", ("a1", " Ann Lee "), ("a2", "Bo"), ("a3", "Joanna")
    ),
    "book_records": landed(
        "id title authors average_rating ratings_count publisher language_code publication_year publication_month",
        (
            "b1",
            " River ",
            make_author_refs("a1", "a2", "a1"),
            4.0,
            3000,
            " Oak ",
            "eng",
            2001,
        ),
        ("b2", "Shrivers", make_author_refs("a1"), 5.0, 1000, "Oak", "", 2003, 13),
        ("b3", "rivers", make_author_refs("a2"), 9.0, -5, "Elm", None, 2030),
    ),
    "book_genres": landed(
        "book_id genre_id", ("b1", "g1"), ("b1", "g2"), ("b1", "g2"), ("b2", "g2")
    ),
    "review_records": landed(
        "id book_id user_id rating body likes_count created_at updated_at ingestion_timestamp",
        ("r1", "b1", "u1", 5.0, "abcd", 3, "2024-01-01T10:00:00"),
        ("r1", "b2", "u1", 1.0, None, 9, None, None, utc_timestamp(31, 11)),
        ("r2", "b1", "u2", 3.7, "", -1, "2024-01-07T23:30:00-01:00"),
        (
            "r3",
            "b2",
            "u1",
            5.0,
            "a" * 14,
            2,
            "2024-01-07T00:00:00Z",
            "2024-01-06T00:00:00",
        ),
        ("r4", "b2", "u2", 1.0, None, None, "2023-12-01T00:00:00"),
        ("r5", "b3", "u1", 0.0, " ", None, "unknown"),
    ),
    "saved_searches": [
        {"kind": "author", "term": " ANN"},
        {"kind": "title", "term": "RIVER ", "page": 2, "per_page": 2},
        {"kind": "title", "term": "rivers", "page": 0, "per_page": 5000},
    ],
    "bronze_files": [
        make_bronze_file_row(
            day(18),
            "genres",
            [{"id": 1, "name": None, "colour": "red"}, {"description": ""}],
        ),
        make_bronze_file_row(day(18), "authors", [{"id": "7", "name": "Old"}]),
        make_bronze_file_row(
            day(18),
            "authors",
            [{"id": 7, "name": " Ann ", "about": "a\r\nb", "works_count": "4.7"}],
        ),
    ],
    "api_responses": [
        response(
            utc_timestamp(18),
            "genres",
            [VALID_RECORDS["genres"], *({"id": 1, "name": name} for name in (5, 5, 6))],
        ),
        response(utc_timestamp(20), "genres"),
        response(
            utc_timestamp(20),
            "genres",
            http_status=500,
            fetched_at=utc_timestamp(20, 0, 1, 30, 999),
        ),
    ],
}

EXPECTED_RESULTS = {
    "top_books_by_genre": [
        ("g1", "Fiction", 1, "b1", "River", 4.0, 3000),
        ("g2", "Sea", 1, "b2", "Shrivers", 5.0, 1000),
        ("g2", "Sea", 2, "b1", "River", 4.0, 3000),
    ],
    "genre_rating_distribution": [
        ("g1", 3, 1, 0.5),
        ("g1", 5, 1, 0.5),
        ("g2", 1, 1, 0.25),
        ("g2", 3, 1, 0.25),
        ("g2", 5, 2, 0.5),
    ],
    "genre_popularity_trend": [
        ("g1", day(1), 2, 2, 2),
        ("g2", DECEMBER, 1, 1, 1),
        ("g2", day(1), 3, 1, 2),
    ],
    "genre_rating_over_time": [
        ("g1", "Fiction", day(1), 2, 1, 4.0),
        ("g2", "Sea", DECEMBER, 1, 1, 1.0),
        ("g2", "Sea", day(1), 3, 2, 13 / 3),
    ],
    "genre_tree_rollup": [("g1", 2, 2, 4, 3.5), ("g2", 1, 2, 4, 3.5)],
    "author_timeline": [
        ("a1", 2001, 1, 1),
        ("a1", 2003, 1, 2),
        ("a2", 2001, 1, 1),
        ("a2", 2030, 1, 2),
    ],
    "author_performance": [
        ("a1", "Ann Lee", 2, 4.5, 4.25, 4000, 4),
        ("a2", "Bo", 2, 4.0, 4.0, 3000, 3),
        ("a3", "Joanna", 0, None, None, 0, 0),
    ],
    "author_lookup": [
        (0, "a1", "Ann Lee", "b1", "River"),
        (0, "a1", "Ann Lee", "b2", "Shrivers"),
        (0, "a3", "Joanna", None, None),
    ],
    "search_books": [
        (1, "RIVER ", 3, "b3", "rivers", 0),
        (2, "rivers", 1, "b2", "Shrivers", 1000),
        (2, "rivers", 2, "b3", "rivers", 0),
    ],
    "publisher_stats": [("Elm", 1, None, 0, 0.0), ("Oak", 2, 4.5, 4000, 1.0)],
    "review_sentiment": [("b1", 0, 1, 1, 0.5), ("b2", 1, 0, 1, 0.5)],
    "review_length_stats": [(3, 1, 0.0, 0.0, 0.0), (5, 2, 9.0, 9.0, 13.0)],
    "review_engagement": [
        ("b1", 2, 3, 1, 0.5),
        ("b2", 2, 2, 1, 0.5),
        ("b3", 1, 0, 1, 1.0),
    ],
    "review_seasonality": [
        ("month", 1, 3, 13 / 3),
        ("month", 12, 1, 1.0),
        ("weekday", 1, 2, 4.0),
        ("weekday", 5, 1, 1.0),
        ("weekday", 7, 1, 5.0),
    ],
    "rating_trend": [
        (DECEMBER, 1, 1.0, 1, 1.0),
        (day(1), 1, 5.0, 1, 5.0),
        (day(7), 1, 5.0, 2, 5.0),
        (day(8), 1, 3.0, 2, 4.0),
    ],
    "reader_profiles": [
        ("u1", 3, 3, 2, utc_timestamp(1, 10), utc_timestamp(7), 5.0),
        (
            "u2",
            2,
            2,
            2,
            datetime(2023, 12, 1, tzinfo=UTC),
            utc_timestamp(8, 0, 30),
            2.0,
        ),
    ],
    "trending_books": [(1, "b2", "Shrivers", 1, 0, 1)],
    "date_checks": [
        ("books", "b2", "impossible_date"),
        ("books", "b3", "future_date"),
        ("reviews", "r3", "updated_before_created"),
        ("reviews", "r5", "unreadable_time"),
    ],
    "silver_freshness": [
        ("authors", 3, NOON, 43_200, True),
        ("books", 3, NOON, 43_200, True),
        ("reviews", 5, NOON, 43_200, True),
    ],
    "silver_authors": [
        ("7", "Ann", "a b", None, None, None, 4, None, None, None, day(18))
    ],
    "ingestion_health": [
        (day(18), "genres", 1, 0, 4, 3, 0.75, 0.25, None, 0),
        (day(20), "genres", 2, 1, 1, 0, 0.0, 1.0, 0.75, 90),
    ],
    "violation_digest": [("genres", "name", "type", 3, 2, "5", 2)],
    "null_rate_check": [
        ("reviews", day(31), "body", 6, 2, 1 / 3, 0.1, False),
        ("reviews", day(31), "rating", 6, 0, 0.0, 0.0, True),
    ],
    "schema_drift": [
        (day(18), "genres", "colour", "new", 2, 1),
        (day(18), "genres", "parent_id", "missing", 2, 0),
    ],
    "review_metrics_cube": [
        (None, None, None, 4, 3.5),
        (None, None, "eng", 2, 4.0),
        (None, None, "unknown", 2, 3.0),
        (None, "g1", None, 2, 4.0),
        (None, "g2", None, 4, 3.5),
    ],
}
# SQL predicates that limit large results to the rows listed in EXPECTED_RESULTS.
RESULT_FILTERS = {
    "null_rate_check": "column_name IN ('body', 'rating')",
    "schema_drift": "entity = 'genres' AND field NOT IN ('source', 'ingestion_timestamp')",
    "review_metrics_cube": "quarter IS NULL AND (genre_id IS NULL OR language_code IS NULL)",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        append_parquet_file(data_dir, name, rows)

    def run_query(name: str) -> list[tuple]:
        return collect_sorted_rows(
            named_queries()[name](spark, str(data_dir)).filter(
                RESULT_FILTERS.get(name, "true")
            )
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_result(results, name):
    assert results[name].result() == EXPECTED_RESULTS[name]
