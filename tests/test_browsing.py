"""Tests for dashboard and feed options that the predefined queries leave at their defaults."""

import pytest

from shelfmark.plans.dashboard import books as dashboard
from shelfmark.plans.discovery import feeds
from shelfmark.plans.silver.cleaning import clean_books, clean_reviews
from tests.support import utc_timestamp, create_table_df, collect_sorted_rows


@pytest.fixture(scope="module")
def books(spark):
    rows = [
        ("1", "ÉLVAN (vol. 2)", 1.0, 1949, utc_timestamp(18)),
        ("2", "élvan volX 2", 3.08, 1950, utc_timestamp(19)),
        ("3", None, 5.0, None, utc_timestamp(19)),
        ("4", "Kiln", 0.5, 2000, None),
    ]
    columns = (
        "id",
        "title",
        "average_rating",
        "publication_year",
        "ingestion_timestamp",
    )
    return clean_books(
        create_table_df(
            spark, "book_records", [dict(zip(columns, row)) for row in rows]
        )
    )


def ids(df) -> str:
    return "".join(book_id for (book_id,) in collect_sorted_rows(df, "book_id"))


@pytest.mark.parametrize(
    ("term", "regex", "found"),
    [
        ("", True, "1234"),
        ("^élvan", True, "12"),
        ("VOL. 2", True, "12"),
        ("(VOL.", False, "1"),
    ],
)
def test_title_search(books, term, regex, found):
    assert ids(dashboard.search_titles(books, term, regex)) == found


def test_filter_bounds_are_inclusive(books):
    assert ids(dashboard.filter_books(books)) == "2"
    assert ids(dashboard.filter_books(books, years=(1949, 2000), min_rating=1)) == "12"


def test_histogram_assigns_boundary_ratings_to_upper_bin(books):
    assert collect_sorted_rows(dashboard.rating_histogram(books), "bin") == [
        (0,),
        (26,),
        (49,),
    ]
    assert collect_sorted_rows(
        dashboard.rating_histogram(books, bins=4), "bin_low", "bin_high"
    ) == [(1, 2), (3, 4), (4, 5)]


def test_recent_books_pagination(books):
    assert [
        ids(feeds.recent_books(books, size=1, page=page)) for page in range(1, 6)
    ] == ["2", "3", "1", "4", ""]
    assert ids(feeds.recent_books(books, updated_since=utc_timestamp(18))) == "23"
    with pytest.raises(ValueError):
        feeds.recent_books(books, page=0)


def test_recent_reviews_pagination_with_book_filter(spark):
    rows = [
        {"id": str(n), "book_id": "ab"[n % 2], "created_at": f"2024-01-0{n}T00:00:00"}
        for n in range(1, 8)
    ]
    page_df = feeds.recent_reviews(
        clean_reviews(create_table_df(spark, "review_records", rows)),
        size=2,
        page=2,
        book_id="b",
    )
    assert collect_sorted_rows(page_df, "rank", "review_id") == [(3, "3"), (4, "1")]
