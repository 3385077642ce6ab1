"""Paginated feeds and bulk lookups over the current catalogue. Pages are 1-based; ties are broken by id."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import salted_join
from shelfmark.operators.ranking import number_rows, paginate, top_per_group

BOOK_DETAIL_COLUMNS = (
    "title",
    "isbn",
    "publisher",
    "author_names",
    "average_rating",
    "ratings_count",
    "publication_year",
    "num_pages",
    "language_code",
    "description",
)


def recent_books(
    books: DataFrame,
    size: int = 100,
    page: int = 1,
    updated_since: datetime | None = None,
) -> DataFrame:
    """Return one page of books ingested strictly after ``updated_since``, newest first."""
    return paginate(
        _filter_updated_since(books, updated_since), _book_recency_order(), size, page
    )


def all_recent_books(
    books: DataFrame, size: int = 100, updated_since: datetime | None = None
) -> DataFrame:
    """Return all pages of :func:`recent_books`, with each book's ``page`` and position on the page (``slot``)."""
    updated = _filter_updated_since(books, updated_since)
    row_index = F.col("place") - 1
    return number_rows(updated, _book_recency_order(), "place").select(
        (F.floor(row_index / size) + 1).cast("int").alias("page"),
        (row_index % size + 1).cast("int").alias("slot"),
        *updated.columns,
    )


def popular_authors(authors: DataFrame, size: int = 50, page: int = 1) -> DataFrame:
    """Return one page of authors, sorted by descending ratings count."""
    entries = authors.select(
        "author_id", "name", "ratings_count", "average_rating", "works_count"
    )
    return paginate(
        entries, [F.desc_nulls_last("ratings_count"), "author_id"], size, page
    )


def recent_reviews(
    reviews: DataFrame, size: int = 500, page: int = 1, book_id: str | None = None
) -> DataFrame:
    """Return one page of reviews, newest first, optionally filtered by ``book_id``."""
    if book_id is not None:
        reviews = reviews.filter(F.col("book_id") == book_id)
    return paginate(_to_feed_entries(reviews), _review_recency_order(), size, page)


def newest_reviews_per_book(reviews: DataFrame, size: int = 100) -> DataFrame:
    """Return the latest ``size`` reviews for each book."""
    entries = _to_feed_entries(reviews.filter("book_id IS NOT NULL"))
    latest_reviews = top_per_group(entries, ["book_id"], _review_recency_order(), size)
    return latest_reviews.select(
        "book_id", "rank", "review_id", "user_id", "stars", "created_at"
    )


def lookup_books(books: DataFrame, lookups: DataFrame) -> DataFrame:
    """Left join ``lookup_id, book_id`` requests to book details. ``found`` is false for unmatched requests."""
    requested = books.join(lookups.select("book_id").distinct(), "book_id", "left_semi")
    details = requested.select(
        "book_id", F.lit(True).alias("found"), *BOOK_DETAIL_COLUMNS
    )
    results = salted_join(lookups, details, "book_id", "lookup_id", "left").fillna(
        {"found": False}
    )
    return results.select("lookup_id", "book_id", "found", *BOOK_DETAIL_COLUMNS)


def _filter_updated_since(books: DataFrame, since: datetime | None) -> DataFrame:
    entries = books.select("book_id", "title", "ingestion_timestamp")
    return (
        entries
        if since is None
        else entries.filter(F.col("ingestion_timestamp") > since)
    )


def _to_feed_entries(reviews: DataFrame) -> DataFrame:
    return reviews.selectExpr(
        "review_id", "book_id", "user_id", "rating AS stars", "created_at"
    )


def _book_recency_order() -> list[Column]:
    return [F.desc_nulls_last("ingestion_timestamp"), F.asc("book_id")]


def _review_recency_order() -> list[Column]:
    return [F.desc_nulls_last("created_at"), F.asc("review_id")]
