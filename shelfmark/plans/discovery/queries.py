"""Feed, lookup and search queries over a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.discovery import feeds, related, search
from shelfmark.plans.reporting_date import A_WEEK_EARLIER
from shelfmark.plans.silver.catalog import current
from shelfmark.sources.tables import read_table


def recent_books_feed(
    spark: SparkSession, data_dir: str, updated_since: datetime = A_WEEK_EARLIER
) -> DataFrame:
    """Return all books updated since ``updated_since``, newest first, in pages of 100."""
    return feeds.all_recent_books(
        current(spark, data_dir, "books"), updated_since=updated_since
    )


def popular_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 authors by rating count."""
    return feeds.popular_authors(current(spark, data_dir, "authors"))


def recent_reviews_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most recently created reviews."""
    return feeds.recent_reviews(current(spark, data_dir, "reviews"))


def newest_reviews_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently created reviews for each book."""
    return feeds.newest_reviews_per_book(current(spark, data_dir, "reviews"))


def lookup_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current book details for each lookup request."""
    return feeds.lookup_books(
        current(spark, data_dir, "books"), read_table(spark, data_dir, "book_lookups")
    )


def search_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of matching books for each saved title search."""
    return search.search_books(
        current(spark, data_dir, "books"), read_table(spark, data_dir, "saved_searches")
    )


def author_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching authors and their books for each saved author search."""
    authors = current(spark, data_dir, "authors")
    books = current(spark, data_dir, "books")
    return search.author_lookup(
        authors, books, read_table(spark, data_dir, "saved_searches")
    )


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest books by embedding for each saved semantic search."""
    vectors = read_table(spark, data_dir, "book_vectors")
    searches = read_table(spark, data_dir, "saved_searches")
    return search.semantic_search(vectors, searches)


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top 10 matches by Jaccard similarity of the users who liked them."""
    return related.similar_books(current(spark, data_dir, "reviews"))


def approx_nearest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's 10 approximate nearest neighbours by embedding."""
    return related.nearest_books(read_table(spark, data_dir, "book_vectors"))


def duplicate_book_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate book listings by shared ISBNs."""
    return related.duplicate_groups(current(spark, data_dir, "books"))
