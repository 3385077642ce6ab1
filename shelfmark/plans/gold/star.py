"""Dimension and fact tables of the star schema."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.times import date_id, utc_date
from shelfmark.operators.calendar import build_date_spine
from shelfmark.operators.dedup import latest_per_key
from shelfmark.operators.hierarchy import resolve_roots
from shelfmark.operators.history import build_scd2_history
from shelfmark.operators.ranking import number_rows
from shelfmark.plans.silver.catalog import Catalog, explode_authors

RATING_IDS_PER_DAY = 10**12
TRACKED_BOOK_COLUMNS = ("title", "publication_year", "num_pages", "language_code")
# SOURCES lists each table's source entities; ENTITY_TABLES maps entities to tables with one row per current id.
SOURCES = {
    "fact_book_ratings": {"books"},
    "fact_reviews": {"reviews"},
    "dim_genre": {"genres"},
    "dim_book": {"books"},
    "dim_author": {"authors"},
    "dim_time": {"books", "reviews"},
}
ENTITY_TABLES = {
    "books": "dim_book",
    "authors": "dim_author",
    "reviews": "fact_reviews",
}


def dim_book(catalog: Catalog) -> DataFrame:
    return catalog.current("books").select(
        "book_id",
        "title",
        "isbn",
        "publication_year",
        "num_pages",
        "language_code",
        "description",
    )


def dim_author(catalog: Catalog) -> DataFrame:
    return catalog.current("authors").select(
        "author_id", "name", "born_at", "works_count", "average_rating"
    )


def dim_genre(catalog: Catalog) -> DataFrame:
    return with_genre_hierarchy(catalog.current("genres"))


def with_genre_hierarchy(genres: DataFrame) -> DataFrame:
    """Add each genre's root and depth. Both are null if its parent chain contains a cycle."""
    roots = resolve_roots(genres.selectExpr("genre_id AS id", "parent_id AS parent"))
    return genres.join(
        roots.toDF("genre_id", "root_genre_id", "depth"), "genre_id"
    ).selectExpr(
        "genre_id", "name", "parent_id AS parent_genre_id", "root_genre_id", "depth"
    )


def dim_time(catalog: Catalog) -> DataFrame:
    return build_date_dimension(fact_dates(catalog))


def fact_dates(catalog: Catalog) -> DataFrame:
    """Return each ``date`` referenced per ``ingestion_date``: the day itself and its reviews' creation dates."""
    book_dates = catalog.versions("books").select(
        "ingestion_date", F.col("ingestion_date").alias("date")
    )
    review_dates = catalog.versions("reviews").select(
        "ingestion_date",
        F.explode(F.array("ingestion_date", utc_date("created_at"))).alias("date"),
    )
    return book_dates.unionByName(review_dates)


def build_date_dimension(dates: DataFrame) -> DataFrame:
    """Build a contiguous date dimension from the earliest to the latest input date."""
    return build_date_spine(dates, "date").select(
        date_id("date").alias("date_id"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.date_format("date", "EEEE").alias("day_of_week"),
    )


def fact_book_ratings(
    catalog: Catalog, links: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Build rating snapshots with one row per day, book, author and genre.

    Measures are repeated for every author and genre, so deduplicate a snapshot to one row per book before
    summing. The surrogate key ``rating_id`` combines the day and the row number within it, which avoids
    hash collisions over billions of rows and lets each day be rebuilt independently.
    """
    snapshots = catalog.daily("books")
    if days is not None:
        snapshots = snapshots.filter(F.col("ingestion_date").isin(list(days)))
    facts = explode_authors(
        snapshots.join(links, "book_id", "left"), keep_uncredited=True
    ).select(
        F.unix_date("ingestion_date").alias("day"),
        "book_id",
        "author_id",
        "genre_id",
        date_id("ingestion_date").alias("date_id"),
        F.col("average_rating").alias("rating_value"),
        F.col("ratings_count").alias("rating_count"),
        F.col("text_reviews_count").alias("review_count"),
    )
    numbered = number_rows(
        facts, ["genre_id", "book_id", "author_id"], "place", keys=["day"]
    )
    return numbered.selectExpr(
        f"day * {RATING_IDS_PER_DAY} + place AS rating_id", "* EXCEPT (day, place)"
    )


def fact_reviews(catalog: Catalog) -> DataFrame:
    """Build one fact row per current review, with ``date_id`` derived from its UTC creation date."""
    return catalog.current("reviews").select(
        "review_id",
        "book_id",
        "user_id",
        date_id(utc_date("created_at")).alias("date_id"),
        "rating",
        "likes_count",
        "review_length",
        "has_text",
    )


def dim_book_history(catalog: Catalog) -> DataFrame:
    """Build SCD Type 2 history of the tracked book columns, with validity periods based on ingestion time."""
    versions = catalog.versions("books").filter(
        "book_id IS NOT NULL AND ingestion_timestamp IS NOT NULL"
    )
    deduplicated = latest_per_key(
        versions, ["book_id", "ingestion_timestamp"], catalog.recency
    )
    history = build_scd2_history(
        deduplicated, "book_id", "ingestion_timestamp", TRACKED_BOOK_COLUMNS
    )
    return history.withColumn("is_current", F.col("valid_to").isNull())
