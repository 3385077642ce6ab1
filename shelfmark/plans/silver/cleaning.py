"""Clean typed records and derive the Silver columns.

Each function preserves all rows and passes through columns that have no cleaning rule.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.isbn import has_isbn_length
from shelfmark.functions.numbers import (
    RATING_RANGE,
    YEAR_RANGE,
    floor_at_zero,
    null_if_out_of_range,
    whole_stars,
)
from shelfmark.functions.text import collapse_breaks, null_if_empty, strip_invisible
from shelfmark.functions.times import parse_date, parse_instant

# Exclusive upper bounds, in characters, for short and medium reviews.
SHORT_REVIEW_LIMIT, MEDIUM_REVIEW_LIMIT = 100, 500


def clean_books(records: DataFrame) -> DataFrame:
    """Trim strings, split authors into parallel arrays and null out-of-range ratings and years."""
    cleaned_cols = {
        **_trim_columns("title", "isbn", "isbn13", "publisher"),
        "author_names": F.col("authors.name"),
        "author_ids": F.col("authors.id"),
        "average_rating": null_if_out_of_range(F.col("average_rating"), RATING_RANGE),
        "ratings_count": floor_at_zero(F.col("ratings_count")),
        "publication_year": null_if_out_of_range(F.col("publication_year"), YEAR_RANGE),
        "description": collapse_breaks("description"),
        "language_code": null_if_empty("language_code"),
        "is_valid_isbn": has_isbn_length(F.trim("isbn"), F.trim("isbn13")),
    }
    return (
        records.withColumns(cleaned_cols)
        .withColumnRenamed("id", "book_id")
        .drop("authors")
    )


def clean_authors(records: DataFrame) -> DataFrame:
    """Trim strings and parse the birth date. Metrics reported by the source are left unchanged."""
    cleaned_cols = {
        **_trim_columns("name", "hometown"),
        "about": collapse_breaks("about"),
        "born_at": parse_date(F.col("born_at")),
    }
    return records.withColumns(cleaned_cols).withColumnRenamed("id", "author_id")


def clean_reviews(records: DataFrame, null_as_empty: bool = False) -> DataFrame:
    """Validate ratings, parse timestamps and derive the length and category from the raw review text.

    A null body has a null length and is categorized as ``long``. With ``null_as_empty`` it is
    treated as an empty string.
    """
    body = F.coalesce("body", F.lit("")) if null_as_empty else F.col("body")
    cleaned_cols = {
        "rating": whole_stars(F.col("rating")),
        "review_text": collapse_breaks(body),
        "review_length": F.length(body),
        "created_at": parse_instant(F.col("created_at")),
        "updated_at": parse_instant(F.col("updated_at")),
        "has_text": body != "",
    }
    return (
        records.withColumns(cleaned_cols)
        .withColumn("review_category", review_category(F.col("review_length")))
        .withColumnRenamed("id", "review_id")
        .drop("body")
    )


def clean_genres(records: DataFrame) -> DataFrame:
    return records.withColumns(_trim_columns("name")).withColumnRenamed(
        "id", "genre_id"
    )


CLEANERS = {
    "books": clean_books,
    "authors": clean_authors,
    "reviews": clean_reviews,
    "genres": clean_genres,
}


def review_category(length: Column) -> Column:
    return (
        F.when(length == 0, "rating_only")
        .when(length < SHORT_REVIEW_LIMIT, "short")
        .when(length < MEDIUM_REVIEW_LIMIT, "medium")
        .otherwise("long")
    )


def with_processing_time(df: DataFrame, now: datetime | None = None) -> DataFrame:
    return df.withColumn(
        "processing_timestamp", F.current_timestamp() if now is None else F.lit(now)
    )


def scrub_text(df: DataFrame, column: str, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with ``defaults``, then strip invisible characters from ``column`` and count those removed."""
    stripped = F.col("_visible")
    return (
        df.fillna(dict(defaults))
        .withColumn("_visible", strip_invisible(column))
        .withColumns(
            {column: stripped, "removed_chars": F.length(column) - F.length(stripped)}
        )
        .drop("_visible")
    )


def _trim_columns(*names: str) -> dict[str, Column]:
    """Build expressions that trim leading and trailing spaces. Tabs and line breaks are preserved."""
    return {name: F.trim(name) for name in names}
