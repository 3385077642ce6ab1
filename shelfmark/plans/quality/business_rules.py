"""Row-level business rules for ISBNs, dates and referential integrity."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.isbn import (
    has_valid_check_digit,
    classify_isbn,
    strip_separators,
)
from shelfmark.functions.numbers import YEAR_RANGE, null_if_out_of_range
from shelfmark.functions.times import calendar_date, parse_instant
from shelfmark.operators.joins import find_orphans
from shelfmark.operators.stacking import union_with_label
from shelfmark.plans.silver.catalog import Catalog, latest_records, explode_authors


def audit_isbns(books: DataFrame) -> DataFrame:
    """Strip separators from both ISBN columns of each book, classify each code and validate its check digit."""
    isbns = books.unpivot("book_id", ["isbn", "isbn13"], "field", "cleaned")
    cleaned = F.col("cleaned")
    return isbns.withColumn("cleaned", strip_separators(cleaned)).withColumns(
        {"kind": classify_isbn(cleaned), "is_valid": has_valid_check_digit(cleaned)}
    )


def orphan_reviews(catalog: Catalog) -> DataFrame:
    """Return current reviews whose ``book_id`` is null or matches no ingested book."""
    orphans = find_orphans(
        catalog.current("reviews"),
        catalog.versions("books"),
        "book_id",
        "review_id",
        catalog.versions("reviews"),
    )
    reason = "if(book_id IS NULL, 'no_book_id', 'unknown_book') AS reason"
    return orphans.selectExpr("review_id", "book_id", "ingestion_date", reason)


def orphan_book_authors(catalog: Catalog) -> DataFrame:
    """Return authors listed on a current book but never ingested, with the index and name of their first entry."""
    book_authors = (
        explode_authors(catalog.current("books"))
        .withColumn(
            "author_idx", F.expr("int(array_position(author_ids, author_id)) - 1")
        )
        .selectExpr(
            "book_id",
            "author_id",
            "author_idx",
            "get(author_names, author_idx) AS credited_name",
        )
    )
    all_book_authors = explode_authors(catalog.versions("books"))
    orphans = find_orphans(
        book_authors,
        catalog.versions("authors"),
        "author_id",
        "book_id",
        all_book_authors,
    )
    return orphans.select(*book_authors.columns)


def check_dates(
    book_records: DataFrame, review_records: DataFrame, now: datetime
) -> DataFrame:
    """Return one row per date problem in the latest ingested version of each book and review, before cleaning."""
    flagged = {
        "books": _check_book_dates(book_records, now),
        "reviews": _check_review_dates(review_records, now),
    }
    problems = {
        entity: latest_records(df).select("id", F.explode("problems").alias("problem"))
        for entity, df in flagged.items()
    }
    return union_with_label(problems, "entity").filter("problem IS NOT NULL")


def _check_book_dates(records: DataFrame, now: datetime) -> DataFrame:
    """Flag invalid or future publication dates. Books without a year pass; a null month or day defaults to 1."""
    year = F.col("publication_year")
    month = F.coalesce("publication_month", F.lit(1))
    day = F.coalesce("publication_day", F.lit(1))
    published = F.col("published")
    problem = F.when(year.isNotNull() & published.isNull(), "impossible_date")
    problem = problem.when(published > now.astimezone(UTC).date(), "future_date")
    with_date = records.withColumn(
        "published", calendar_date(null_if_out_of_range(year, YEAR_RANGE), month, day)
    )
    return with_date.withColumn("problems", F.array(problem))


def _check_review_dates(records: DataFrame, now: datetime) -> DataFrame:
    parsed = records.withColumns(
        {
            "created": parse_instant(F.col("created_at")),
            "updated": parse_instant(F.col("updated_at")),
        }
    )
    parse_failed = "(created_at IS NOT NULL AND created IS NULL) OR (updated_at IS NOT NULL AND updated IS NULL)"
    problems = F.array(
        F.when(F.expr(parse_failed), "unreadable_time"),
        F.when(F.col("created") > now, "future_date"),
        F.when(F.expr("updated < created"), "updated_before_created"),
    )
    return parsed.withColumn("problems", problems)
