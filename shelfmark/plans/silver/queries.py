"""Silver queries on a data directory. The four table builds write to a new Silver directory and read it back."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.calendar import get_ingestion_dates
from shelfmark.plans.silver.catalog import current
from shelfmark.plans.silver.cleaning import scrub_text
from shelfmark.plans.silver.job import write_silver
from shelfmark.sources.lake import silver_table
from shelfmark.sources.scratch import new_folder
from shelfmark.sources.tables import read_bronze_archive

REVIEW_DEFAULTS = {"review_text": "", "user_id": "unknown", "likes_count": 0}


def silver_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each book per ingestion date, typed and cleaned."""
    return _build_silver_table(spark, data_dir, "books")


def silver_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each author per ingestion date, typed and trimmed."""
    return _build_silver_table(spark, data_dir, "authors")


def silver_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each review per ingestion date, with an integer rating and a length category."""
    return _build_silver_table(spark, data_dir, "reviews")


def silver_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name for each genre per ingestion date."""
    return _build_silver_table(spark, data_dir, "genres")


def scrub_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip control and invisible characters from current reviews and fill nulls with defaults."""
    scrubbed_df = scrub_text(
        current(spark, data_dir, "reviews"), "review_text", REVIEW_DEFAULTS
    )
    return scrubbed_df.select(
        "review_id", "user_id", "review_text", "removed_chars", "likes_count"
    )


def _build_silver_table(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    bronze_df = read_bronze_archive(spark, data_dir)
    silver_root = new_folder(spark, "silver")
    write_silver(bronze_df, silver_root, entity, get_ingestion_dates(bronze_df))
    return silver_table(silver_root, entity).read(spark).drop("processing_timestamp")
