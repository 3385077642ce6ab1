"""Maintenance jobs on a data directory. Each writes to a new, empty directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.upkeep import compaction, evolution, merges
from shelfmark.sources.scratch import new_folder
from shelfmark.sources.tables import read_bronze_archive, read_records


def incremental_review_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's reviews above the stored high watermark and return the merged table."""
    reviews_df = read_records(spark, data_dir, "reviews")
    return merges.merge_above_watermark(
        reviews_df, new_folder(spark, "merged"), "reviews"
    ).selectExpr(
        "id AS review_id",
        "record_id",
        "book_id",
        "user_id",
        "rating",
        "likes_count",
        "ingestion_timestamp",
        "ingestion_date",
    )


def upsert_books_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's books into a stored catalogue and return the daily merge metrics."""
    return merges.upsert_books(
        read_records(spark, data_dir, "books"), new_folder(spark, "merged")
    )


def read_evolving_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's books with that day's schema, then read all partitions back as one table."""
    path = new_folder(spark, "books")
    evolution.write_evolving_books(read_bronze_archive(spark, data_dir), path)
    return evolution.read_evolving_books(spark, path)


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Bronze into JSON Lines files and return input and output counts."""
    return compaction.compact_bronze(
        read_bronze_archive(spark, data_dir), new_folder(spark, "compact")
    )
