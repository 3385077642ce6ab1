"""Gold queries over a data directory. Queries that write tables use a new output directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.gold import (
    aggregates,
    gated,
    incremental,
    job,
    lineage,
    star,
    warehouse,
)
from shelfmark.plans.silver.catalog import Catalog, current, genre_links
from shelfmark.sources.scratch import new_folder
from shelfmark.sources.tables import (
    read_bronze_archive,
    read_record_tables,
    read_responses,
)


def dim_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the book dimension from each book's latest cleaned attributes."""
    return star.dim_book(Catalog.from_records(spark, data_dir))


def dim_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the author dimension from each author's latest cleaned attributes."""
    return star.dim_author(Catalog.from_records(spark, data_dir))


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre dimension with each genre's parent, root and depth."""
    return star.dim_genre(Catalog.from_records(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension covering the full range of dates the facts can reference."""
    return star.dim_time(Catalog.from_records(spark, data_dir))


def dim_book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 book dimension, with one row per book and validity period."""
    return star.dim_book_history(Catalog.from_records(spark, data_dir))


def fact_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily rating snapshots by book, author and genre."""
    return star.fact_book_ratings(
        Catalog.from_records(spark, data_dir), genre_links(spark, data_dir)
    )


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review fact table with its measures and book, user and date keys."""
    return star.fact_reviews(Catalog.from_records(spark, data_dir))


def genre_rating_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Gold table of review count and mean rating per genre and month."""
    catalog = Catalog.from_records(spark, data_dir)
    monthly = aggregates.genre_rating_over_time(
        catalog.current("reviews"),
        catalog.versions("books"),
        catalog.current("genres"),
        genre_links(spark, data_dir),
    )
    return job.publish(monthly, new_folder(spark, "gold"), "genre_rating_over_time")


def review_metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Gold cube of review count and mean rating by quarter, genre and language."""
    reviews = current(spark, data_dir, "reviews")
    books = current(spark, data_dir, "books")
    cube = aggregates.review_metrics_cube(reviews, books, genre_links(spark, data_dir))
    return job.publish(cube, new_folder(spark, "gold"), "review_metrics_cube")


def genre_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up book and review metrics per genre, including all descendant genres."""
    genres = current(spark, data_dir, "genres")
    reviews = current(spark, data_dir, "reviews")
    return aggregates.genre_tree_rollup(genres, genre_links(spark, data_dir), reviews)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the full star schema; report total and orphaned row counts."""
    catalog = Catalog.from_records(spark, data_dir)
    return job.run_gold(
        catalog, genre_links(spark, data_dir), new_folder(spark, "gold")
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Silver, Gold and the SQL views from Bronze; return the per-book analytics table."""
    lake = warehouse.LakePaths.under(new_folder(spark, "lake"))
    return warehouse.refresh_warehouse(
        read_bronze_archive(spark, data_dir), lake, "full"
    )


def responses_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from saved responses to Gold; return record counts per entity and stage."""
    lake = warehouse.LakePaths.under(new_folder(spark, "lake"))
    return warehouse.run_end_to_end(read_responses(spark, data_dir), lake)


def incremental_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema incrementally by ingestion date; return the log of changes per day and table."""
    records = read_record_tables(spark, data_dir)
    links = genre_links(spark, data_dir)
    return incremental.refresh_gold(records, links, new_folder(spark, "gold"))


def quality_gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the Silver partitions that pass the quality gate; report daily check results and Gold metrics."""
    lake = warehouse.LakePaths.under(new_folder(spark, "lake"))
    return gated.refresh_with_quality_gate(read_bronze_archive(spark, data_dir), lake)


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lineage table: the last layer each Bronze record reached and the source of its id's Gold row."""
    audit_trail = lineage.trace_records(read_bronze_archive(spark, data_dir))
    return job.publish(audit_trail, new_folder(spark, "gold"), "record_lineage")
