"""Streaming queries over the input tables. Each uses fresh scratch directories and processes all available data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.stacking import union_with_label
from shelfmark.plans.gold.job import register_star
from shelfmark.plans.ingestion.envelopes import landed_records
from shelfmark.plans.silver.catalog import Catalog, genre_links
from shelfmark.schemas import ENTITY_KEYS, INT, STRING
from shelfmark.sources.bronze import read_bronze
from shelfmark.sources.scratch import new_folder
from shelfmark.sources.tables import stream_table
from shelfmark.streaming.gold import start_gold
from shelfmark.streaming.ingest import start_ingest
from shelfmark.streaming.monitor import read_fetch_monitor, start_fetch_monitor
from shelfmark.streaming.ratings import read_book_ratings, start_book_ratings
from shelfmark.streaming.silver import start_silver

LABEL_COLUMNS = {
    "books": "title",
    "authors": "name",
    "reviews": "review_category",
    "genres": "name",
}
STAR_KEYS = {
    "review_id": STRING,
    "book_id": STRING,
    "author_id": STRING,
    "genre_id": STRING,
    "date_id": INT,
}
# SQL expressions for the label, rating and votes of each star schema table.
STAR_METRICS = {
    "dim_book": ("title", "NULL", "NULL"),
    "dim_author": ("name", "NULL", "NULL"),
    "dim_genre": ("name", "NULL", "NULL"),
    "dim_time": ("day_of_week", "NULL", "NULL"),
    "fact_book_ratings": ("NULL", "rating_value", "rating_count"),
    "fact_reviews": ("NULL", "rating", "likes_count"),
}


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream saved responses through validation; return Bronze record counts per run and entity."""
    bronze_root = new_folder(spark, "bronze")
    responses = stream_table(spark, data_dir, "api_responses")
    start_ingest(
        responses, bronze_root, new_folder(spark, "state"), interval=None
    ).awaitTermination()
    return (
        landed_records(read_bronze(spark, bronze_root))
        .groupBy("run_ts", "entity", "ingestion_date")
        .agg(
            F.count("*").alias("record_count"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze files into Silver; return the key, fetch time and label of every stored row."""
    silver_root = new_folder(spark, "silver")
    files = stream_table(spark, data_dir, "bronze_files")
    start_silver(
        files, silver_root, new_folder(spark, "state"), interval=None
    ).awaitTermination()
    catalog = Catalog.from_silver(spark, silver_root)
    entity_dfs = {
        entity: catalog.versions(entity).selectExpr(
            "ingestion_date",
            f"{ENTITY_KEYS[entity]} AS id",
            "ingestion_timestamp",
            f"{label} AS label",
        )
        for entity, label in LABEL_COLUMNS.items()
    }
    return union_with_label(entity_dfs, "entity")


def stream_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze files through Silver into the star schema; return the keys and metrics of every stored row."""
    silver_root, gold_root, state_root = (
        new_folder(spark, prefix) for prefix in ("silver", "gold", "state")
    )
    files = stream_table(spark, data_dir, "bronze_files")
    links = genre_links(spark, data_dir)
    start_gold(
        files, links, silver_root, gold_root, state_root, interval=None
    ).awaitTermination()

    def align_schema(df: DataFrame, label: str, rating: str, votes: str) -> DataFrame:
        missing_keys = {
            key: F.lit(None).cast(dtype)
            for key, dtype in STAR_KEYS.items()
            if key not in df.columns
        }
        metric_exprs = (
            f"string({label}) AS label",
            f"double({rating}) AS rating",
            f"bigint({votes}) AS votes",
        )
        return df.withColumns(missing_keys).selectExpr(*STAR_KEYS, *metric_exprs)

    tables = register_star(spark, gold_root)
    return union_with_label(
        {name: align_schema(df, *STAR_METRICS[name]) for name, df in tables.items()},
        "table_name",
    )


def stream_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw reviews into per-book totals; return each book's review count and mean rating."""
    state_root = new_folder(spark, "state")
    start_book_ratings(
        stream_table(spark, data_dir, "review_records"), state_root, interval=None
    ).awaitTermination()
    return read_book_ratings(spark, state_root)


def stream_fetch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw reviews into ten-minute windows; return total, late and invalid record counts per window."""
    state_root = new_folder(spark, "state")
    start_fetch_monitor(
        stream_table(spark, data_dir, "review_records"), state_root, interval=None
    ).awaitTermination()
    return read_fetch_monitor(spark, state_root)
