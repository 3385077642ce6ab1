"""The daily Bronze to Silver job. Given several days it backfills them in one pass per entity."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.dedup import latest_per_key, min_per_key
from shelfmark.operators.stacking import full_outer_join_all, union_with_label
from shelfmark.plans.ingestion.envelopes import (
    explode_envelopes_with_status,
    explode_envelopes,
)
from shelfmark.plans.silver.cleaning import CLEANERS, with_processing_time
from shelfmark.plans.silver.conform import conform
from shelfmark.schemas import ENTITIES, ENTITY_KEYS
from shelfmark.session import run_concurrently
from shelfmark.sources.bronze import list_bronze_days, read_bronze
from shelfmark.sources.files import require_existing_path
from shelfmark.sources.lake import silver_table
from shelfmark.sources.scratch import materialize

# Deduplication order: keep the latest fetch, breaking ties by latest file, then last position in the file.
ENVELOPE_RECENCY = ("ingestion_timestamp", "file_id", "record_idx")


def deduplicate_daily(df: DataFrame, entity: str) -> DataFrame:
    """Deduplicate cleaned rows by ingestion date and entity key."""
    keys = ["ingestion_date", ENTITY_KEYS[entity]]
    if entity == "genres":
        return min_per_key(df.select(*keys, "name"), keys)
    return latest_per_key(df, keys, ENVELOPE_RECENCY)


def parse_and_clean_records(bronze_df: DataFrame, entity: str) -> DataFrame:
    """Parse, cast and clean an entity's Bronze records, keeping each record's source file and index."""
    records_df = explode_envelopes(
        bronze_df.filter(F.col("entity") == entity).drop("entity")
    )
    return CLEANERS[entity](conform(records_df, entity))


def silver_rows(bronze_df: DataFrame, entity: str) -> DataFrame:
    """Transform Bronze files into an entity's cleaned, deduplicated Silver rows."""
    return deduplicate_daily(parse_and_clean_records(bronze_df, entity), entity)


def write_silver(
    bronze_df: DataFrame,
    silver_root: str,
    entity: str,
    days: Sequence[date],
    now: datetime | None = None,
) -> None:
    """Overwrite the given date partitions of an entity's Silver table with rows built from Bronze."""
    silver_df = silver_rows(
        bronze_df.filter(F.col("ingestion_date").isin(list(days))), entity
    )
    silver_table(silver_root, entity).replace(
        with_processing_time(silver_df, now), days
    )


def write_silver_tables(
    bronze_df: DataFrame,
    silver_root: str,
    entities: Sequence[str],
    days: Sequence[date],
) -> None:
    """Run :func:`write_silver` for several entities concurrently."""
    run_concurrently(
        bronze_df.sparkSession,
        lambda entity: write_silver(bronze_df, silver_root, entity, days),
        entities,
    )


def run_silver(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    days: Sequence[date] | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Build all four Silver tables for the given days, defaulting to every day in Bronze.

    Entities are written sequentially: a failure stops the job without rolling back completed tables.
    Unreadable files do not fail the job. Every file is read and parsed once. Returns counts per day and
    entity of Bronze files, unreadable files, parsed records, and rows read back from Silver.
    """
    bronze_root = require_existing_path(spark, bronze_root)
    counts = {}
    days = list_bronze_days(spark, bronze_root) if days is None else sorted(set(days))
    for entity in ENTITIES:
        records_df = explode_envelopes_with_status(
            read_bronze(spark, bronze_root, [entity], days, with_empty_files=True)
        )
        parsed_df = materialize(CLEANERS[entity](conform(records_df, entity)))
        table = silver_table(silver_root, entity)
        table.replace(
            with_processing_time(
                deduplicate_daily(parsed_df.filter("record_idx IS NOT NULL"), entity),
                now,
            ),
            days,
        )
        counts[entity] = _daily_counts(parsed_df, table.read(spark, days), days)
    return union_with_label(counts, "entity").selectExpr(
        "ingestion_date", "* EXCEPT (ingestion_date)"
    )


def _daily_counts(
    parsed_df: DataFrame, silver_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    dates_df = parsed_df.sparkSession.range(1).select(
        F.explode(F.lit(days).cast("array<date>")).alias("ingestion_date")
    )
    read_counts_df = parsed_df.groupBy("ingestion_date").agg(
        F.count_if(F.zeroifnull("record_idx") == 0).alias("files"),
        F.count_if(~F.col("readable")).alias("unreadable_files"),
        F.count("record_idx").alias("records_read"),
    )
    written_counts_df = silver_df.groupBy("ingestion_date").agg(
        F.count("*").alias("rows_written")
    )
    return full_outer_join_all(
        [dates_df, read_counts_df, written_counts_df], ["ingestion_date"]
    ).fillna(0)
