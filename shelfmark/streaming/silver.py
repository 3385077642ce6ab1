"""Incrementally update the Silver tables as Bronze files arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators.joins import filter_by_keys
from shelfmark.plans.ingestion.envelopes import explode_envelopes
from shelfmark.plans.silver.cleaning import CLEANERS, with_processing_time
from shelfmark.plans.silver.conform import conform
from shelfmark.plans.silver.job import deduplicate_daily
from shelfmark.schemas import ENTITIES
from shelfmark.session import run_concurrently
from shelfmark.sources.bronze import REPLACEMENT_MARKER_SUFFIX, read_bronze
from shelfmark.sources.lake import silver_table
from shelfmark.streaming.journal import write_journal_batch
from shelfmark.streaming.runner import POLLING_INTERVAL, start_micro_batches

_FILE_KEY = ["ingestion_date", "file_id"]


def start_silver(
    file_stream: DataFrame,
    silver_root: str,
    state_root: str,
    interval: str | None = POLLING_INTERVAL,
    bronze_root: str | None = None,
) -> StreamingQuery:
    """Start a stream that keeps the four Silver tables equal to the daily job's output for all files so far.

    If the files come from a directory, pass it as ``bronze_root``. The stream then applies its replacement
    markers, so rows from a replaced or withdrawn run are removed from Silver in the next micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_silver(batch_df, batch_id, silver_root, state_root, bronze_root)

    return start_micro_batches(file_stream, process_batch, state_root, interval)


def update_silver(
    batch_df: DataFrame,
    batch_id: int,
    silver_root: str,
    state_root: str,
    bronze_root: str | None,
) -> dict[str, tuple[list[date], DataFrame]]:
    """Apply a micro-batch of files and return each affected entity's dates and added or removed rows.

    Each file is parsed once into a journal of cleaned rows. The affected date partitions are then
    rebuilt from the journal rather than from Silver itself, so a mid-batch failure loses no data.
    """
    spark = batch_df.sparkSession
    known_entities_df = batch_df.filter(F.col("entity").isin(*ENTITIES))
    dates_by_entity = dict(
        known_entities_df.groupBy("entity")
        .agg(F.collect_set("ingestion_date"))
        .collect()
    )

    def refresh_entity(entity: str) -> tuple[list[date], DataFrame]:
        dates = dates_by_entity[entity]
        files_df = batch_df.filter(F.col("entity") == entity)
        bronze_df = (
            read_bronze(spark, bronze_root, [entity], dates) if bronze_root else None
        )
        records_df = explode_envelopes(
            (
                _resolve_replacement_markers(files_df, bronze_df)
                if bronze_root
                else files_df
            ),
            keep_empty_files=True,
        )
        active_df = journal_df = write_journal_batch(
            CLEANERS[entity](conform(records_df, entity)),
            f"{state_root}/{entity}",
            batch_id,
            dates,
        )
        changed_df = journal_df.filter(F.col("batch") == batch_id)
        if bronze_root:
            latest_batches_df = (
                journal_df.groupBy(*_FILE_KEY)
                .agg(F.max("batch").alias("batch"))
                .join(bronze_df, _FILE_KEY, "left_semi")
            )
            active_df = journal_df.join(
                latest_batches_df, [*_FILE_KEY, "batch"], "left_semi"
            )
            changed_df = changed_df.unionByName(
                journal_df.join(latest_batches_df, [*_FILE_KEY, "batch"], "left_anti")
            )
        deduplicated_df = deduplicate_daily(
            active_df.filter("record_idx IS NOT NULL"), entity
        )
        silver_table(silver_root, entity).replace(
            with_processing_time(deduplicated_df), dates
        )
        return dates, changed_df

    return dict(
        zip(dates_by_entity, run_concurrently(spark, refresh_entity, dates_by_entity))
    )


def _resolve_replacement_markers(
    incoming_df: DataFrame, bronze_df: DataFrame
) -> DataFrame:
    """Return the incoming files, resolving each replacement marker to the current version of its target file."""
    is_marker = F.col("file_name").endswith(REPLACEMENT_MARKER_SUFFIX)
    target_names_df = incoming_df.filter(is_marker).select(
        F.col("content").alias("file_name")
    )
    return incoming_df.filter(~is_marker).unionByName(
        filter_by_keys(bronze_df, target_names_df, "file_name")
    )
