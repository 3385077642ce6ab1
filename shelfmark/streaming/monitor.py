"""Streaming counts of ingested reviews per tumbling window of fetch time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.numbers import whole_stars
from shelfmark.functions.times import utc_date
from shelfmark.operators.joins import filter_by_keys
from shelfmark.schemas import BIGINT, TIMESTAMP, struct_of
from shelfmark.sources.versioned import VersionedTable, sum_of_versions
from shelfmark.streaming.journal import write_journal_batch
from shelfmark.streaming.runner import POLLING_INTERVAL, start_micro_batches

WINDOW_SECONDS = 600

_WINDOW_COUNTS_SCHEMA = struct_of(
    slot_start=TIMESTAMP, records=BIGINT, late_records=BIGINT, bad_ratings=BIGINT
)


def start_fetch_monitor(
    records: DataFrame, state_root: str, interval: str | None = POLLING_INTERVAL
) -> StreamingQuery:
    """Count reviews per window: total, late (ingested after the fetch date), and without a valid rating.

    Redelivered records are deduplicated however late they arrive. Duplicates share a fetch time, so record
    ids are journaled by fetch date, and each batch checks only its own dates and windows. The streaming
    query itself is stateless, and each batch writes only its count deltas.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _monitor_table(batch_df.sparkSession, state_root)
        if table.is_committed(batch_id):
            return
        flagged_df = _flag_records(batch_df)
        fetch_dates = [
            day for (day,) in flagged_df.select("fetch_date").distinct().collect()
        ]
        journal_df = write_journal_batch(
            flagged_df.distinct(),
            f"{state_root}/seen",
            batch_id,
            fetch_dates,
            "fetch_date",
        )
        first_seen_df = (
            filter_by_keys(journal_df, flagged_df, "slot")
            .groupBy(*flagged_df.columns)
            .agg(F.min("batch").alias("batch"))
        )
        counts_df = (
            first_seen_df.filter(F.col("batch") == batch_id)
            .groupBy(F.timestamp_seconds("slot").alias("slot_start"))
            .agg(
                F.count("*").alias("records"),
                F.count_if("is_late").alias("late_records"),
                F.count_if("is_bad").alias("bad_ratings"),
            )
        )
        table.put(counts_df, batch_id)

    return start_micro_batches(records, process_batch, state_root, interval)


def read_fetch_monitor(spark: SparkSession, state_root: str) -> DataFrame:
    return _monitor_table(spark, state_root).read()


def _flag_records(records: DataFrame) -> DataFrame:
    return records.filter("ingestion_timestamp IS NOT NULL").select(
        "record_id",
        utc_date("ingestion_timestamp").alias("fetch_date"),
        (
            F.floor(F.unix_seconds("ingestion_timestamp") / WINDOW_SECONDS)
            * WINDOW_SECONDS
        ).alias("slot"),
        (F.col("ingestion_date") > utc_date("ingestion_timestamp")).alias("is_late"),
        whole_stars(F.col("rating")).isNull().alias("is_bad"),
    )


def _monitor_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{root}/slots", _WINDOW_COUNTS_SCHEMA, "slot_start", sum_of_versions
    )
