"""Bronze envelopes: ``{"metadata": {...}, "data": [record, ...]}``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import json_values as J
from shelfmark.functions.times import compact_text, iso_text, parse_instant, utc_date
from shelfmark.operators.joins import broadcast_if_small
from shelfmark.plans.ingestion.responses import add_ingestion_metadata
from shelfmark.session import task_count
from shelfmark.sources.scratch import materialize

TARGET_ENVELOPE_BYTES = 16 * 2**20

_LINEAGE_SCHEMA = """
    metadata struct<ingestion_timestamp: string, origins: array<array<bigint>>>,
    data array<struct<ingestion_timestamp: string>>
"""


def build_envelopes(
    records: DataFrame, envelope_bytes: int = TARGET_ENVELOPE_BYTES
) -> DataFrame:
    """Add ingestion metadata to page records and batch them into envelopes of about ``envelope_bytes``.

    The number of envelopes per run and entity scales with data size, so each fits in a single task.
    Pages are never split. ``metadata.origins`` stores each record's ``response_id`` and ``record_idx``.
    """
    num_parts = (
        F.floor(F.coalesce(F.sum("record_bytes"), F.lit(0)) / envelope_bytes) + 1
    ).alias("parts")
    entry = F.struct(
        F.array("response_id", "record_idx").alias("origin"),
        add_ingestion_metadata(F.col("record"), "fetched_at").alias("text"),
    )
    part_counts = materialize(records.groupBy("run_ts", "entity").agg(num_parts))
    batches = (
        records.join(broadcast_if_small(part_counts), ["run_ts", "entity"])
        .select(
            "run_ts",
            "entity",
            F.pmod(F.xxhash64("response_id"), "parts").alias("part"),
            entry.alias("entry"),
        )
        .repartition(task_count(records.sparkSession), "run_ts", "entity", "part")
        .groupBy("run_ts", "entity", "part")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    )
    metadata = F.struct(
        iso_text("run_ts").alias("ingestion_timestamp"),
        F.size("entries").alias("record_count"),
        F.col("entity").alias("data_type"),
        F.col("entries.origin").alias("origins"),
    )
    payload = F.format_string(
        '{"metadata":%s,"data":[%s]}',
        F.to_json(metadata),
        F.array_join("entries.text", ","),
    )
    return batches.select(
        utc_date("run_ts").alias("ingestion_date"),
        "entity",
        compact_text("run_ts").alias("run"),
        "part",
        payload.alias("envelope"),
    )


def explode_envelopes(files: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Explode each readable file's ``data`` array into ``record_idx`` and ``record`` columns.

    With ``keep_empty_files``, a file that yields no records is kept as one row with a null ``record_idx``.
    """
    explode = F.posexplode_outer if keep_empty_files else F.posexplode
    data = J.array_member(J.parse_object("content"), "data")
    return files.select("*", explode(data).alias("record_idx", "record")).drop(
        "content", "file_name"
    )


def explode_envelopes_with_status(files: DataFrame) -> DataFrame:
    """Like :func:`explode_envelopes`, but keep files without records and add a ``readable`` flag."""
    data = F.coalesce(J.array_member(J.parse_trusted("content"), "data"), F.array())
    parsed = files.withColumn(
        "data", F.when(J.is_single_json_object("content"), data)
    ).drop("content", "file_name")
    entries = F.posexplode_outer("data").alias("record_idx", "record")
    return (
        parsed.withColumn("readable", F.col("data").isNotNull())
        .select("*", entries)
        .drop("data")
    )


def landed_records(files: DataFrame) -> DataFrame:
    """Return the lineage and fetch time of each record in envelopes built by :func:`build_envelopes`."""
    envelopes = files.withColumn(
        "envelope", F.from_json("content", _LINEAGE_SCHEMA, J.NO_SIZE_LIMITS)
    )
    entries = F.arrays_zip(
        F.col("envelope.data").alias("record"),
        F.col("envelope.metadata.origins").alias("origin"),
    )
    run_ts = parse_instant(F.col("envelope.metadata.ingestion_timestamp"))
    return (
        envelopes.select(
            "ingestion_date", "entity", run_ts.alias("run_ts"), entries.alias("entries")
        )
        .select("ingestion_date", "entity", "run_ts", F.inline_outer("entries"))
        .filter("record IS NOT NULL")
        .select(
            "run_ts",
            "entity",
            "ingestion_date",
            F.get("origin", 0).alias("response_id"),
            F.get("origin", 1).cast("int").alias("record_idx"),
            parse_instant(F.col("record.ingestion_timestamp")).alias("fetched_at"),
        )
    )
