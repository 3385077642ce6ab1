"""Compaction of small Bronze files into large, splittable JSON Lines files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import json_values as J
from shelfmark.operators.calendar import get_ingestion_dates
from shelfmark.operators.stacking import full_outer_join_all
from shelfmark.plans.ingestion.envelopes import explode_envelopes
from shelfmark.schemas import DATE, STRING, struct_of, with_fields
from shelfmark.sources.files import FileSystem
from shelfmark.sources.lake import (
    create_empty_df,
    to_partition_value,
    replace_partitions,
)

_DAY_AND_ENTITY = ["ingestion_date", "entity"]
_LINE_SCHEMA = struct_of(value=STRING, ingestion_date=DATE, entity=STRING)


def compact_bronze(
    bronze_df: DataFrame, output_root: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite date partitions of the compacted copy and return reconciliation counts per day and entity.

    Every line is ``{"entity", "file_id", "record_idx", "record"}``, preserving the record's fields, JSON
    types and numeric precision. The source files are not modified.
    """
    days = get_ingestion_dates(bronze_df) if days is None else list(days)
    bronze_df = bronze_df.filter(F.col("ingestion_date").isin(days))
    lineage_prefix = F.rtrim(
        F.to_json(F.struct("entity", "file_id", "record_idx")), F.lit("}")
    )
    json_line = F.concat(
        lineage_prefix, F.lit(',"record":'), J.as_json(F.col("record")), F.lit("}")
    )
    lines_df = explode_envelopes(bronze_df).select(
        json_line.alias("value"),
        "ingestion_date",
        to_partition_value(F.col("entity")).alias("entity"),
    )
    # Rebalancing writes each small partition as one file and splits large ones into evenly sized files.
    replace_partitions(
        lines_df.hint("rebalance", *_DAY_AND_ENTITY),
        output_root,
        _DAY_AND_ENTITY,
        days,
        "text",
    )
    return _reconcile_counts(
        bronze_df, read_compacted(bronze_df.sparkSession, output_root, days)
    )


def read_compacted(spark: SparkSession, root: str, days: Sequence[date]) -> DataFrame:
    """Read the compacted records for the given days, with each record's file path in ``output_file``."""
    existing_days = FileSystem(spark, root).partition_values(root, "ingestion_date")
    partition_paths = [
        f"{root}/ingestion_date={day}" for day in days if str(day) in existing_days
    ]
    if partition_paths:
        lines_df = (
            spark.read.schema(_LINE_SCHEMA)
            .option("basePath", root)
            .text(partition_paths)
        )
        lines_df = lines_df.withColumn("output_file", F.col("_metadata.file_path"))
    else:
        lines_df = create_empty_df(spark, with_fields(_LINE_SCHEMA, output_file=STRING))
    parsed_line = J.members(
        J.parse_trusted("value"), ["entity", "file_id", "record_idx", "record"]
    )
    return lines_df.withColumn("line", parsed_line).select(
        J.as_text(F.col("line.file_id")).alias("file_id"),
        "ingestion_date",
        J.as_text(F.col("line.entity")).alias("entity"),
        J.as_integer(F.col("line.record_idx"), "int").alias("record_idx"),
        "line.record",
        "output_file",
    )


def _reconcile_counts(bronze_df: DataFrame, compacted_df: DataFrame) -> DataFrame:
    source_counts_df = bronze_df.groupBy(*_DAY_AND_ENTITY).agg(
        F.count("*").alias("source_files"),
        F.count_if(~J.is_single_json_object("content")).alias("skipped_files"),
    )
    output_counts_df = (
        compacted_df.withColumn("id", J.member("record", "id"))
        .groupBy(
            *_DAY_AND_ENTITY,
            "output_file",
            "file_id",
            J.as_text(F.col("id")).alias("id"),
        )
        .count()
        .groupBy(*_DAY_AND_ENTITY)
        .agg(
            F.sum("count").alias("records"),
            F.count_distinct("file_id").alias("files_represented"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_distinct("output_file").alias("output_files"),
        )
    )
    return full_outer_join_all(
        [source_counts_df, output_counts_df], _DAY_AND_ENTITY
    ).fillna(0)
