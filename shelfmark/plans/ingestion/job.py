"""The ingestion job: validate saved responses, then write them to Bronze.

Responses are parsed and validated once, then materialized to shared storage. Validation results and
envelopes both derive from that copy, so the records written are exactly the ones that were validated.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import json_values as J
from shelfmark.functions.times import compact_text, utc_date
from shelfmark.operators.calendar import get_ingestion_dates
from shelfmark.operators.joins import broadcast_if_small, filter_by_keys
from shelfmark.operators.stacking import full_outer_join_all
from shelfmark.plans.ingestion.envelopes import build_envelopes, landed_records
from shelfmark.plans.ingestion.record_specs import RECORD_SPECS, RecordSpecs
from shelfmark.plans.ingestion.responses import extract_page_records
from shelfmark.plans.ingestion.validation import (
    validate_records,
    evaluate_runs,
    summarize_runs,
)
from shelfmark.schemas import BIGINT, DATE, INT, STRING, TIMESTAMP, struct_of
from shelfmark.sources.bronze import read_bronze, extract_run_time, write_bronze
from shelfmark.sources.lake import LakeTable
from shelfmark.sources.scratch import materialize

QUARANTINE_SCHEMA = struct_of(
    response_id=BIGINT,
    record_idx=INT,
    entity=STRING,
    ingestion_date=DATE,
    fetched_at=TIMESTAMP,
    reasons=STRING,
    record=STRING,
    run=STRING,
)


class RunRejected(Exception):
    """Raised when a run fails validation. None of its records are in Bronze."""


def validate_responses(
    responses: DataFrame,
    run_ts: datetime | None = None,
    specs: RecordSpecs = RECORD_SPECS,
) -> DataFrame:
    """Validate and materialize the records of one run, or of all runs if ``run_ts`` is None."""
    if run_ts is not None:
        responses = responses.filter(F.col("run_ts") == run_ts)
    return materialize(validate_records(extract_page_records(responses), specs))


def ingest_runs(
    responses: DataFrame,
    bronze_root: str,
    run_ts: datetime | None = None,
    specs: RecordSpecs = RECORD_SPECS,
) -> DataFrame:
    """Validate one run or all runs, write the error-free ones to Bronze, and return a per-run report.

    ``landed_records`` is counted by reading Bronze after the write. A rejected run does not block others.
    """
    run_results, runs = land_valid_runs(
        validate_responses(responses, run_ts, specs), bronze_root
    )
    counts = (
        read_runs(responses.sparkSession, bronze_root, runs).groupBy("run_ts").count()
    )
    report = full_outer_join_all(
        [run_results, counts.withColumnRenamed("count", "landed_records")], ["run_ts"]
    )
    return report.fillna({"landed_records": 0})


def require_accepted(report: DataFrame) -> None:
    """Raise :class:`RunRejected` for the earliest rejected run in a report from :func:`ingest_runs`."""
    rejected = report.filter("NOT schema_validation").orderBy("run_ts")
    first = rejected.select(
        compact_text("run_ts").alias("run"), "failed_entities"
    ).first()
    if first:
        raise RunRejected(
            f"run {first.run} failed validation for: {first.failed_entities}"
        )


def land_valid_runs(
    validated: DataFrame, bronze_root: str
) -> tuple[DataFrame, DataFrame]:
    """Write error-free runs to Bronze and return the per-run validation results and all processed runs.

    ``validated`` must already be materialized.
    """
    run_results = materialize(evaluate_runs(summarize_runs(validated)))
    runs = _distinct_runs(run_results)
    valid_runs = broadcast_if_small(
        run_results.filter("schema_validation").select("run_ts")
    )
    accepted = validated.filter("record_idx IS NOT NULL").join(
        valid_runs, "run_ts", "left_semi"
    )
    write_bronze(build_envelopes(accepted), bronze_root, runs)
    return run_results, runs


def ingest_records(
    responses: DataFrame,
    bronze_root: str,
    quarantine_root: str,
    run_ts: datetime | None = None,
    specs: RecordSpecs = RECORD_SPECS,
) -> DataFrame:
    """Write valid records to Bronze and quarantine invalid ones, unmodified, with their failure reasons.

    Returns each record's destination, read back from Bronze and the quarantine table.
    """
    spark = responses.sparkSession
    validated = validate_responses(responses, run_ts, specs)
    is_valid = F.col("record_idx").isNotNull() & (F.size("violations") == 0)
    runs = materialize(_distinct_runs(validated))
    dates = get_ingestion_dates(runs)

    quarantine = quarantine_table(quarantine_root)
    invalid = validated.filter(F.size("violations") > 0).withColumns(
        {
            "ingestion_date": utc_date("run_ts"),
            "reasons": F.array_join("violations", ","),
            "record": J.as_json(F.col("record")),
            "run": compact_text("run_ts"),
        }
    )
    other_run_records = quarantine.read(spark, dates).join(
        broadcast_if_small(runs.select("run")), "run", "left_anti"
    )
    quarantine.replace(
        materialize(
            other_run_records.unionByName(invalid.select(*QUARANTINE_SCHEMA.names))
        ),
        dates,
    )
    write_bronze(build_envelopes(validated.filter(is_valid)), bronze_root, runs)

    lineage_cols = ["response_id", "record_idx", "entity", "ingestion_date"]
    landed = read_runs(spark, bronze_root, runs).selectExpr(
        *lineage_cols, "'bronze' AS destination", "'' AS reasons"
    )
    quarantined = filter_by_keys(quarantine.read(spark, dates), runs, "run")
    return landed.unionByName(
        quarantined.selectExpr(*lineage_cols, "'quarantine' AS destination", "reasons")
    )


def quarantine_table(root: str) -> LakeTable:
    return LakeTable(root, QUARANTINE_SCHEMA, ("ingestion_date",), "response_id")


def read_runs(spark: SparkSession, bronze_root: str, runs: DataFrame) -> DataFrame:
    """Read the Bronze records of the given runs. For a small set of runs, other runs' files are pruned."""
    files = read_bronze(spark, bronze_root, days=get_ingestion_dates(runs)).withColumn(
        "run", extract_run_time("file_name")
    )
    return landed_records(filter_by_keys(files, runs, "run"))


def _distinct_runs(df: DataFrame) -> DataFrame:
    return df.select(
        compact_text("run_ts").alias("run"), utc_date("run_ts").alias("ingestion_date")
    ).distinct()
