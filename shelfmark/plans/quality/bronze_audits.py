"""Bronze file audits for envelope validity, freshness, duplicate ids and schema drift."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import json_values as J
from shelfmark.functions.times import SECONDS_PER_DAY
from shelfmark.operators.dedup import find_duplicates
from shelfmark.operators.filters import filter_without_pushdown
from shelfmark.plans.ingestion.envelopes import explode_envelopes
from shelfmark.plans.ingestion.responses import INGESTION_METADATA_FIELDS
from shelfmark.schemas import ENTITY_FIELDS
from shelfmark.sources.scratch import materialize

MAX_AGE = timedelta(hours=24)
DECLARED_FIELDS = {
    entity: [*fields, *INGESTION_METADATA_FIELDS]
    for entity, fields in ENTITY_FIELDS.items()
}

_DAY_AND_ENTITY = ["ingestion_date", "entity"]


def audit_envelopes(files: DataFrame) -> DataFrame:
    """Compare each file's metadata with its contents and report the first failed check as ``status``."""
    record_count = F.col("metadata.record_count")
    parsed = (
        files.withColumn(
            "envelope",
            J.members(J.parse_object("content"), ["metadata"], arrays=["data"]),
        )
        .withColumn(
            "metadata", J.members("envelope.metadata", ["record_count", "data_type"])
        )
        .withColumns(
            {
                "declared_count": F.when(
                    J.has_type(record_count, "integer"), J.as_integer(record_count)
                ),
                "declared_type": J.as_text(F.col("metadata.data_type")),
                "actual_count": F.array_size("envelope.data").cast("bigint"),
            }
        )
    )
    status = """
        CASE
            WHEN envelope IS NULL THEN 'unreadable'
            WHEN actual_count IS NULL THEN 'no_data'
            WHEN declared_count IS NULL OR declared_type IS NULL THEN 'no_metadata'
            WHEN declared_type != entity THEN 'wrong_type'
            WHEN declared_count != actual_count THEN 'wrong_count'
            WHEN actual_count = 0 THEN 'empty'
            ELSE 'ok'
        END AS status
    """
    return parsed.selectExpr(
        "file_id",
        *_DAY_AND_ENTITY,
        "declared_count",
        "declared_type",
        "actual_count",
        status
    )


def check_freshness(
    files: DataFrame, now: datetime | None = None, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Check, per day and entity, that records exist and all have a valid, recent ingestion timestamp.

    Age is measured relative to ``now``, which defaults to midnight UTC at the end of each day.
    """
    end_of_day = F.timestamp_seconds(
        (F.unix_date("ingestion_date").cast("bigint") + 1) * SECONDS_PER_DAY
    )
    age_micros = F.unix_micros(
        end_of_day if now is None else F.lit(now)
    ) - F.unix_micros("stamp")
    records = (
        explode_envelopes(files, keep_empty_files=True)
        .withColumn("value", J.member("record", "ingestion_timestamp"))
        .withColumns(
            {
                "stamp": J.as_instant(F.col("value")),
                "has_field": F.col("value").isNotNull()
                | J.has_member("record", "ingestion_timestamp"),
            }
        )
    )
    return (
        records.groupBy(*_DAY_AND_ENTITY)
        .agg(
            F.count("record_idx").alias("records"),
            F.expr("count_if(record_idx IS NOT NULL AND NOT has_field)").alias(
                "missing_stamps"
            ),
            F.expr("count_if(has_field AND stamp IS NULL)").alias("invalid_stamps"),
            F.count_if(age_micros > max_age // timedelta(microseconds=1)).alias(
                "stale_records"
            ),
            F.min("stamp").alias("oldest_stamp"),
        )
        .withColumn(
            "is_fresh",
            F.expr(
                "records > 0 AND missing_stamps + invalid_stamps + stale_records = 0"
            ),
        )
    )


def find_duplicate_ids(files: DataFrame, field: str = "id") -> DataFrame:
    """Find values of ``field`` that occur more than once in a day, with the number of extra occurrences.

    Values are compared as JSON, so ``7``, ``"7"`` and an explicit null are three distinct keys. Records
    without the field are skipped.
    """
    value = F.col("value")
    records = explode_envelopes(files).withColumn("value", J.member("record", field))
    records_with_field = filter_without_pushdown(
        records, value.isNotNull() | J.has_member("record", field)
    )
    keys = records_with_field.withColumn("id_json", J.as_json(value))
    return find_duplicates(
        keys, [*_DAY_AND_ENTITY, "id_json"], "file_id"
    ).withColumnRenamed("sources", "files")


def schema_drift(
    files: DataFrame, declared: Mapping[str, Sequence[str]] = DECLARED_FIELDS
) -> DataFrame:
    """Report undeclared fields (``new``) and absent declared fields (``missing``) per day and entity."""
    records = explode_envelopes(files.filter(F.col("entity").isin(*declared))).filter(
        J.is_object(F.col("record"))
    )
    # Records share only a few distinct schemas, so aggregate by schema before exploding into fields.
    schema_counts = materialize(
        records.groupBy(
            *_DAY_AND_ENTITY, J.member_names("record").alias("fields")
        ).count()
    )
    expected = F.coalesce(
        *(
            F.when(F.col("entity") == name, F.lit(list(fields)))
            for name, fields in declared.items()
        )
    )
    count_with_field = F.when(
        F.array_contains("fields", F.col("field")), F.col("count")
    ).otherwise(0)
    status = F.when(~F.array_contains(expected, F.col("field")), "new")
    status = status.when(F.col("records_with_field") == 0, "missing")
    return (
        schema_counts.withColumn("field", F.explode(F.array_union("fields", expected)))
        .groupBy(*_DAY_AND_ENTITY, "field")
        .agg(F.sum(count_with_field).alias("records_with_field"))
        .withColumn("status", status)
        .filter("status IS NOT NULL")
        .join(
            schema_counts.groupBy(*_DAY_AND_ENTITY).agg(
                F.sum("count").alias("records")
            ),
            _DAY_AND_ENTITY,
        )
        .select(*_DAY_AND_ENTITY, "field", "status", "records", "records_with_field")
    )
