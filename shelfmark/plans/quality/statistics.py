"""Daily aggregate checks on ingested records: volume, null rates and freshness.

``tables`` maps each entity to its ingested records. Redelivered rows share a ``record_id`` and are
counted once.
"""

from collections.abc import Mapping
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.times import whole_seconds_between
from shelfmark.operators.calendar import build_date_spine
from shelfmark.operators.stacking import union_with_label
from shelfmark.plans.ingestion.record_specs import RECORD_SPECS
from shelfmark.plans.quality.bronze_audits import MAX_AGE
from shelfmark.sources.scratch import materialize

DROP_FACTOR = 10
OPTIONAL_NULL_RATE = 0.1
REQUIRED_NULL_RATES = {
    entity: {spec.name: 0.0 for spec in specs if spec.required}
    for entity, specs in RECORD_SPECS.items()
}


def row_count_anomalies(
    tables: Mapping[str, DataFrame], factor: float = DROP_FACTOR
) -> DataFrame:
    """Count rows per entity and calendar day, flagging day-over-day drops by at least ``factor`` or to zero."""
    daily_counts = {
        entity: df.groupBy("ingestion_date").agg(
            F.count_distinct("record_id").alias("row_count")
        )
        for entity, df in tables.items()
    }
    counts = materialize(union_with_label(daily_counts, "entity"))
    date_spine = build_date_spine(counts, "ingestion_date").withColumn(
        "entity", F.explode(F.lit(list(tables)))
    )
    prev_count = F.col("previous_count")
    return (
        date_spine.join(counts, ["entity", "ingestion_date"], "left")
        .fillna({"row_count": 0})
        .withColumn(
            "previous_count",
            F.lag("row_count").over(
                Window.partitionBy("entity").orderBy("ingestion_date")
            ),
        )
        .withColumn(
            "is_anomaly",
            ((prev_count > 0) & (F.col("row_count") * factor <= prev_count)).eqNullSafe(
                True
            ),
        )
    )


def null_rates(
    tables: Mapping[str, DataFrame],
    thresholds: Mapping[str, Mapping[str, float]] = REQUIRED_NULL_RATES,
    default_threshold: float = OPTIONAL_NULL_RATE,
) -> DataFrame:
    """Check each column's daily null rate against its threshold. By default, required fields allow no nulls."""
    return union_with_label(
        {
            e: _compute_null_rates(df, thresholds.get(e, {}), default_threshold)
            for e, df in tables.items()
        },
        "entity",
    )


def silver_freshness(
    tables: Mapping[str, DataFrame],
    now: datetime,
    today: date | None = None,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Report, per entity, the number of distinct ids ingested today and the age of today's latest record.

    ``today`` defaults to the UTC date of ``now``, or to the previous date if ``now`` is exactly midnight UTC.
    """
    today = today or (now.astimezone(UTC) - timedelta(microseconds=1)).date()
    totals = {
        entity: df.filter(F.col("ingestion_date") == today).agg(
            F.count_distinct(F.struct("id")).alias("records"),
            F.max("ingestion_timestamp").alias("last_update"),
        )
        for entity, df in tables.items()
    }
    return union_with_label(totals, "entity").withColumns(
        {
            "age_seconds": whole_seconds_between("last_update", F.lit(now)),
            "is_fresh": (
                F.col("last_update") >= now.astimezone(UTC) - max_age
            ).eqNullSafe(True),
        }
    )


def _compute_null_rates(
    records: DataFrame, thresholds: Mapping[str, float], default_threshold: float
) -> DataFrame:
    columns = [
        name for name in records.columns if name not in ("record_id", "ingestion_date")
    ]
    # Project to null flags before deduplicating redeliveries to avoid shuffling the column values.
    flags = records.selectExpr(
        "record_id", "ingestion_date", *(f"`{c}` IS NULL AS `{c}`" for c in columns)
    ).distinct()
    overrides = (
        F.when(F.col("column_name") == name, float(threshold))
        for name, threshold in thresholds.items()
    )
    return (
        flags.groupBy("ingestion_date")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(name).alias(name) for name in columns),
        )
        .unpivot(["ingestion_date", "row_count"], columns, "column_name", "null_count")
        .selectExpr(
            "ingestion_date",
            "column_name",
            "row_count",
            "null_count",
            "null_count / row_count AS null_rate",
        )
        .withColumn("max_rate", F.coalesce(*overrides, F.lit(float(default_threshold))))
        .withColumn("passed", F.expr("null_rate <= max_rate"))
    )
