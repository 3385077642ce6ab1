"""Incremental merges of each day's ingested records into a current-state table.

Every day is one commit of a :class:`~shelfmark.sources.versioned.VersionedTable` and stores only
the rows that it changed. A ledger tracks the record ids processed by each commit, so jobs are
idempotent and restartable at any point, and late-arriving rows for a merged day are detected and
committed separately. A backlog is processed in multi-day batches, which produces the same commits
as processing one day at a time. Pass ``through`` to exclude a day that is still receiving rows.
"""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.numbers import summand
from shelfmark.functions.times import date_id, date_id_of
from shelfmark.operators.calendar import get_ingestion_dates
from shelfmark.operators.dedup import latest_per_key
from shelfmark.operators.joins import filter_by_keys
from shelfmark.operators.upsert import plan_upserts
from shelfmark.plans.silver.catalog import RECORD_RECENCY
from shelfmark.schemas import (
    BIGINT,
    DATE,
    RECORD_TABLES,
    STRING,
    TABLES,
    struct_of,
    with_fields,
)
from shelfmark.sources.lake import LakeTable
from shelfmark.sources.scratch import materialize
from shelfmark.sources.versioned import VersionedTable

DAYS_PER_PASS = 7
# Reserve a range of version numbers after each day for commits of late-arriving rows.
VERSIONS_PER_DAY = 10**6
ACTIONS = ("inserted", "updated", "ignored")
MERGE_LOG_SCHEMA = struct_of(
    ingestion_date=DATE,
    inserted=BIGINT,
    updated=BIGINT,
    ignored=BIGINT,
    table_rows=BIGINT,
    total_ratings=BIGINT,
)
_LEDGER_SCHEMA = struct_of(record_id=BIGINT, version=BIGINT)


def merged_table(spark: SparkSession, root: str, entity: str) -> VersionedTable:
    """Return the current-state table maintained by the merges under ``root``."""
    return VersionedTable(
        spark, f"{root}/{entity}", TABLES[RECORD_TABLES[entity]], "id"
    )


def rejected_records_table(root: str, entity: str) -> LakeTable:
    """Return the table of rows rejected by a watermark merge, with the ``reason``: ``late`` or ``unusable``."""
    schema = with_fields(TABLES[RECORD_TABLES[entity]], reason=STRING)
    return LakeTable(
        f"{root}/{entity}_set_aside", schema, ("ingestion_date",), "record_id"
    )


def merge_above_watermark(
    records: DataFrame,
    root: str,
    entity: str,
    through: date | None = None,
    days_per_pass: int = DAYS_PER_PASS,
) -> DataFrame:
    """Merge each day's rows fetched after the high watermark of the preceding days.

    The high watermark is committed together with each day. Rows at or below it, rows for an already
    merged day, and rows with a null id or ingestion timestamp are rejected. Returns the merged table.
    """
    plan = _MergePlan(records, root, entity, through)
    rejected_table = rejected_records_table(root, entity)
    table = plan.table
    ingestion_micros = F.when(
        F.col("id").isNotNull(), F.unix_micros("ingestion_timestamp")
    )
    if (late_df := plan.stragglers()) is not None:
        days = get_ingestion_dates(late_df)
        rejected_df = late_df.drop("version").withColumn(
            "reason", F.when(ingestion_micros.isNull(), "unusable").otherwise("late")
        )
        prior_rejected_df = rejected_table.read(records.sparkSession, days).join(
            rejected_df, "record_id", "left_anti"
        )
        rejected_table.replace(
            materialize(prior_rejected_df.unionByName(rejected_df)), days
        )
        table.commit(plan.correction, plan.note)

    start_watermarks, end_watermarks = _compute_watermarks(
        plan.pending, ingestion_micros, plan.note.get("watermark_micros")
    )
    for days in batched(start_watermarks, days_per_pass):
        watermark = F.coalesce(
            *(
                F.when(F.col("ingestion_date") == day, start_watermarks[day]).cast(
                    "bigint"
                )
                for day in days
            )
        )
        reason = F.when(ingestion_micros.isNull(), "unusable").when(
            ingestion_micros <= watermark, "late"
        )
        batch_df = plan.increments(days).withColumn("reason", reason)
        rejected_table.replace(batch_df.filter("reason IS NOT NULL"), days)
        latest_df = latest_per_key(
            batch_df.filter("reason IS NULL"), ["id", "version"], RECORD_RECENCY
        )
        table.stage(latest_df, [_base_version(day) for day in days])
        for day in days:
            table.commit(
                _base_version(day),
                {"ingestion_date": day, "watermark_micros": end_watermarks[day]},
            )
    return table.read()


def upsert_books(
    records: DataFrame,
    root: str,
    through: date | None = None,
    days_per_pass: int = DAYS_PER_PASS,
) -> DataFrame:
    """Upsert each day's books, including late arrivals, and return the full merge log.

    Log entries are stored as commit metadata, so the table and its log are always consistent. Late-arriving
    rows for a merged day are also upserted, and are counted under the latest day merged at that point.
    """
    plan = _MergePlan(records.filter("id IS NOT NULL"), root, "books", through)
    table = plan.table

    def upsert_batch(source_df: DataFrame, day_by_version: dict[int, date]) -> None:
        target_df = table.read(keys=source_df)
        commit_metadata = table.last_note()
        upserts_df = materialize(
            plan_upserts(target_df, source_df, "id", RECORD_RECENCY, ["ratings_count"])
        )
        table.stage(upserts_df.filter("action != 'ignored'"), list(day_by_version))
        for metrics in _collect_merge_metrics(upserts_df):
            commit_metadata = {
                "ingestion_date": day_by_version[metrics.version],
                **{action: metrics[action] for action in ACTIONS},
                "table_rows": commit_metadata.get("table_rows", 0) + metrics.inserted,
                "total_ratings": commit_metadata.get("total_ratings", 0)
                + metrics.ratings_gained,
                "version": metrics.version,
            }
            table.commit(metrics.version, commit_metadata)

    if (late_df := plan.stragglers()) is not None:
        upsert_batch(late_df, {plan.correction: plan.last_day})
    for days in batched(get_ingestion_dates(plan.pending), days_per_pass):
        upsert_batch(plan.increments(days), {_base_version(day): day for day in days})
    latest_totals = (
        F.max_by(name, "version").alias(name)
        for name in ("table_rows", "total_ratings")
    )
    commits_df = table.notes(with_fields(MERGE_LOG_SCHEMA, version=BIGINT))
    return commits_df.groupBy("ingestion_date").agg(
        *(F.sum(name).alias(name) for name in ACTIONS), *latest_totals
    )


class _MergePlan:
    """The pending work for a merge run, based on the ledger of records processed by earlier commits."""

    def __init__(
        self, records: DataFrame, root: str, entity: str, through: date | None
    ):
        self.table = merged_table(records.sparkSession, root, entity)
        self.note = self.table.last_note()
        self.last_day = (
            date.fromisoformat(self.note["ingestion_date"]) if self.note else None
        )
        self.correction = max(self.table.versions(), default=0) + 1
        self._ledger = LakeTable(
            f"{root}/{entity}_ledger", _LEDGER_SCHEMA, ("version",), "record_id"
        )
        self._records = (
            records
            if through is None
            else records.filter(F.col("ingestion_date") <= through)
        )
        self.pending = (
            self._records.filter(F.col("ingestion_date") > self.last_day)
            if self.note
            else self._records
        )

    def stragglers(self) -> DataFrame | None:
        """Return late-arriving rows for merged days, if any, and record them in the ledger under the next version."""
        if not self.note:
            return None
        processed_ids_df = self._ledger.read(
            self._records.sparkSession, self.table.versions()
        )
        merged_days_df = self._records.filter(F.col("ingestion_date") <= self.last_day)
        new_ids_df = materialize(
            merged_days_df.select("record_id")
            .distinct()
            .join(processed_ids_df, "record_id", "left_anti")
        )
        if new_ids_df.isEmpty():
            return None
        late_df = filter_by_keys(merged_days_df, new_ids_df, "record_id").withColumn(
            "version", F.lit(self.correction)
        )
        return self._entered(late_df, [self.correction])

    def increments(self, days: Sequence[date]) -> DataFrame:
        """Return the rows for consecutive pending days and record them in the ledger under each day's version."""
        batch_df = self.pending.filter(
            F.col("ingestion_date").between(days[0], days[-1])
        )
        batch_df = batch_df.withColumn(
            "version", date_id("ingestion_date").cast("bigint") * VERSIONS_PER_DAY
        )
        return self._entered(batch_df, [_base_version(day) for day in days])

    def _entered(self, df: DataFrame, versions: list[int]) -> DataFrame:
        self._ledger.replace(df.select(*_LEDGER_SCHEMA.names).distinct(), versions)
        return df


def _base_version(day: date) -> int:
    return date_id_of(day) * VERSIONS_PER_DAY


def _compute_watermarks(
    pending_df: DataFrame, ingestion_micros: Column, watermark: int | None
) -> tuple[dict, dict]:
    """Return the high watermarks before and after each pending day, in microseconds, oldest day first."""
    start_watermarks, end_watermarks = {}, {}
    for day, max_micros in sorted(
        pending_df.groupBy("ingestion_date").agg(F.max(ingestion_micros)).collect()
    ):
        start_watermarks[day] = watermark
        if max_micros is not None and (watermark is None or max_micros > watermark):
            watermark = max_micros
        end_watermarks[day] = watermark
    return start_watermarks, end_watermarks


def _collect_merge_metrics(upserts_df: DataFrame) -> list[Row]:
    action = F.col("action")
    ratings_delta = F.when(action == "ignored", 0).otherwise(
        summand("ratings_count") - summand("previous.ratings_count")
    )
    action_counts = (F.count_if(action == name).alias(name) for name in ACTIONS)
    return sorted(
        upserts_df.groupBy("version")
        .agg(*action_counts, F.sum(ratings_delta).alias("ratings_gained"))
        .collect()
    )
