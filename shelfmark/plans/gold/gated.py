"""The daily pipeline from Bronze to the analytics table, with a quality gate between Silver and Gold."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.calendar import get_ingestion_dates
from shelfmark.plans.gold.warehouse import (
    ANALYTICS,
    WAREHOUSE_ENTITIES,
    LakePaths,
    book_review_summary,
    current_table,
    register_current_tables,
)
from shelfmark.plans.quality.gate import QualityGate
from shelfmark.plans.quality.job import QualityFailure
from shelfmark.plans.silver.catalog import SILVER_RECENCY, Catalog
from shelfmark.plans.silver.job import write_silver_tables
from shelfmark.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, ENTITIES, STRING, struct_of
from shelfmark.session import run_concurrently
from shelfmark.sources.lake import LakeTable, silver_table, create_small_df
from shelfmark.sources.published import ChangeStats, PublishedTables
from shelfmark.sources.scratch import scratch_scope

GATE_REPORT_SCHEMA = struct_of(
    ingestion_date=DATE,
    failed_checks=STRING,
    published=BOOLEAN,
    gold_books=BIGINT,
    gold_reviews=BIGINT,
    mean_stars=DOUBLE,
)


def refresh_with_quality_gate(
    files: DataFrame,
    lake: LakePaths,
    days: Sequence[date] | None = None,
    gate: QualityGate = QualityGate(),
) -> DataFrame:
    """Build Silver for the given days, then publish those that pass the quality gate, oldest first.

    A failing day stays in Silver, leaves Gold and the analytics table unchanged and does not block later days.
    Gold and the analytics table are committed atomically, and every run revalidates its days. Returns the
    stored report for these days, with Gold row counts after each; see :func:`require_published`.
    """
    spark = files.sparkSession
    days = get_ingestion_dates(files) if days is None else sorted(set(days))
    gold = PublishedTables(spark, lake.gold)
    report = LakeTable(
        f"{lake.gold}/gate_report", GATE_REPORT_SCHEMA, ("ingestion_date",)
    )
    write_silver_tables(files, lake.silver, ENTITIES, days)
    failures = dict(
        report.read(spark).select("ingestion_date", "failed_checks").collect()
    )
    for day in days:
        previous_failures, failures[day] = failures.get(day), ", ".join(
            gate.failed_checks(spark, lake.silver, day)
        )
        passing = [
            checked_day
            for checked_day, failed_checks in failures.items()
            if not failed_checks
        ]
        changed = day in passing and _publish(gold, lake.silver, day, passing)
        if changed or failures[day] != previous_failures:
            books, reviews = _read_books_and_reviews(gold)
            row = (
                day,
                failures[day],
                day in passing,
                books.count(),
                *reviews.agg(F.count("*"), F.avg("rating")).first(),
            )
            report.replace(create_small_df(spark, GATE_REPORT_SCHEMA, [row]), [day])
    register_current_tables(spark, lake, WAREHOUSE_ENTITIES)
    gold.read(ANALYTICS).createOrReplaceTempView(ANALYTICS.path)
    return report.read(spark, days)


def require_published(report: DataFrame) -> None:
    """Raise :class:`QualityFailure` with the failed checks of the earliest unpublished day, if any."""
    if (
        first_failure := report.filter("NOT published")
        .orderBy("ingestion_date")
        .first()
    ):
        raise QualityFailure(first_failure.failed_checks.split(", "))


def _publish(
    gold: PublishedTables, silver_root: str, day: date, passing_days: Sequence[date]
) -> bool:
    """Merge one day into Gold and return whether any rows changed.

    Republishing a day rereads all passing days, because rows may have been removed from that day.
    """
    published_days = gold.notes.get("published_days", [])

    def merge_entity(entity: str) -> ChangeStats:
        table = current_table(entity)
        if str(day) in published_days:
            return gold.update(
                table,
                Catalog.from_silver(gold.spark, silver_root, passing_days).current(
                    entity
                ),
            )
        incoming = (
            silver_table(silver_root, entity)
            .read(gold.spark, [day])
            .select(*table.schema.names)
        )
        candidates = incoming.unionByName(
            gold.read(table).join(incoming, table.key, "left_semi")
        )
        return gold.update(
            table,
            Catalog(lambda _: candidates, SILVER_RECENCY).current(entity),
            keys=incoming,
        )

    with scratch_scope(gold.spark):
        changed = any(run_concurrently(gold.spark, merge_entity, WAREHOUSE_ENTITIES))
    if changed:
        gold.write(ANALYTICS, book_review_summary(*_read_books_and_reviews(gold)))
    gold.notes["published_days"] = sorted({*published_days, str(day)})
    gold.commit()
    return changed


def _read_books_and_reviews(gold: PublishedTables) -> list[DataFrame]:
    return [gold.read(current_table(entity)) for entity in WAREHOUSE_ENTITIES]
