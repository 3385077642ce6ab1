"""Data quality job: run all checks, write the failing rows and produce the report that gates downstream stages."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.operators.filters import filter_without_pushdown
from shelfmark.operators.stacking import union_with_label
from shelfmark.plans.quality import bronze_audits, business_rules, statistics
from shelfmark.plans.quality.expectations import (
    REVIEW_SUITE,
    Expectation,
    run_expectations,
)
from shelfmark.plans.silver.catalog import Catalog
from shelfmark.session import run_concurrently
from shelfmark.sources.lake import overwrite_table

Checks = Mapping[str, Callable[[], DataFrame]]

# Genres are a small, rarely changing table, so only their row count is monitored.
MONITORED_ENTITIES = ("books", "authors", "reviews")


class QualityFailure(Exception):
    """Raised when at least one check finds failing rows."""

    def __init__(self, checks: Sequence[str]):
        super().__init__(f"failed quality checks: {', '.join(checks)}")
        self.checks = list(checks)


def build_checks(
    tables: Mapping[str, DataFrame],
    now: datetime,
    suite: Sequence[Expectation] = REVIEW_SUITE,
) -> Checks:
    """Map each check name to a function that returns its failing rows."""
    catalog = Catalog.from_tables(tables)
    monitored = {entity: tables[entity] for entity in MONITORED_ENTITIES}
    return {
        "orphan_reviews": lambda: business_rules.orphan_reviews(catalog),
        "orphan_book_authors": lambda: business_rules.orphan_book_authors(catalog),
        "date_checks": lambda: business_rules.check_dates(
            tables["books"], tables["reviews"], now
        ),
        "isbn_audit": lambda: filter_without_pushdown(
            business_rules.audit_isbns(catalog.current("books")),
            "NOT is_valid AND kind != 'missing'",
        ),
        "row_count_anomalies": lambda: statistics.row_count_anomalies(tables).filter(
            "is_anomaly"
        ),
        "null_rate_check": lambda: statistics.null_rates(monitored).filter(
            "NOT passed"
        ),
        "expectation_suite": lambda: run_expectations(tables["reviews"], suite).filter(
            "NOT success"
        ),
        "silver_freshness": lambda: statistics.silver_freshness(monitored, now).filter(
            "NOT is_fresh"
        ),
    }


def run_quality_checks(
    tables: Mapping[str, DataFrame],
    output_root: str,
    now: datetime,
    suite: Sequence[Expectation] = REVIEW_SUITE,
) -> DataFrame:
    """Validate the ingested records of all four entities and return one report row per check.

    Failing rows are written to ``failures/<check>`` and the report to ``report``. Failed checks do not
    raise; pass the report to :func:`require_passed` to fail the job.
    """
    return _run_checks(
        tables["books"].sparkSession, build_checks(tables, now, suite), output_root
    )


def run_bronze_audits(files: DataFrame, output_root: str) -> DataFrame:
    """Audit Bronze files, using the same output layout and report schema as :func:`run_quality_checks`."""
    checks = {
        "bronze_envelope_audit": lambda: filter_without_pushdown(
            bronze_audits.audit_envelopes(files), "status != 'ok'"
        ),
        "bronze_freshness": lambda: bronze_audits.check_freshness(files).filter(
            "NOT is_fresh"
        ),
        "duplicate_record_ids": lambda: bronze_audits.find_duplicate_ids(files),
        "schema_drift": lambda: bronze_audits.schema_drift(files),
    }
    return _run_checks(files.sparkSession, checks, output_root)


def require_passed(report: DataFrame) -> None:
    """Raise :class:`QualityFailure` with the names of the failed checks, if there are any."""
    failed = sorted(row.check_name for row in report.filter("NOT passed").collect())
    if failed:
        raise QualityFailure(failed)


def _run_checks(spark: SparkSession, checks: Checks, output_root: str) -> DataFrame:
    def write_and_count_failures(name: str) -> DataFrame:
        return overwrite_table(checks[name](), f"{output_root}/failures/{name}").agg(
            F.count("*").alias("failures")
        )

    failure_counts = dict(
        zip(checks, run_concurrently(spark, write_and_count_failures, checks))
    )
    report = union_with_label(failure_counts, "check_name").withColumn(
        "passed", F.expr("failures = 0")
    )
    report = report.withColumn(
        "all_passed", F.bool_and("passed").over(Window.partitionBy())
    )
    return overwrite_table(report, f"{output_root}/report")
