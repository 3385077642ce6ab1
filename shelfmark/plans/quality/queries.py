"""Data quality queries over a data directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.quality import bronze_audits, business_rules, job, statistics
from shelfmark.plans.quality.expectations import (
    REVIEW_SUITE,
    Expectation,
    run_expectations,
)
from shelfmark.plans.reporting_date import AS_OF
from shelfmark.plans.silver.catalog import Catalog, current
from shelfmark.sources.scratch import new_folder
from shelfmark.sources.tables import (
    read_bronze_archive,
    read_record_tables,
    read_records,
)


def bronze_envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each Bronze file parses, contains records and matches its metadata."""
    return bronze_audits.audit_envelopes(read_bronze_archive(spark, data_dir))


def bronze_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid and stale ingestion timestamps per entity as of the end of each day."""
    return bronze_audits.check_freshness(read_bronze_archive(spark, data_dir))


def duplicate_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw ids duplicated within a day in Bronze, with the number of files containing each."""
    return bronze_audits.find_duplicate_ids(read_bronze_archive(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undeclared and missing source fields per day."""
    return bronze_audits.schema_drift(read_bronze_archive(spark, data_dir))


def isbn_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the check digits of both ISBN columns for every book."""
    return business_rules.audit_isbns(current(spark, data_dir, "books"))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with no matching book in the catalog."""
    return business_rules.orphan_reviews(Catalog.from_records(spark, data_dir))


def orphan_book_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return book-author pairs with no matching author in the catalog."""
    return business_rules.orphan_book_authors(Catalog.from_records(spark, data_dir))


def date_checks(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Find books and reviews with invalid, unparseable, future or out-of-order dates."""
    books = read_records(spark, data_dir, "books")
    reviews = read_records(spark, data_dir, "reviews")
    return business_rules.check_dates(books, reviews, now)


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested rows per entity and day, flagging drops to 10% or less of the previous day's count."""
    return statistics.row_count_anomalies(read_record_tables(spark, data_dir))


def null_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each column's daily null rate against its threshold."""
    return statistics.null_rates(
        read_record_tables(spark, data_dir, job.MONITORED_ENTITIES)
    )


def expectation_suite(
    spark: SparkSession, data_dir: str, suite: Sequence[Expectation] = REVIEW_SUITE
) -> DataFrame:
    """Validate each day's ingested reviews against a suite of range and not-null expectations."""
    return run_expectations(read_records(spark, data_dir, "reviews"), suite)


def silver_freshness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Report each table's record count for today and the time since its last update."""
    return statistics.silver_freshness(
        read_record_tables(spark, data_dir, job.MONITORED_ENTITIES), now
    )


def run_quality_checks(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run all eight checks, write the failing rows to a new directory and return the report."""
    return job.run_quality_checks(
        read_record_tables(spark, data_dir), new_folder(spark, "quality"), now
    )


def run_bronze_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four Bronze audits, write the failing rows to a new directory and return the report."""
    return job.run_bronze_audits(
        read_bronze_archive(spark, data_dir), new_folder(spark, "audits")
    )
