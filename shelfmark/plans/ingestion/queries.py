"""Ingestion queries on the ``api_responses`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.ingestion import job, responses, validation
from shelfmark.sources.scratch import new_folder
from shelfmark.sources.tables import read_responses


def unwrap_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return list-page and single-book records as JSON with ingestion metadata, preserving unknown fields."""
    return responses.unwrap_responses(read_responses(spark, data_dir))


def unwrap_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book for each search hit, tagged with its search query."""
    return responses.unwrap_search_results(read_responses(spark, data_dir)).drop(
        "record"
    )


def record_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every missing field, JSON type mismatch and value rule violation in the fetched records."""
    return validation.list_violations(_read_validated_records(spark, data_dir)).drop(
        "value"
    )


def violation_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's failure count and most frequent invalid value, to help debug rejected runs."""
    return validation.summarize_violations(
        validation.list_violations(_read_validated_records(spark, data_dir))
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record count, error count and validity per run and entity, including empty and unknown entities."""
    return validation.summarize_runs(_read_validated_records(spark, data_dir))


def ingestion_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics per entity for failed requests, invalid records and fetch delay."""
    return validation.daily_health(_read_validated_records(spark, data_dir))


def ingest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all error-free runs to a new Bronze directory and return a per-run validation report."""
    return job.ingest_runs(read_responses(spark, data_dir), new_folder(spark, "bronze"))


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid records, quarantine invalid ones, and return each record's destination and failure reasons."""
    bronze_root = new_folder(spark, "bronze")
    quarantine_root = new_folder(spark, "quarantine")
    return job.ingest_records(
        read_responses(spark, data_dir), bronze_root, quarantine_root
    )


def _read_validated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_records(
        responses.extract_page_records(read_responses(spark, data_dir))
    )
