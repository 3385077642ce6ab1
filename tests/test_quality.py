"""Tests for data quality thresholds, suite configuration and the quality gate."""

from datetime import timedelta

import pytest

from shelfmark.plans.quality import bronze_audits, statistics
from shelfmark.plans.quality.expectations import load_suite, run_expectations
from shelfmark.plans.quality.job import (
    QualityFailure,
    require_passed,
    run_quality_checks,
)
from shelfmark.schemas import ENTITY_FIELDS, RECORD_TABLES, STRING
from tests.support import (
    utc_timestamp,
    make_bronze_file_row,
    day,
    create_table_df,
    collect_sorted_rows,
)


def make_valid_record(entity: str) -> dict:
    defaults = {
        name: "1" if data_type == STRING else 1
        for name, data_type in ENTITY_FIELDS[entity].items()
    }
    overrides = {
        "isbn": "0306406152",
        "isbn13": "9780743273565",
        "authors": [{"id": "1", "name": "Ann"}],
        "publication_year": 2000,
        "created_at": "2024-01-01T00:00:00",
        "updated_at": "2024-01-01T00:00:00",
    }
    ingestion_fields = {
        "ingestion_timestamp": utc_timestamp(18, 12),
        "ingestion_date": day(18),
    }
    return {
        name: overrides.get(name, value) for name, value in defaults.items()
    } | ingestion_fields


def test_quality_gate_passes_valid_data_and_reports_failed_checks(spark, tmp_path):
    tables = {
        entity: create_table_df(spark, table, [make_valid_record(entity)])
        for entity, table in RECORD_TABLES.items()
    }
    report_df = run_quality_checks(tables, str(tmp_path), utc_timestamp(19))
    assert collect_sorted_rows(report_df, "failures", "all_passed") == [(0, True)] * 8
    require_passed(report_df)

    tables["reviews"] = create_table_df(
        spark,
        "review_records",
        [make_valid_record("reviews") | {"book_id": "2", "rating": 6}],
    )
    with pytest.raises(QualityFailure) as exc_info:
        require_passed(run_quality_checks(tables, str(tmp_path), utc_timestamp(19)))
    assert exc_info.value.checks == ["expectation_suite", "orphan_reviews"]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/failures/orphan_reviews"), "book_id", "reason"
    ) == [("2", "unknown_book")]
    assert set(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report"), "all_passed")
    ) == {(False,)}


def test_timestamp_exactly_at_threshold_or_in_the_future_is_fresh(spark):
    timestamps = {
        "books": "2024-01-18T11:00:00",
        "authors": "2024-01-18T10:59:59.999999",
        "reviews": "2024-01-19T00:00:00Z",
    }
    files = [
        make_bronze_file_row(day(18), entity, [{"ingestion_timestamp": timestamp}])
        for entity, timestamp in timestamps.items()
    ]
    files = create_table_df(
        spark, "bronze_files", [*files, make_bronze_file_row(day(18), "genres", [])]
    )
    freshness_df = bronze_audits.check_freshness(
        files, utc_timestamp(18, 12), timedelta(hours=1)
    )
    assert collect_sorted_rows(freshness_df, "entity", "is_fresh") == [
        ("authors", False),
        ("books", True),
        ("genres", False),
        ("reviews", True),
    ]


def test_duplicate_detection_compares_raw_ids_as_json(spark):
    raw_records = [{"id": raw_id} for raw_id in (1, 1, 1, "1", None, None)] + [{}, {}]
    duplicates_df = bronze_audits.find_duplicate_ids(
        create_table_df(
            spark, "bronze_files", [make_bronze_file_row(day(18), "books", raw_records)]
        )
    )
    assert collect_sorted_rows(duplicates_df, "id_json", "extra_count") == [
        ("1", 2),
        ("null", 1),
    ]


def test_tenfold_drop_and_missing_day_are_row_count_anomalies(spark):
    daily_counts = {18: 20, 19: 2, 21: 19, 22: 2}
    books_df = create_table_df(
        spark,
        "book_records",
        [
            {"ingestion_date": day(n)}
            for n, row_count in daily_counts.items()
            for _ in range(row_count)
        ],
    )
    anomalies_df = statistics.row_count_anomalies({"books": books_df}).filter(
        "is_anomaly"
    )
    assert collect_sorted_rows(anomalies_df, "ingestion_date") == [
        (day(19),),
        (day(20),),
    ]


def test_runs_expectation_suite_loaded_from_config(spark):
    suite = load_suite(
        [
            {"kind": "between", "column": "likes_count", "min_value": 0},
            {"kind": "between", "column": "rating", "max_value": 5},
            {"kind": "not_null", "column": "likes_count"},
        ]
    )
    reviews_df = create_table_df(
        spark,
        "review_records",
        [{"ingestion_date": day(18), "likes_count": likes} for likes in (-1, 0, None)],
    )
    assert collect_sorted_rows(
        run_expectations(reviews_df.union(reviews_df), suite).drop("ingestion_date")
    ) == [
        ("between", "likes_count", 2, 1, 0.5, False, False),
        ("between", "rating", 0, 0, None, True, False),
        ("not_null", "likes_count", 3, 1, 1 / 3, False, False),
    ]


@pytest.mark.parametrize(
    "entry",
    [{"kind": "unique", "column": "id"}, {"kind": "between", "column": "rating"}],
)
def test_load_suite_rejects_invalid_expectation(entry):
    with pytest.raises(ValueError):
        load_suite([entry])
