"""Tests for incremental merges, compaction and schema evolution."""

import json

import pyarrow.parquet as pq
import pytest

from shelfmark.expected_sql import expected_sql
from shelfmark.plans.silver.catalog import latest_records
from shelfmark.plans.upkeep import compaction, evolution, merges, queries
from shelfmark.sources.lake import read_evolving
from shelfmark.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    make_bronze_file_row,
    get_file_mtimes,
    day,
    create_table_df,
    run_duckdb_sql,
    collect_sorted_rows,
)

# (ingestion day, id, ingestion timestamp); the list index is the record_id.
FETCHES = [
    (18, "a", utc_timestamp(18, 10)),
    (18, "b", utc_timestamp(18, 12)),
    (18, None, utc_timestamp(25)),
    (19, "a", utc_timestamp(19, 10)),
    (19, "b", utc_timestamp(18, 11)),
    (19, "c", utc_timestamp(18, 12)),
    (20, "a", None),
    (20, "b", utc_timestamp(20, 10)),
]
LANDED_RECORDS = [
    {
        "ingestion_date": day(ingestion_day),
        "id": key,
        "ingestion_timestamp": ingested_at,
        "ratings_count": 10**index,
    }
    for index, (ingestion_day, key, ingested_at) in enumerate(FETCHES)
]
EXPECTED_BOOK_LOG = [
    (day(18), 2, 0, 0, 2, 11),
    (day(19), 1, 1, 1, 3, 101_010),
    (day(20), 0, 1, 1, 3, 10_101_000),
]


@pytest.fixture
def stop_before_day_19(monkeypatch):
    """Fail the first commit for January 19, after that day's rows have been written."""
    original_commit = VersionedTable.commit

    def fail_commit_once(table, version, note=None):
        if note["ingestion_date"] == day(19):
            monkeypatch.undo()
            raise OSError("stopped")
        original_commit(table, version, note)

    monkeypatch.setattr(VersionedTable, "commit", fail_commit_once)


@pytest.mark.parametrize("days_per_pass", [1, 7])
def test_watermark_merge_recovers_from_failure_without_data_loss(
    spark, tmp_path, stop_before_day_19, days_per_pass
):
    reviews_df = create_table_df(spark, "review_records", LANDED_RECORDS)
    root = str(tmp_path)
    with pytest.raises(OSError):
        merges.merge_above_watermark(
            reviews_df, root, "reviews", days_per_pass=days_per_pass
        )
    assert collect_sorted_rows(
        merges.merged_table(spark, root, "reviews").read(), "record_id"
    ) == [(0,), (1,)]

    merged_df = merges.merge_above_watermark(
        reviews_df, root, "reviews", days_per_pass=days_per_pass
    )
    assert collect_sorted_rows(merged_df, "id", "record_id") == [("a", 3), ("b", 7)]
    rejected_df = merges.rejected_records_table(root, "reviews").read(spark)
    assert collect_sorted_rows(rejected_df, "record_id", "reason") == [
        (2, "unusable"),
        (4, "late"),
        (5, "late"),
        (6, "unusable"),
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    merges.merge_above_watermark(reviews_df, root, "reviews")
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_late_records_for_already_merged_date_are_not_lost(spark, tmp_path):
    root = str(tmp_path)
    late_record = {
        "ingestion_date": day(18),
        "id": "z",
        "ingestion_timestamp": utc_timestamp(18, 23),
    }
    for records in (
        LANDED_RECORDS[:4],
        [*LANDED_RECORDS[:4], late_record],
        [*LANDED_RECORDS[:4], late_record],
    ):
        merged_df = merges.merge_above_watermark(
            create_table_df(spark, "review_records", records), root, "reviews"
        )
        upsert_log_df = merges.upsert_books(
            create_table_df(spark, "book_records", records), root
        )
    assert collect_sorted_rows(merged_df, "id") == [("a",), ("b",)]
    rejected_df = merges.rejected_records_table(root, "reviews").read(spark)
    assert collect_sorted_rows(rejected_df, "record_id", "reason") == [
        (2, "unusable"),
        (4, "late"),
    ]
    assert collect_sorted_rows(
        merges.merged_table(spark, root, "books").read(), "id"
    ) == [("a",), ("b",), ("z",)]
    assert collect_sorted_rows(upsert_log_df) == [
        EXPECTED_BOOK_LOG[0],
        (day(19), 1, 1, 0, 3, 1010),
    ]


@pytest.mark.parametrize("days_per_pass", [1, 7])
def test_upsert_resumes_from_first_unmerged_date(
    spark, tmp_path, stop_before_day_19, days_per_pass
):
    books_df = create_table_df(spark, "book_records", LANDED_RECORDS)
    root = str(tmp_path)
    with pytest.raises(OSError):
        merges.upsert_books(books_df, root, days_per_pass=days_per_pass)
    assert collect_sorted_rows(
        merges.merged_table(spark, root, "books").read(), "record_id"
    ) == [(0,), (1,)]
    assert (
        collect_sorted_rows(merges.upsert_books(books_df, root, through=day(18)))
        == EXPECTED_BOOK_LOG[:1]
    )

    assert (
        collect_sorted_rows(
            merges.upsert_books(books_df, root, days_per_pass=days_per_pass)
        )
        == EXPECTED_BOOK_LOG
    )
    assert_same_rows(
        merges.merged_table(spark, root, "books").read(), latest_records(books_df)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert collect_sorted_rows(merges.upsert_books(books_df, root)) == EXPECTED_BOOK_LOG
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_compaction_preserves_records_and_overwrites_only_requested_dates(
    spark, tmp_path
):
    records = [{"id": 7, "rating": 5.0, "body": "a\nb"}, {"id": "7"}, "7", 7, None, []]
    files_df = create_table_df(
        spark,
        "bronze_files",
        [
            make_bronze_file_row(day(ingestion_day), "reviews", records)
            for ingestion_day in (18, 18, 19)
        ],
    )
    compaction.compact_bronze(files_df, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / "ingestion_date=2024-01-19")
    assert collect_sorted_rows(
        compaction.compact_bronze(files_df, str(tmp_path), [day(18)])
    ) == [(day(18), "reviews", 2, 0, 12, 2, 1, 1)]
    assert get_file_mtimes(tmp_path / "ingestion_date=2024-01-19") == mtimes_before

    (output_file,) = tmp_path.glob("ingestion_date=2024-01-18/entity=reviews/part-*")
    lines = sorted(
        map(json.loads, output_file.read_text().splitlines()),
        key=lambda line: (line["file_id"], line["record_idx"]),
    )
    assert json.dumps([line["record"] for line in lines]) == json.dumps(records * 2)


def test_compaction_accounts_for_every_file(spark, small_data, awkward_data):
    for data_dir in (small_data, awkward_data):
        report = queries.compact_bronze(spark, data_dir).toArrow()
        assert_same_rows(
            report.drop_columns("output_files"),
            run_duckdb_sql(expected_sql("compaction_counts"), data_dir),
        )
        assert all(
            (file_count > 0) == (record_count > 0)
            for file_count, record_count in collect_sorted_rows(
                report, "output_files", "records"
            )
        )


def test_schema_evolution_adds_columns_without_rewriting_old_partitions(
    spark, tmp_path
):
    def write_book(ingestion_date, record):
        evolution.write_evolving_books(
            create_table_df(
                spark,
                "bronze_files",
                [make_bronze_file_row(ingestion_date, "books", [record])],
            ),
            str(tmp_path),
        )

    write_book(day(18), {"id": 1, "image_url": "old"})
    mtimes_before = get_file_mtimes(tmp_path)
    write_book(day(19), {"id": 2, "cover_url": "new", "image_url": None})
    assert get_file_mtimes(tmp_path).items() >= mtimes_before.items()
    columns = [
        pq.read_schema(tmp_path / name).names[3:]
        for name in sorted(get_file_mtimes(tmp_path))
    ]
    assert columns == [["image_url"], ["image_url", "cover_url"]]
    history_df = evolution.read_evolving_books(spark, str(tmp_path))
    assert collect_sorted_rows(
        history_df, "book_id", "image_url", "binding", "cover_url"
    ) == [
        ("1", "old", None, None),
        ("2", None, None, "new"),
    ]
    assert {"image_url", "cover_url"} <= set(
        read_evolving(spark, str(tmp_path)).columns
    )
