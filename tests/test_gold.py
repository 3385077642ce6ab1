"""Tests for star schema writes and the pipelines that build the Gold layer."""

import pytest

from shelfmark.plans.gold import star, warehouse
from shelfmark.plans.gold.job import run_gold
from shelfmark.plans.silver.catalog import Catalog
from shelfmark.schemas import RECORD_TABLES
from tests.support import (
    utc_timestamp,
    make_bronze_file_row,
    get_file_mtimes,
    day,
    create_table_df,
    response,
    collect_sorted_rows,
    make_valid_responses,
)


def create_catalog(spark, **rows_by_entity) -> Catalog:
    return Catalog.from_tables(
        {
            entity: create_table_df(
                spark,
                table,
                [
                    {"ingestion_date": day(18), **row}
                    for row in rows_by_entity.get(entity, [])
                ],
            )
            for entity, table in RECORD_TABLES.items()
        }
    )


def test_star_schema_is_partitioned_queryable_and_rebuilt_without_stale_rows(
    spark, tmp_path
):
    books = [
        {
            "id": "b",
            "title": "Kiln",
            "authors": [{"id": "known"}, {"id": "stray"}, {"id": "known"}],
        }
    ]
    reviews = [
        {"id": "r", "book_id": "b", "rating": 4.0, "created_at": "2024-01-16T23:00:00"},
        {"id": "s", "book_id": "x"},
    ]
    catalog = create_catalog(
        spark,
        books=books,
        reviews=reviews,
        authors=[{"id": "known"}],
        genres=[{"id": "007"}],
    )
    book_genres_df = create_table_df(
        spark,
        "book_genres",
        [{"book_id": "b", "genre_id": genre} for genre in ("007", "")],
    )
    assert collect_sorted_rows(run_gold(catalog, book_genres_df, str(tmp_path))) == [
        ("dim_author", 1, 0, 0, 0, 0),
        ("dim_book", 1, 0, 0, 0, 0),
        ("dim_genre", 1, 0, 0, 0, 0),
        ("dim_time", 3, 0, 0, 0, 0),
        ("fact_book_ratings", 4, 0, 2, 2, 0),
        ("fact_reviews", 2, 1, 0, 0, 0),
    ]
    assert (
        tmp_path / "fact_book_ratings/slot=0/date_id=20240118/genre_id=007"
    ).is_dir()
    assert (tmp_path / "fact_reviews/slot=0/date_id=20240116").is_dir()
    join_sql = "SELECT title, day_of_week FROM fact_reviews JOIN dim_book USING (book_id) JOIN dim_time USING (date_id)"
    assert collect_sorted_rows(spark.sql(join_sql)) == [("Kiln", "Tuesday")]

    rebuild_summary_df = run_gold(
        create_catalog(spark, books=books), book_genres_df.limit(0), str(tmp_path)
    )
    assert (
        dict(collect_sorted_rows(rebuild_summary_df, "table_name", "row_count")).items()
        >= {
            "fact_book_ratings": 2,
            "fact_reviews": 0,
        }.items()
    )


def test_single_day_backfill_leaves_existing_files_unchanged(spark, tmp_path):
    books = [{"id": book_id} for book_id in "bcd"]
    book_genres_df = create_table_df(spark, "book_genres", [])
    run_gold(create_catalog(spark, books=books), book_genres_df, str(tmp_path))
    mtimes_before_backfill = get_file_mtimes(tmp_path)

    backfill_catalog = create_catalog(
        spark, books=[*books, {"id": "a", "ingestion_date": day(17)}]
    )
    run_gold(backfill_catalog, book_genres_df, str(tmp_path), snapshot_days=[day(17)])
    assert get_file_mtimes(tmp_path).items() >= mtimes_before_backfill.items()
    assert collect_sorted_rows(spark.table("fact_book_ratings")) == collect_sorted_rows(
        star.fact_book_ratings(backfill_catalog, book_genres_df)
    )


@pytest.mark.parametrize(
    "stage", ["write_silver_tables", "write_current_tables", "book_review_summary"]
)
def test_refresh_resumes_from_failed_stage(spark, tmp_path, monkeypatch, stage):
    def raise_storage_error(*_):
        raise OSError("storage is unavailable")

    review = {"id": 1, "book_id": 7, "rating": 2}
    bronze_files = [
        make_bronze_file_row(day(18), "books", [{"id": "7"}]),
        make_bronze_file_row(day(18), "reviews", [review]),
    ]
    bronze_files = create_table_df(
        spark,
        "bronze_files",
        [
            *bronze_files,
            make_bronze_file_row(day(19), "reviews", [review | {"rating": 4}]),
        ],
    )
    lake_paths = warehouse.LakePaths.under(str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, stage, raise_storage_error)
        warehouse.refresh_warehouse(bronze_files, lake_paths, "nightly")
    assert not (tmp_path / "gold" / warehouse.ANALYTICS_TABLE).exists()
    mtimes_before_retry = get_file_mtimes(tmp_path)

    summary_df = warehouse.refresh_warehouse(bronze_files, lake_paths, "nightly")
    assert collect_sorted_rows(summary_df, "book_id", "review_count", "mean_stars") == [
        ("7", 1, 4.0)
    ]
    assert get_file_mtimes(tmp_path).items() >= mtimes_before_retry.items()
    assert spark.table("gold_reviews").count() == 1


def test_end_to_end_run_is_idempotent(spark, tmp_path):
    response_rows = [
        *make_valid_responses(utc_timestamp(18)),
        *make_valid_responses(utc_timestamp(18, 1)),
        *make_valid_responses(utc_timestamp(19)),
        *make_valid_responses(utc_timestamp(20)),
        response(utc_timestamp(20), "books", [{}]),
    ]
    responses_df = create_table_df(spark, "api_responses", response_rows)
    lake_paths = warehouse.LakePaths.under(str(tmp_path))
    first_result = collect_sorted_rows(
        warehouse.run_end_to_end(responses_df, lake_paths)
    )
    assert ("books", 5, 1, 3, 2, 1, utc_timestamp(19)) in first_result
    assert (
        collect_sorted_rows(warehouse.run_end_to_end(responses_df, lake_paths))
        == first_result
    )
