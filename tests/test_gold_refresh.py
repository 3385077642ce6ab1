"""Tests for incremental, quality-gated and streaming Gold refreshes. All records are synthetic."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from shelfmark.plans.gold.gated import refresh_with_quality_gate, require_published
from shelfmark.plans.gold.incremental import refresh_gold
from shelfmark.plans.gold.job import register_star, run_gold
from shelfmark.plans.gold.lineage import trace_records
from shelfmark.plans.gold.warehouse import LakePaths
from shelfmark.plans.quality.gate import QualityGate
from shelfmark.plans.quality.job import QualityFailure
from shelfmark.plans.silver.catalog import Catalog
from shelfmark.schemas import RECORD_TABLES
from shelfmark.sources.bronze import stream_bronze
from shelfmark.sources.published import PublishedTables
from shelfmark.streaming.gold import start_gold
from shelfmark.streaming.silver import update_silver
from tests.support import (
    utc_timestamp,
    make_bronze_file_row,
    get_file_mtimes,
    day,
    create_table_df,
    write_bronze_file,
    collect_sorted_rows,
)


def collect_star_schema_rows(spark, root) -> dict[str, list]:
    return {
        name: collect_sorted_rows(df)
        for name, df in register_star(spark, str(root)).items()
    }


def test_incremental_refresh_handles_late_data_failed_commits_and_reruns(
    spark, tmp_path, monkeypatch
):
    def make_review(
        review_id: str, ingestion_day: int, fetched_day: int, created_day: int
    ) -> dict:
        ingestion_fields = {
            "ingestion_date": day(ingestion_day),
            "ingestion_timestamp": utc_timestamp(fetched_day),
        }
        return {
            "id": review_id,
            "created_at": f"2024-01-{created_day}T00:00:00",
            **ingestion_fields,
        }

    def refresh(days=None, **rows) -> list[tuple]:
        entity_dfs = {
            entity: create_table_df(spark, table, rows.get(entity, []))
            for entity, table in RECORD_TABLES.items()
        }
        return collect_sorted_rows(
            refresh_gold(
                entity_dfs,
                create_table_df(spark, "book_genres", []),
                str(tmp_path),
                days,
            )
        )

    def fail_commit(_):
        raise OSError("stopped")

    reviews = [
        make_review("moves", 18, 18, 10),
        make_review("stays", 18, 18, 11),
        make_review("moves", 19, 19, 12),
    ]
    source_rows = {
        "reviews": [*reviews, make_review("stays", 19, 17, 13)],
        "books": [{"id": "b", "ingestion_date": day(19)}],
    }
    refresh([day(18)], **source_rows)
    initial_snapshot = collect_star_schema_rows(spark, tmp_path)
    partition_mtimes = get_file_mtimes(
        tmp_path / "fact_reviews/slot=0/date_id=20240111"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PublishedTables, "commit", fail_commit)
        refresh(**source_rows)
    assert collect_star_schema_rows(spark, tmp_path) == initial_snapshot

    refresh_log = refresh(**source_rows)
    assert (day(19), "fact_reviews", 0, 1, 2, 2) in refresh_log
    assert collect_sorted_rows(spark.table("fact_reviews"), "review_id", "date_id") == [
        ("moves", 20240112),
        ("stays", 20240111),
    ]
    assert (
        partition_mtimes
        and get_file_mtimes(tmp_path / "fact_reviews/slot=0/date_id=20240111")
        == partition_mtimes
    )
    mtimes_before, [existing_rating] = get_file_mtimes(tmp_path), collect_sorted_rows(
        spark.table("fact_book_ratings"), "rating_id", "book_id"
    )
    assert (
        refresh([day(18)], **source_rows) == refresh_log
        and get_file_mtimes(tmp_path) == mtimes_before
    )

    source_rows["books"].append({"id": "a", "ingestion_date": day(19)})
    assert (day(19), "dim_book", 2, 0, 2, 0) in refresh([day(19)], **source_rows)
    assert collect_sorted_rows(
        spark.table("fact_book_ratings"), "rating_id", "book_id"
    ) == [existing_rating, (existing_rating[0] + 1, "a")]


def make_quality_gate_files(
    ingestion_day: int, ratings: list, isbn: str = "0306406152"
) -> list[dict]:
    metadata = {"ingestion_timestamp": f"2024-01-{ingestion_day}T00:00:00"}
    rows_by_entity = {
        "books": [{"id": ingestion_day, "isbn": isbn}],
        "authors": [{"id": 1}],
        "reviews": [
            {"id": review_id, "book_id": 18, "rating": rating}
            for review_id, rating in enumerate(ratings)
        ],
        "genres": [{"id": 1}],
    }
    return [
        make_bronze_file_row(
            day(ingestion_day), entity, [row | metadata for row in rows]
        )
        for entity, rows in rows_by_entity.items()
    ]


def test_quality_gate_blocks_only_the_failing_date(spark, tmp_path):
    files = [
        *make_quality_gate_files(18, [None, *[2] * 9]),
        *make_quality_gate_files(19, [None], "1"),
        *make_quality_gate_files(20, [4, 4]),
    ]
    files = create_table_df(spark, "bronze_files", files)
    lake = LakePaths.under(str(tmp_path))
    expected = [
        (day(18), "", True, 1, 10, 2.0),
        (day(19), "volume, rating, isbn", False, 1, 10, 2.0),
        (day(20), "", True, 2, 10, 2.4),
    ]
    assert collect_sorted_rows(refresh_with_quality_gate(files, lake)) == expected
    assert collect_sorted_rows(
        spark.table("book_review_summary"), "book_id", "rated_reviews"
    ) == [("18", 10), ("20", 0)]

    mtimes_before = get_file_mtimes(tmp_path / "gold")
    rerun_report_df = refresh_with_quality_gate(files, lake, [day(18), day(19)])
    assert (
        collect_sorted_rows(rerun_report_df) == expected[:2]
        and get_file_mtimes(tmp_path / "gold") == mtimes_before
    )
    with pytest.raises(QualityFailure, match="volume, rating, isbn"):
        require_published(rerun_report_df)
    lenient_gate = QualityGate.from_settings({"least_volume": 0, "checks": []})
    assert collect_sorted_rows(
        refresh_with_quality_gate(files, lake, [day(19)], lenient_gate)
    ) == [(day(19), "", True, 3, 10, 2.4)]


def test_lineage_identifies_the_record_retained_in_each_layer(spark):
    later_metadata = {"ingestion_timestamp": "2024-01-18T12:00:00"}
    files = [
        make_bronze_file_row(
            day(18), "books", [{"id": 7, **later_metadata}, {"id": "7"}, "junk"]
        ),
        make_bronze_file_row(day(19), "books", [{"id": 7}]),
        make_bronze_file_row(
            day(19),
            "genres",
            [{"id": 7, "name": "A"}, {"id": 7, "name": "B", **later_metadata}],
        ),
    ]
    assert collect_sorted_rows(
        trace_records(create_table_df(spark, "bronze_files", files)).drop(
            "entity", "ingestion_date"
        )
    ) == [
        (0, 0, "7", "gold", 0, 0),
        (0, 1, "7", "bronze", 0, 0),
        (0, 2, None, "silver", None, None),
        (1, 0, "7", "silver", 0, 0),
        (2, 0, "7", "gold", 2, 0),
        (2, 1, "7", "bronze", 2, 0),
    ]


def test_streaming_keeps_star_schema_in_sync_with_bronze(spark, tmp_path):
    lake = LakePaths.under(str(tmp_path))
    book_genres_df = create_table_df(
        spark, "book_genres", [{"book_id": "1", "genre_id": "g"}]
    )

    def write_and_run_stream(ingestion_day: int, **rows_by_entity) -> None:
        for entity, rows in rows_by_entity.items():
            write_bronze_file(
                tmp_path / "bronze",
                day(ingestion_day),
                entity,
                f"{len(rows_by_entity)}.json",
                rows,
            )
        bronze_stream = stream_bronze(spark, lake.bronze)
        start_gold(
            bronze_stream,
            book_genres_df,
            lake.silver,
            lake.gold,
            f"{tmp_path}/state",
            None,
            lake.bronze,
        ).awaitTermination()

    def make_review(review_id: int, created_day: int, hour: int) -> dict:
        return {
            "id": review_id,
            "created_at": f"2024-01-{created_day}T00:00:00",
            "ingestion_timestamp": utc_timestamp(18, hour).isoformat(),
        }

    write_and_run_stream(
        18,
        books=[{"id": 1}],
        genres=[{"id": "g"}],
        reviews=[make_review(1, 10, 1), make_review(2, 16, 1)],
    )
    mtimes_before = get_file_mtimes(tmp_path / "gold")
    write_and_run_stream(
        18, authors=[{"id": 1}], reviews=[make_review(1, 15, 2), make_review(2, 12, 0)]
    )
    assert collect_sorted_rows(spark.table("fact_reviews"), "review_id", "date_id") == [
        ("1", 20240115),
        ("2", 20240116),
    ]
    assert spark.table("dim_time").count() == 4
    modified_dirs = {
        name.split("/")[0]
        for name, _ in get_file_mtimes(tmp_path / "gold").items()
        - mtimes_before.items()
    }
    assert modified_dirs == {"commits", "dim_author", "dim_time", "fact_reviews"}

    write_and_run_stream(19, reviews=[make_review(3, 17, 1)])
    assert spark.table("dim_time").count() == 5
    (tmp_path / "bronze/ingestion_date=2024-01-18/reviews/2.json").unlink()
    write_and_run_stream(18, reviews=[])
    assert collect_sorted_rows(spark.table("fact_reviews"), "date_id") == [
        (20240110,),
        (20240116,),
        (20240117,),
    ]
    run_gold(
        Catalog.from_silver(spark, lake.silver),
        book_genres_df,
        str(tmp_path / "rebuilt"),
    )
    assert collect_star_schema_rows(spark, lake.gold) == collect_star_schema_rows(
        spark, tmp_path / "rebuilt"
    )


def test_update_silver_returns_only_ids_from_the_current_batch(spark, tmp_path):
    def process_batch(batch_id: int, author_ids: range) -> list[tuple]:
        file = make_bronze_file_row(
            day(18),
            "authors",
            [{"id": author_id} for author_id in author_ids],
            file_id=batch_id,
        )
        changes = update_silver(
            create_table_df(spark, "bronze_files", [file]),
            batch_id,
            f"{tmp_path}/silver",
            tmp_path,
            None,
        )
        return collect_sorted_rows(changes["authors"][1], "author_id")

    assert len(process_batch(0, range(100))) == 100
    assert process_batch(1, range(99, 101)) == [("100",), ("99",)]
