"""Tests that streams match batch results regardless of arrival order, batch boundaries, restarts and replays."""

import json
import os
import random
import time
from functools import partial

import pyarrow.parquet as pq
import pytest

from shelfmark.expected_sql import expected_sql
from shelfmark.operators.joins import MAX_LISTED_KEYS
from shelfmark.plans.ingestion.envelopes import landed_records
from shelfmark.plans.ingestion.job import ingest_runs
from shelfmark.schemas import STRING, struct_of
from shelfmark.sources.bronze import read_bronze, stream_bronze
from shelfmark.sources.lake import silver_table
from shelfmark.sources.tables import stream_table
from shelfmark.sources.versioned import VersionedTable
from shelfmark.streaming import queries
from shelfmark.streaming.ingest import start_ingest
from shelfmark.streaming.monitor import read_fetch_monitor, start_fetch_monitor
from shelfmark.streaming.ratings import read_book_ratings, start_book_ratings
from shelfmark.streaming.runner import IN_FILTER_THRESHOLD_CONF
from shelfmark.streaming.silver import start_silver
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    get_file_mtimes,
    day,
    append_parquet_file,
    create_table_df,
    write_bronze_file,
    response,
    run_duckdb_sql,
    collect_sorted_rows,
    make_valid_responses,
)


def backdate_file(path) -> None:
    """Set a file's access and modification times to 400 days ago to simulate a restored backlog."""
    old_timestamp = time.time() - 400 * 86_400
    os.utime(path, (old_timestamp, old_timestamp))


def uncommit_last_batch(state_dir) -> None:
    """Delete the latest checkpoint commit to simulate a failure just before the last micro-batch commits."""
    commits_dir = state_dir / "checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}*"),
    ]:
        path.unlink()


def shuffle_and_split_table(source_dir, name) -> list:
    table = pq.read_table(f"{source_dir}/{name}.parquet")
    shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
    return [table.take(shuffled_indices[offset::3]) for offset in range(3)]


def stream_shuffled_batches(spark, source_dir, tmp_path, name, start_query) -> None:
    """Stream a table in three shuffled micro-batches, with a restart and a replay before the last."""
    *initial_batches, last_batch = shuffle_and_split_table(source_dir, name)
    for batches in (initial_batches, [last_batch]):
        for batch in batches:
            append_parquet_file(tmp_path, name, batch)
        start_query(
            stream_table(spark, str(tmp_path), name, files_per_batch=1),
            str(tmp_path / "state"),
        ).awaitTermination()
        uncommit_last_batch(tmp_path / "state")


def test_book_ratings(spark, small_data, tmp_path):
    stream_shuffled_batches(
        spark,
        small_data,
        tmp_path,
        "review_records",
        lambda *args: start_book_ratings(*args, None),
    )
    expected = run_duckdb_sql(expected_sql("stream_book_ratings"), small_data)
    assert_same_rows(read_book_ratings(spark, str(tmp_path / "state")), expected)


def test_fetch_monitor(spark, small_data, tmp_path):
    stream_shuffled_batches(
        spark,
        small_data,
        tmp_path,
        "review_records",
        lambda *args: start_fetch_monitor(*args, None),
    )
    expected = run_duckdb_sql(expected_sql("stream_fetch_monitor"), small_data)
    assert_same_rows(read_fetch_monitor(spark, str(tmp_path / "state")), expected)


@pytest.mark.parametrize(
    ("name", "table"),
    [("stream_ingest", "api_responses"), ("stream_silver", "bronze_files")],
)
def test_results_are_independent_of_batch_boundaries(
    spark, small_data, tmp_path, monkeypatch, name, table
):
    for batch in shuffle_and_split_table(small_data, table):
        append_parquet_file(tmp_path, table, batch)
    monkeypatch.setattr(
        queries, "stream_table", partial(stream_table, files_per_batch=1)
    )
    assert_same_rows(
        getattr(queries, name)(spark, str(tmp_path)),
        run_duckdb_sql(expected_sql(name), small_data),
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_ingest", "api_responses"),
        ("stream_silver", "bronze_files"),
        ("stream_book_ratings", "review_records"),
        ("stream_fetch_monitor", "review_records"),
    ],
)
def test_old_files_in_partitioned_table_are_not_skipped(
    spark, tiny_data, tmp_path, monkeypatch, name, table
):
    monkeypatch.setattr(queries, "new_folder", lambda _, label: str(tmp_path / label))
    *backlog_batches, recent_batch = shuffle_and_split_table(tiny_data, table)
    table_dir = tmp_path / f"{table}.parquet"
    partition_cols = [
        column for column in recent_batch.column_names if column == "ingestion_date"
    ]
    pq.write_to_dataset(recent_batch, table_dir, partition_cols)
    getattr(queries, name)(spark, str(tmp_path))
    for batch in backlog_batches:
        pq.write_to_dataset(
            batch,
            table_dir,
            partition_cols,
            file_visitor=lambda file: backdate_file(file.path),
        )
    assert_same_rows(
        getattr(queries, name)(spark, str(tmp_path)),
        run_duckdb_sql(expected_sql(name), tiny_data),
    )


def test_key_lookup_scan_stays_bounded_as_history_grows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(IN_FILTER_THRESHOLD_CONF, 1000)
    session.conf.set("spark.sql.adaptive.enabled", False)

    def count_scanned_rows(history_size: int) -> int:
        votes_table = VersionedTable(
            session, f"{tmp_path}/{history_size}", struct_of(id=STRING), "id"
        )
        votes_table.put(spark.range(history_size).selectExpr("string(id) AS id"), 0)
        matched_df = votes_table.read(
            keys=session.range(1, history_size, history_size // 3).selectExpr(
                "string(id) AS id"
            )
        )
        assert len(matched_df.collect()) == 3
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(3_000_000) <= 1.5 * count_scanned_rows(300_000)


def test_predicate_pushdown_supports_max_listed_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(IN_FILTER_THRESHOLD_CONF, MAX_LISTED_KEYS)
    votes_table = VersionedTable(session, str(tmp_path), struct_of(id=STRING), "id")
    votes_table.put(spark.range(3 * MAX_LISTED_KEYS).selectExpr("string(id) AS id"), 0)
    keys_df = session.range(0, 3 * MAX_LISTED_KEYS, 3).selectExpr("string(id) AS id")
    assert_same_rows(votes_table.read(keys=keys_df), keys_df)


def test_reingested_and_retracted_runs_update_silver_without_additional_files(
    spark, tmp_path
):
    bronze, silver, state_dir = (
        str(tmp_path / layer) for layer in ("bronze", "silver", "state")
    )

    def ingest_and_read_genres(*extra_responses) -> list[tuple]:
        ingest_runs(
            create_table_df(
                spark,
                "api_responses",
                [*make_valid_responses(utc_timestamp(18)), *extra_responses],
            ),
            bronze,
        )
        start_silver(
            stream_bronze(spark, bronze), silver, state_dir, None, bronze
        ).awaitTermination()
        return collect_sorted_rows(
            silver_table(silver, "genres").read(spark), "genre_id"
        )

    assert ingest_and_read_genres(
        response(utc_timestamp(18), "genres", [{"id": "g2", "name": "Plays"}])
    ) == [("g1",), ("g2",)]
    assert ingest_and_read_genres(
        response(utc_timestamp(18), "genres", [{"id": "g3", "name": "Sagas"}])
    ) == [("g1",), ("g3",)]
    assert ingest_and_read_genres(response(utc_timestamp(18), "genres", [{}])) == []


def test_newer_review_retracts_previous_rating(spark, tmp_path):
    def process_reviews(*reviews) -> list[tuple]:
        rows = [
            dict(zip(("id", "book_id", "rating", "ingestion_timestamp"), review))
            for review in reviews
        ]
        append_parquet_file(tmp_path, "review_records", rows)
        stream_df = stream_table(spark, str(tmp_path), "review_records")
        start_book_ratings(stream_df, str(tmp_path / "state"), None).awaitTermination()
        return collect_sorted_rows(
            read_book_ratings(spark, str(tmp_path / "state")),
            "book_id",
            "reviews",
            "star_sum",
        )

    assert process_reviews(
        ("1", "a", 5.0, utc_timestamp(18)), ("2", "b", 3.0, utc_timestamp(18))
    ) == [("a", 1, 5), ("b", 1, 3)]
    assert process_reviews(
        ("1", "c", 4.7, utc_timestamp(19)), ("2", "b", 0.0, utc_timestamp(19))
    ) == [("c", 1, 4)]
    assert process_reviews(
        ("1", "a", 1.0, utc_timestamp(17)), ("2", "b", 2.0, None)
    ) == [("c", 1, 4)]


def test_late_page_completes_run_and_late_error_retracts_run(spark, tmp_path):
    bronze = str(tmp_path / "bronze")
    state_dir = tmp_path / "state"
    unchanged_run = utc_timestamp(18, 1)
    completed_run = utc_timestamp(18, 2)
    retracted_run = utc_timestamp(18, 3)

    def ingest_and_count_by_run(responses) -> dict:
        append_parquet_file(tmp_path, "api_responses", responses)
        start_ingest(
            stream_table(spark, str(tmp_path), "api_responses"),
            bronze,
            str(state_dir),
            None,
        ).awaitTermination()
        return dict(
            collect_sorted_rows(
                landed_records(read_bronze(spark, bronze)).groupBy("run_ts").count()
            )
        )

    assert ingest_and_count_by_run(
        make_valid_responses(unchanged_run)
        + make_valid_responses(completed_run)[1:]
        + make_valid_responses(retracted_run)
    ) == {unchanged_run: 4, retracted_run: 4}
    uncommit_last_batch(state_dir)
    late_responses = [
        response(completed_run, "books", fetched_at=utc_timestamp(19, 5)),
        response(retracted_run, "genres", [{}]),
    ]
    assert ingest_and_count_by_run(late_responses) == {
        unchanged_run: 4,
        completed_run: 4,
    }
    envelopes = (
        json.loads(path.read_text())
        for path in tmp_path.glob("bronze/ingestion_date=2024-01-18/*/*.json")
    )
    assert sum(bool(envelope["data"]) for envelope in envelopes) == 8


def test_silver_stream_tracks_bronze_without_rewriting_unchanged_partitions(
    spark, tmp_path
):
    bronze = tmp_path / "bronze"
    silver = tmp_path / "silver"
    state_dir = tmp_path / "state"

    def process_available_files() -> list[tuple]:
        start_silver(
            stream_bronze(spark, str(bronze)),
            str(silver),
            str(state_dir),
            None,
            str(bronze),
        ).awaitTermination()
        return collect_sorted_rows(
            silver_table(str(silver), "books").read(spark),
            "ingestion_date",
            "book_id",
            "language_code",
        )

    def make_book(book_id: int, hour: int, language: str) -> dict:
        return {
            "id": book_id,
            "language_code": language,
            "ingestion_timestamp": f"2024-01-18T{hour}:00:00",
        }

    write_bronze_file(
        bronze,
        day(18),
        "books",
        "1.json",
        [make_book(1, 11, "fra"), make_book(2, 11, "ger")],
    )
    write_bronze_file(bronze, day(19), "books", "1.json", [make_book(1, 11, "fra")])
    process_available_files()
    mtimes_before = get_file_mtimes(silver / "books/ingestion_date=2024-01-19")

    write_bronze_file(
        bronze,
        day(18),
        "books",
        "2.json",
        [make_book(1, 12, "eng"), make_book(2, 10, "ita")],
    )
    backdate_file(bronze / "ingestion_date=2024-01-18/books/2.json")
    expected = [(day(18), "1", "eng"), (day(18), "2", "ger"), (day(19), "1", "fra")]
    assert process_available_files() == expected
    uncommit_last_batch(state_dir)
    assert process_available_files() == expected
    assert get_file_mtimes(silver / "books/ingestion_date=2024-01-19") == mtimes_before

    (bronze / "ingestion_date=2024-01-18/books/2.json").unlink()
    write_bronze_file(bronze, day(18), "books", "3.json", [])
    assert process_available_files() == [(day(18), "1", "fra"), *expected[1:]]
