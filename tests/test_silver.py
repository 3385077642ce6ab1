"""Tests for the Bronze to Silver job on real directories. All files, including truncated ones, are synthetic."""

import json

import pytest

from shelfmark.plans.silver import job
from shelfmark.plans.silver.catalog import Catalog
from shelfmark.plans.silver.cleaning import clean_reviews, scrub_text
from shelfmark.sources.lake import silver_table
from tests.support import (
    utc_timestamp,
    make_bronze_file_row,
    get_file_mtimes,
    day,
    create_table_df,
    create_df,
    write_bronze_file,
    records,
    collect_sorted_rows,
)


def book(
    book_id, title: str, hour: int | None = None, language: str | None = "eng"
) -> dict:
    ingested_at = None if hour is None else f"2024-01-18T{hour:02d}:00:00"
    return {
        "id": book_id,
        "title": title,
        "language_code": language,
        "ingestion_timestamp": ingested_at,
    }


def test_casts_and_cleans_book_fields(spark):
    raw_book = {
        "id": 11906000.5,
        "title": " \tKiln\n ",
        "isbn": " 0306406152 ",
        "authors": ["Ann", None, {"id": 7, "name": "Bo"}],
        "average_rating": "5.01",
        "ratings_count": -3,
        "publication_year": "1999.9",
        "num_pages": 3_000_000_000,
        "description": "a\r\n\tb ",
        "language_code": "",
        "ingestion_timestamp": "2024-01-18T03:00:00+01:00",
    }
    (row,) = records(
        job.silver_rows(
            create_table_df(
                spark,
                "bronze_files",
                [make_bronze_file_row(day(18), "books", [raw_book])],
            ),
            "books",
        )
    )
    expected = {
        "book_id": "11906000.5",
        "title": "\tKiln\n",
        "is_valid_isbn": True,
        "author_names": ["Ann", None, "Bo"],
        "author_ids": [None, None, "7"],
        "average_rating": None,
        "ratings_count": 0,
        "text_reviews_count": None,
        "publication_year": 1999,
        "num_pages": None,
        "description": "a b ",
        "language_code": None,
        "ingestion_timestamp": utc_timestamp(18, 2),
    }
    assert {name: row[name] for name in expected} == expected


def test_job_reads_any_json_indentation_and_counts_malformed_files(spark, tmp_path):
    bronze = tmp_path / "bronze with space"
    silver = tmp_path / "silver"
    first_records = [
        book(7, "newest", 11),
        book(8, "earlier file", 9),
        book(9, "first"),
        book(9, "last"),
        "gone",
        {},
    ]
    write_bronze_file(bronze, day(18), "books", "20240118_100000.json", first_records)
    second_envelope = {
        "data": [book("7", "older", 10), book("7", "undated"), book(8, "later file", 9)]
    }
    write_bronze_file(
        bronze, day(18), "books", "20240118_101000.json", json.dumps(second_envelope)
    )
    write_bronze_file(
        bronze, day(18), "books", "20240118_102000.json", '{"data": [{"id": 1}'
    )
    write_bronze_file(bronze, day(18), "books", "20240118_103000 copy.json", "")
    write_bronze_file(
        bronze,
        day(18),
        "genres",
        "20240118_100000 copy.json",
        [{"id": 1, "name": "b"}, {"id": 1, "name": " a"}],
    )

    report_df = job.run_silver(spark, str(bronze), str(silver), now=utc_timestamp(19))
    assert collect_sorted_rows(report_df.drop("ingestion_date")) == [
        ("authors", 0, 0, 0, 0),
        ("books", 4, 2, 9, 4),
        ("genres", 1, 0, 2, 1),
        ("reviews", 0, 0, 0, 0),
    ]
    books_df = silver_table(str(silver), "books").read(spark)
    assert collect_sorted_rows(books_df, "book_id", "title") == [
        (None, None),
        ("7", "newest"),
        ("8", "later file"),
        ("9", "last"),
    ]
    assert set(collect_sorted_rows(books_df, "processing_timestamp")) == {
        (utc_timestamp(19),)
    }
    assert (silver / "books/ingestion_date=2024-01-18/language_code=eng").is_dir()


def test_rerun_fully_overwrites_only_requested_date_partitions(spark, tmp_path):
    def write_and_read(dates, *files):
        job.write_silver(
            create_table_df(spark, "bronze_files", files), str(tmp_path), "books", dates
        )
        return collect_sorted_rows(
            silver_table(str(tmp_path), "books").read(spark), "book_id", "language_code"
        )

    other_day_file = make_bronze_file_row(day(19), "books", [book(2, "kept")])
    write_and_read(
        [day(18), day(19)],
        make_bronze_file_row(day(18), "books", [book(1, "moved", language="fra")]),
        other_day_file,
    )
    mtimes_before = get_file_mtimes(tmp_path / "books/ingestion_date=2024-01-19")

    corrected_file = make_bronze_file_row(day(18), "books", [book(1, "moved")])
    new_day_file = make_bronze_file_row(day(20), "books", [book(3, "new")])
    assert write_and_read(
        [day(18), day(20)], corrected_file, other_day_file, new_day_file
    ) == [("1", "eng"), ("2", "eng"), ("3", "eng")]
    assert write_and_read([day(18)]) == [("2", "eng"), ("3", "eng")]
    assert (
        get_file_mtimes(tmp_path / "books/ingestion_date=2024-01-19") == mtimes_before
    )


def test_file_suffixes_are_ordered_numerically(spark, tmp_path):
    names = [
        "20240118_000000_11",
        "20240118_001000",
        "20240118_001000_2",
        "20240118_001000_10",
    ]
    for index, name in enumerate(names):
        books = [book(index, name), book(index + 1, name)]
        write_bronze_file(tmp_path / "bronze", day(18), "books", f"{name}.json", books)
    job.run_silver(spark, str(tmp_path / "bronze"), str(tmp_path / "silver"))
    rows = collect_sorted_rows(
        silver_table(str(tmp_path / "silver"), "books").read(spark), "book_id", "title"
    )
    assert [title for _, title in rows] == [*names, names[-1]]


def test_oversized_and_nested_values_do_not_drop_records(spark):
    json_records = [
        '{"id": 1, "title": "good", "num_pages": 7}',
        '{"id": 2, "title": ["x"], "num_pages": %s}' % ("9" * 1100),
        '{"id": 3, "title": {"a": 1}, "description": "%s"}' % ("x" * 20_100_000),
        '{"id": 4, "title": true, "shelves": %s}' % ("[" * 900 + "]" * 900),
    ]
    files_df = create_table_df(
        spark,
        "bronze_files",
        [
            make_bronze_file_row(
                day(18), "books", '{"data": [%s]}' % ",".join(json_records)
            )
        ],
    )
    result_df = job.silver_rows(files_df, "books").selectExpr(
        "book_id", "title", "num_pages", "length(description)"
    )
    assert collect_sorted_rows(result_df) == [
        ("1", "good", 7, None),
        ("2", None, None, None),
        ("3", None, None, 20_100_000),
        ("4", "true", None, None),
    ]


def test_failure_stops_job_and_preserves_completed_entities(
    spark, tmp_path, monkeypatch
):
    for entity in ("books", "authors", "reviews"):
        write_bronze_file(tmp_path / "bronze", day(18), entity, "run.json", [{"id": 1}])
    monkeypatch.delitem(job.CLEANERS, "authors")
    with pytest.raises(KeyError):
        job.run_silver(spark, str(tmp_path / "bronze"), str(tmp_path / "silver"))
    assert [path.name for path in (tmp_path / "silver").iterdir()] == ["books"]


def test_missing_bronze_root_fails_before_writing_silver(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        job.run_silver(
            spark, str(tmp_path / "brnoze"), str(tmp_path / "silver"), [day(18)]
        )
    assert not (tmp_path / "silver").exists()


def test_views_deduplicate_ids_across_ingestion_dates(spark, tmp_path):
    files = [
        make_bronze_file_row(day(18), "books", [book(1, "newer", 12)]),
        make_bronze_file_row(day(19), "books", [book(1, "late", 11)]),
    ]
    job.write_silver(
        create_table_df(spark, "bronze_files", files),
        str(tmp_path),
        "books",
        [day(18), day(19)],
    )
    Catalog.from_silver(spark, str(tmp_path)).register_views()
    assert collect_sorted_rows(spark.sql("SELECT title FROM silver_books")) == [
        ("newer",)
    ]
    assert spark.table("silver_genres").isEmpty()


def test_null_review_body_is_categorized_as_long_unless_treated_as_empty(spark):
    reviews_df = create_table_df(spark, "review_records", [{}])
    columns = ("review_length", "has_text", "review_category")
    assert collect_sorted_rows(clean_reviews(reviews_df), *columns) == [
        (None, None, "long")
    ]
    assert collect_sorted_rows(
        clean_reviews(reviews_df, null_as_empty=True), *columns
    ) == [(0, False, "rating_only")]


def test_text_scrubbing_is_idempotent(spark):
    scrubbed_df = scrub_text(
        create_df(spark, "text string", [("a\u200d\x07 b",), (None,)]),
        "text",
        {"text": ""},
    )
    assert collect_sorted_rows(scrubbed_df) == [("", 0), ("a b", 2)]
    assert collect_sorted_rows(scrub_text(scrubbed_df, "text", {})) == [
        ("", 0),
        ("a b", 0),
    ]
