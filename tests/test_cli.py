"""End-to-end CLI tests, from ingesting saved API responses to running SQL on the data lake."""

import json

import pytest

from shelfmark.cli import main
from tests.support import (
    utc_timestamp,
    day,
    append_parquet_file,
    write_bronze_file,
    response,
    collect_sorted_rows,
    make_valid_responses,
)


@pytest.fixture
def run(spark, tmp_path, tiny_data):
    def run_command(command: str, *extra_args: str) -> int:
        return main(
            [
                *(arg.format(tmp=tmp_path, data=tiny_data) for arg in command.split()),
                *extra_args,
            ],
            spark,
        )

    return run_command


def test_queries_are_listed_and_run_by_name(run, spark, tmp_path, capsys):
    assert run("list") == 0
    assert "star_distribution" in capsys.readouterr().out
    assert run("query --name star_distribution --data {data} --output {tmp}/stars") == 0
    assert spark.read.parquet(f"{tmp_path}/stars").count() == 5
    with pytest.raises(SystemExit):
        run("query --name nothing --data {data}")


def test_daily_pipeline_from_ingestion_to_sql(run, tmp_path, capsys):
    append_parquet_file(
        tmp_path,
        "api_responses",
        [
            *make_valid_responses(utc_timestamp(18)),
            response(utc_timestamp(19), "books"),
        ],
    )
    assert (
        run("ingest --data {tmp} --bronze {tmp}/bronze --run-time 2024-01-18T00:00")
        == 0
    )
    assert (
        run("ingest --data {tmp} --bronze {tmp}/bronze --run-time 2024-01-19T00:00")
        == 1
    )
    assert "authors, reviews, genres" in capsys.readouterr().err
    assert run("audit-bronze --bronze {tmp}/bronze --output {tmp}/audit") == 0
    assert run("compact --bronze {tmp}/bronze --output {tmp}/compact") == 0
    assert (
        run(
            "bronze-to-silver --bronze {tmp}/bronze --silver {tmp}/silver --dates 2024-01-18"
        )
        == 0
    )
    reviewed_titles_sql = (
        "SELECT title FROM silver_books JOIN silver_reviews USING (book_id)"
    )
    assert run("sql --silver {tmp}/silver --statement", reviewed_titles_sql) == 0
    assert "A Title" in capsys.readouterr().out


def test_lake_commands_apply_user_options(run, spark, tmp_path, capsys):
    base_book = {
        "publication_year": 1850,
        "average_rating": 2.5,
        "description": "boats on a river",
    }
    books = [
        base_book | {"id": "b1", "title": "Weir"},
        base_book | {"id": "b2", "title": "Kiln", "description": "clay and glaze"},
    ]
    reviews = [{"id": 1, "book_id": "b1", "created_at": "2020-05-01T00:00:00"}]
    write_bronze_file(tmp_path / "bronze", day(18), "books", "run.json", books)
    write_bronze_file(tmp_path / "bronze", day(18), "reviews", "run.json", reviews)
    assert (
        run(
            "gated-refresh --bronze {tmp}/bronze --silver {tmp}/silver --gold {tmp}/gold"
        )
        == 1
    )
    assert "volume, rating, isbn, freshness" in capsys.readouterr().err

    filters = (
        "--years 1800 1900 --min-rating 2 --term ^k --sort-by Recent --now 2020-05-02"
    )
    assert (
        run(f"dashboard --silver {{tmp}}/silver {filters} --output {{tmp}}/panels") == 0
    )
    assert set(collect_sorted_rows(spark.read.parquet(f"{tmp_path}/panels"))) >= {
        ("books_by_year", "1850", None, 2.0),
        ("books_explorer", "b2", 1, 1850.0),
        ("trending_books", "b1", 1, 1.0),
    }
    assert run("search --index {tmp}/index --text glaze") == 1
    assert run("index-descriptions --silver {tmp}/silver --index {tmp}/index") == 0
    assert run("search --index {tmp}/index --text glaze") == 0
    assert "|1|b2|" in capsys.readouterr().out.replace(" ", "")
    assert run("lineage --bronze {tmp}/bronze") == 0


def test_query_uses_now_option_as_reference_time(run, spark, tmp_path):
    assert (
        run(
            "query --name trending_books --data {data} --now 1999-01-01 --output {tmp}/trends"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/trends").isEmpty()
    with pytest.raises(SystemExit):
        run("query --name dim_book --data {data} --now 1999-01-01")


def test_failed_quality_checks_fail_the_command(run, tmp_path, capsys):
    (tmp_path / "suite.json").write_text(
        json.dumps([{"kind": "not_null", "column": "record_id"}])
    )
    assert (
        run(
            "check-quality --data {data} --output {tmp}/quality --now 2024-02-01 --suite {tmp}/suite.json"
        )
        == 1
    )
    message = capsys.readouterr().err
    assert "orphan_reviews" in message and "expectation_suite" not in message


@pytest.mark.parametrize(
    ("line", "printed"),
    [
        (
            "merge-reviews --data {data} --output {tmp} --through 2024-01-19",
            "2024-01-19",
        ),
        (
            "upsert-books --data {data} --output {tmp} --through 2024-01-19",
            "table_rows",
        ),
        ("update-gold --data {data} --gold {tmp} --dates 2024-01-18", "changed_dates"),
        ("stream-ratings --data {data} --state {tmp} --once", "mean_stars"),
        ("stream-monitor --data {data} --state {tmp} --once", "late_records"),
    ],
)
def test_incremental_commands_report_their_state(run, capsys, line, printed):
    assert run(line) == 0
    assert printed in capsys.readouterr().out
