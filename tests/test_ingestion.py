"""Tests for response unwrapping, validation and Bronze writes. Valid and malformed responses are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfmark.functions import json_values as J
from shelfmark.operators import joins
from shelfmark.plans.ingestion import queries
from shelfmark.plans.ingestion.envelopes import build_envelopes
from shelfmark.plans.ingestion.job import (
    RunRejected,
    ingest_records,
    ingest_runs,
    quarantine_table,
    require_accepted,
)
from shelfmark.plans.ingestion.record_specs import FieldSpec
from shelfmark.plans.ingestion.responses import (
    extract_page_records,
    unwrap_responses,
    unwrap_search_results,
)
from shelfmark.plans.ingestion.validation import validate_records
from shelfmark.schemas import ENTITIES
from tests.support import (
    VALID_RECORDS,
    utc_timestamp,
    get_file_mtimes,
    create_table_df,
    records,
    response,
    run_duckdb_sql,
    collect_sorted_rows,
    make_valid_responses,
)

FIRST = utc_timestamp(18, 0, 10)
SECOND = utc_timestamp(18, 23, 50)
NEXT_DAY = utc_timestamp(19)
INGESTION_METADATA = {
    "ingestion_timestamp": "2024-01-18T00:10:00+00:00",
    "source": "catalog_api",
}
BAD_REVIEW = {"id": "r2", "rating": "abc", "extra": 5.0}

VIOLATIONS = [
    ("reviews", {"rating": "4"}, ["rating:type"]),
    ("reviews", {"rating": "abc"}, ["rating:rule_error", "rating:type"]),
    ("reviews", {"rating": {"stars": 4}}, ["rating:rule_error", "rating:type"]),
    ("reviews", {"rating": 6}, ["rating:rule"]),
    ("reviews", {"rating": False}, ["rating:rule"]),
    ("reviews", {"rating": True, "id": True, "book_id": 10**30}, []),
    ("reviews", {"book_id": 5.0}, ["book_id:type"]),
    ("books", {"ratings_count": 5.0}, ["ratings_count:type"]),
    ("books", {"ratings_count": -0.5}, ["ratings_count:type"]),
    ("books", {"ratings_count": -1}, ["ratings_count:rule"]),
    ("books", {"ratings_count": "-1"}, ["ratings_count:rule", "ratings_count:type"]),
    (
        "books",
        {"ratings_count": "4.7"},
        ["ratings_count:rule_error", "ratings_count:type"],
    ),
    ("books", {"isbn": "", "title": "", "authors": [], "average_rating": None}, []),
    ("books", {"isbn": "978-0-7432-7356-5"}, ["isbn:rule"]),
    ("books", {"isbn": 1234567890}, ["isbn:type"]),
    (
        "books",
        {"title": None, "publication_year": [1999]},
        ["publication_year:type", "title:missing"],
    ),
]


def read_nonempty_envelopes(root) -> dict[str, dict]:
    """Return the envelopes under ``root`` that contain records, keyed by relative path."""
    envelopes = {
        name: json.loads((root / name).read_text())
        for name in get_file_mtimes(root)
        if name.endswith(".json")
    }
    return {name: envelope for name, envelope in envelopes.items() if envelope["data"]}


def test_validation_checks_are_independent(spark):
    pages = [
        response(FIRST, entity, [VALID_RECORDS[entity] | overrides])
        for entity, overrides, _ in VIOLATIONS
    ]
    validated_df = validate_records(
        extract_page_records(
            create_table_df(
                spark, "api_responses", [*pages, response(FIRST, "genres", ["gone"])]
            )
        )
    )
    expected = [labels for _, _, labels in VIOLATIONS] + [
        ["id:missing", "name:missing"]
    ]
    assert collect_sorted_rows(validated_df, "response_id", "violations") == list(
        enumerate(expected)
    )


def test_validation_supports_custom_rules(spark):
    specs = {
        "genres": [FieldSpec("name", rule=lambda value: F.length(J.as_text(value)) < 3)]
    }
    validated_df = validate_records(
        extract_page_records(
            create_table_df(spark, "api_responses", make_valid_responses(FIRST))
        ),
        specs,
    )
    assert dict(
        collect_sorted_rows(validated_df, "entity", "violations")
    ) == dict.fromkeys(ENTITIES, []) | {"genres": ["name:rule"]}


def test_unwrapping_adds_ingestion_metadata_and_preserves_other_fields(spark):
    payload = {"id": 7, "rating": 5.0, "flags": {"source": None}}
    search_body = json.dumps({"search": {"results": [{"best_book": payload}]}})
    responses_df = create_table_df(
        spark,
        "api_responses",
        [
            response(FIRST, "reviews", [payload | {"source": "elsewhere"}, "gone"]),
            response(FIRST, "book", [], body="{}"),
            response(FIRST, "book", [], body='{"book": '),
            response(FIRST, "books", http_status=500),
            response(FIRST, "search", [], body=search_body, search_query="kiln"),
        ],
    )
    actual = collect_sorted_rows(
        unwrap_responses(responses_df),
        "response_id",
        "record_idx",
        "entity",
        "id",
        "field_count",
        "record",
    )
    assert [(*row[:-1], json.loads(row[-1])) for row in actual] == [
        (0, 0, "reviews", "7", 5, payload | INGESTION_METADATA),
        (0, 1, "reviews", None, 2, INGESTION_METADATA),
        (1, 0, "books", None, 2, INGESTION_METADATA),
    ]
    assert '"rating":5.0' in actual[0][-1]
    assert json.loads(
        unwrap_search_results(responses_df).first().record
    ) == payload | INGESTION_METADATA | {"search_query": "kiln"}


def test_unwrapping_saved_responses_matches_python_reference(spark, small_data):
    expected = {}
    successful_responses = run_duckdb_sql(
        "SELECT * FROM api_responses WHERE http_status = 200 AND json_valid(body)",
        small_data,
    )
    for api_response in successful_responses.to_pylist():
        payload = json.loads(api_response["body"]).get(api_response["endpoint"])
        page = (
            [payload]
            if api_response["endpoint"] == "book"
            else (payload or []) if api_response["endpoint"] in ENTITIES else []
        )
        for record_idx, record in enumerate(page):
            metadata = {
                "source": "catalog_api",
                "ingestion_timestamp": api_response["fetched_at"],
            }
            expected[api_response["response_id"], record_idx] = (
                record if isinstance(record, dict) else {}
            ) | metadata
    actual = records(queries.unwrap_responses(spark, small_data))
    assert len(actual) == len(expected)
    for row in actual:
        record = json.loads(row["record"])
        record["ingestion_timestamp"] = datetime.fromisoformat(
            record["ingestion_timestamp"]
        )
        assert record == expected[row["response_id"], row["record_idx"]]
        assert row["field_count"] == len(record)
        assert row["id"] == (None if record.get("id") is None else str(record["id"]))


def test_large_run_is_split_into_multiple_envelopes(spark):
    pages = [
        response(FIRST, "genres", [{"id": page * 10 + offset} for offset in range(10)])
        for page in range(40)
    ]
    envelopes_df = build_envelopes(
        extract_page_records(create_table_df(spark, "api_responses", pages)),
        envelope_bytes=1000,
    )
    envelopes = [json.loads(row["envelope"]) for row in records(envelopes_df)]
    assert len(envelopes) > 3
    assert all(
        envelope["metadata"]["record_count"] == len(envelope["data"])
        for envelope in envelopes
    )
    assert sorted(
        record["id"] for envelope in envelopes for record in envelope["data"]
    ) == list(range(400))


def test_rejected_run_writes_nothing_and_reports_failures(spark, tmp_path):
    responses_df = create_table_df(
        spark,
        "api_responses",
        [*make_valid_responses(FIRST)[1:], response(FIRST, "reviews", [BAD_REVIEW])],
    )
    report_df = ingest_runs(responses_df, str(tmp_path / "bronze"))
    assert collect_sorted_rows(
        report_df, "error_count", "record_count_check", "landed_records"
    ) == [(4, False, 0)]
    assert not (tmp_path / "bronze").exists()
    with pytest.raises(RunRejected, match="20240118_001000 .* books, reviews"):
        require_accepted(report_df)


def test_rerun_overwrites_only_its_own_output(spark, tmp_path):
    responses = (
        make_valid_responses(FIRST)
        + make_valid_responses(SECOND)
        + make_valid_responses(NEXT_DAY)
    )
    require_accepted(
        ingest_runs(create_table_df(spark, "api_responses", responses), str(tmp_path))
    )
    envelope = read_nonempty_envelopes(tmp_path)[
        "ingestion_date=2024-01-18/books/20240118_001000.json"
    ]
    assert envelope["data"] == [VALID_RECORDS["books"] | INGESTION_METADATA]
    assert (
        envelope["metadata"].items()
        >= {"ingestion_timestamp": FIRST.isoformat(), "data_type": "books"}.items()
    )
    other_run_mtimes = {
        name: mtime
        for name, mtime in get_file_mtimes(tmp_path).items()
        if "20240118_001000" not in name
    }
    assert len(other_run_mtimes) == 8

    with_extra_page_df = create_table_df(
        spark, "api_responses", [*responses, response(FIRST, "books")]
    )
    assert collect_sorted_rows(
        ingest_runs(with_extra_page_df, str(tmp_path), FIRST),
        "run_ts",
        "landed_records",
    ) == [(FIRST, 5)]
    assert (
        len(read_nonempty_envelopes(tmp_path)) == 12
        and get_file_mtimes(tmp_path).items() >= other_run_mtimes.items()
    )

    with_bad_review_df = create_table_df(
        spark, "api_responses", [*responses, response(FIRST, "reviews", [BAD_REVIEW])]
    )
    assert collect_sorted_rows(
        ingest_runs(with_bad_review_df, str(tmp_path), FIRST), "landed_records"
    ) == [(0,)]
    assert (
        read_nonempty_envelopes(tmp_path).keys() == other_run_mtimes.keys()
        and get_file_mtimes(tmp_path).items() >= other_run_mtimes.items()
    )


def test_ingests_all_runs_when_run_count_exceeds_max_listed_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 1)
    report_df = ingest_runs(
        create_table_df(
            spark,
            "api_responses",
            make_valid_responses(FIRST) + make_valid_responses(NEXT_DAY),
        ),
        str(tmp_path),
    )
    assert collect_sorted_rows(report_df, "run_ts", "landed_records") == [
        (FIRST, 4),
        (NEXT_DAY, 4),
    ]


def test_quarantine_keeps_invalid_records_unchanged_until_rerun(spark, tmp_path):
    bronze_path = str(tmp_path / "bronze")
    quarantine_path = str(tmp_path / "quarantine")
    responses = [
        response(FIRST, "reviews", [BAD_REVIEW, VALID_RECORDS["reviews"]]),
        response(SECOND, "genres", ["gone"]),
    ]
    report_df = ingest_records(
        create_table_df(spark, "api_responses", responses), bronze_path, quarantine_path
    )
    assert collect_sorted_rows(
        report_df, "response_id", "record_idx", "destination", "reasons"
    ) == [
        (0, 0, "quarantine", "book_id:missing,rating:rule_error,rating:type"),
        (0, 1, "bronze", ""),
        (1, 0, "quarantine", "id:missing,name:missing"),
    ]
    quarantined_rows = collect_sorted_rows(
        quarantine_table(quarantine_path).read(spark), "response_id", "record"
    )
    assert [json.loads(record) for _, record in quarantined_rows] == [
        BAD_REVIEW,
        "gone",
    ]

    ingest_records(
        create_table_df(
            spark, "api_responses", [response(FIRST, "books"), responses[1]]
        ),
        bronze_path,
        quarantine_path,
        FIRST,
    )
    assert collect_sorted_rows(
        quarantine_table(quarantine_path).read(spark), "entity"
    ) == [("genres",)]
    assert list(read_nonempty_envelopes(tmp_path / "bronze")) == [
        "ingestion_date=2024-01-18/books/20240118_001000.json"
    ]
