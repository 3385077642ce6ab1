"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from shelfmark.named_queries import named_queries
from shelfmark.operators.filters import filter_without_pushdown
from tests.support import get_physical_plan

QUERIES = named_queries()


@pytest.fixture
def plan(spark, tiny_data):
    return lambda name: get_physical_plan(QUERIES[name](spark, tiny_data))


@pytest.mark.parametrize(
    "name",
    [
        "overview_kpis",
        "books_explorer",
        "search_books",
        "lookup_books",
        "orphan_reviews",
        "author_performance",
    ],
)
def test_queries_use_equi_joins_and_no_python_udfs(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "record_violations",
        "validation_summary",
        "ingestion_health",
        "bronze_freshness",
        "duplicate_record_ids",
    ],
)
def test_each_document_is_parsed_once(plan, name):
    assert len(re.findall(r"regexp_replace\((?:body|content)#", plan(name))) == 1


def test_filtering_an_audit_does_not_reparse_documents(spark, tiny_data):
    failed_df = filter_without_pushdown(
        QUERIES["bronze_envelope_audit"](spark, tiny_data), "status != 'ok'"
    )
    assert get_physical_plan(failed_df).count("regexp_replace(content#") == 1


def test_scan_prunes_unused_columns(plan):
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan("star_distribution"))
    assert re.findall(r"(\w+)#", columns) == [
        "record_id",
        "id",
        "rating",
        "ingestion_timestamp",
    ]


def test_date_filter_is_pushed_down_to_scan(plan):
    assert plan("silver_freshness").count("EqualTo(ingestion_date,2024-01-31)") == 3


def test_partial_window_group_limit_precedes_each_shuffle(plan):
    physical_plan = plan("newest_reviews_per_book")
    shuffles_with_partial_limit = re.findall(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", physical_plan
    )
    assert len(shuffles_with_partial_limit) == physical_plan.count("Exchange") == 2


def test_review_lengths_are_computed_before_the_shuffle(plan):
    assert "body#" not in plan("review_length_stats").rpartition("Exchange")[0]


def test_feed_pagination_avoids_row_number_window(plan):
    assert "row_number" not in plan("recent_books_feed")
