"""Tests that samples and sketches stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from shelfmark.expected_sql import expected_sql
from shelfmark.plans.dashboard.queries import popularity_sample
from shelfmark.plans.insights import queries
from shelfmark.plans.silver.catalog import current
from tests.support import run_duckdb_sql, collect_sorted_rows


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_audience_estimates_are_within_tolerance(spark, data_dir):
    exact = collect_sorted_rows(
        run_duckdb_sql(expected_sql("genre_audience"), data_dir)
    )
    estimated = collect_sorted_rows(queries.approx_genre_audience(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])
        for actual, expected in zip(estimated, exact)
    )


def test_length_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    lengths_by_book = dict(
        collect_sorted_rows(
            run_duckdb_sql(expected_sql("review_lengths_by_book"), data_dir)
        )
    )
    estimated = collect_sorted_rows(
        queries.approx_review_length_by_book(spark, data_dir)
    )
    assert [row[0] for row in estimated] == list(lengths_by_book)
    for book_id, count, *quantiles in estimated:
        lengths = lengths_by_book[book_id]
        assert (
            count == len(lengths)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(lengths)
        )
        for probability, length in zip((0.5, 0.9, 0.99), quantiles):
            assert bisect_left(lengths, length) <= (probability + 0.01) * count
            assert bisect_right(lengths, length) >= (probability - 0.01) * count
