"""Boundary-value tests for column functions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from shelfmark.functions import isbn, numbers, text, times, vectors
from shelfmark.plans.silver.cleaning import review_category
from tests.support import utc_timestamp, evaluate_expression

NAN = float("nan")
VALID_ISBNS = [
    "9780743273565",
    "9780451524935",
    "0306406152",
    "080442957X",
    "080442957x",
    "0000000000",
]
MALFORMED_ISBNS = ["X306406152", "080442957:", "12345", "", None]

CASES = {
    "breaks": (
        text.collapse_breaks,
        "string",
        [(" a\r\n\tb \n", " a b  "), (None, None)],
    ),
    "invisible": (
        text.strip_invisible,
        "string",
        [("a\x00b\u200dc\xad \U000e0001", "abc ")],
    ),
    "case": (
        text.fold_case,
        "string",
        [("Straße", "strasse"), ("STRASSE", "strasse"), ("ÉLVAN", "élvan")],
    ),
    "stars": (
        numbers.whole_stars,
        "double",
        [(0.0, None), (1.0, 1), (4.7, 4), (5.0, 5), (5.5, None), (NAN, None)],
    ),
    "counts": (
        numbers.floor_at_zero,
        "bigint",
        [(-1, 0), (0, 0), (7, 7), (None, None)],
    ),
    "summands": (numbers.summand, "bigint", [(-1, 0), (7, 7), (None, 0)]),
    "categories": (
        review_category,
        "int",
        [
            (0, "rating_only"),
            (1, "short"),
            (99, "short"),
            (100, "medium"),
            (499, "medium"),
            (500, "long"),
            (None, "long"),
        ],
    ),
    "dates": (
        times.parse_date,
        "string",
        [
            ("1903-06-25", date(1903, 6, 25)),
            ("1903/06/25", None),
            ("1903-02-30", None),
            ("1903-6-25", None),
            ("1903", None),
        ],
    ),
    "instants": (
        times.parse_instant,
        "string",
        [
            ("2024-01-02T03:04:05", utc_timestamp(2, 3, 4, 5)),
            ("2024-01-02T03:04:05.1234567Z", utc_timestamp(2, 3, 4, 5, 123456)),
            ("2024-01-02T03:04:05+05:30", utc_timestamp(1, 21, 34, 5)),
            ("2024-01-02T03:04:05.5-01:00", utc_timestamp(2, 4, 4, 5, 500000)),
            *(
                (invalid, None)
                for invalid in (
                    "",
                    "2024-01-02",
                    "2024-01-02 03:04:05",
                    "2024-01-02T24:00:00",
                )
            ),
            *(
                (invalid, None)
                for invalid in (
                    "2024-01-02T03:04:60",
                    "2023-02-29T00:00:00",
                    " 2024-01-02T03:04:05",
                )
            ),
        ],
    ),
    "utc dates": (
        times.utc_date,
        "timestamp",
        [
            (utc_timestamp(2), date(2024, 1, 2)),
            (datetime(1969, 12, 31, 23, 59, 59, 999999, UTC), date(1969, 12, 31)),
        ],
    ),
    "iso text": (
        times.iso_text,
        "timestamp",
        [(datetime(2024, 3, 10, 2, 30, tzinfo=UTC), "2024-03-10T02:30:00+00:00")],
    ),
    "run names": (
        times.compact_text,
        "timestamp",
        [
            (utc_timestamp(2, 3), "20240102_030000"),
            (utc_timestamp(2, 3, 0, 0, 5000), "20240102_030000.005"),
        ],
    ),
    "matching codes": (
        isbn.matching_code,
        "string",
        [
            ("0-8044 2957x", "080442957X"),
            ("0000000000", None),
            ("X804429570", None),
            ("12345", None),
            (None, None),
        ],
    ),
    "check digits": (
        isbn.has_valid_check_digit,
        "string",
        [(code, code in VALID_ISBNS) for code in VALID_ISBNS + MALFORMED_ISBNS],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    function, data_type, cases = CASES[name]
    values, expected = zip(*cases)
    assert evaluate_expression(
        spark, function(F.col("value")), values, data_type
    ) == list(expected)


def test_isbn_check_digit_detects_single_digit_errors(spark):
    mutated_isbns = [
        code[:position] + digit + code[position + 1 :]
        for code in VALID_ISBNS
        for position in range(len(code))
        for digit in "0123456789".replace(code[position], "")
    ]
    assert not any(
        evaluate_expression(
            spark, isbn.has_valid_check_digit(F.col("value")), mutated_isbns
        )
    )


def test_has_isbn_length_uses_three_valued_logic(spark):
    isbn_pairs = [
        ["1" * 10, None],
        ["1" * 13, "1" * 13],
        ["1" * 13, None],
        ["123", "123"],
    ]
    has_valid_length = isbn.has_isbn_length(F.col("value")[0], F.col("value")[1])
    assert evaluate_expression(
        spark, has_valid_length, isbn_pairs, "array<string>"
    ) == [True, True, None, False]


def test_only_complete_finite_nonzero_vectors_are_valid(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("-inf")],
        [1.0, 2.0, 3.0],
    ]
    results = evaluate_expression(
        spark,
        vectors.is_valid_vector("value", 2),
        [[0.0, -1.0], *invalid_vectors],
        "array<float>",
    )
    assert results[0] and not any(results[1:])
