"""ISBN normalisation and check digit validation."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns, checksum weights and moduli for ISBN-10 and ISBN-13.
ISBN10_SHAPE = r"[0-9]{9}[0-9Xx]"
ISBN10_WEIGHTS = (10, 9, 8, 7, 6, 5, 4, 3, 2, 1)
ISBN10_MODULUS = 11
ISBN13_SHAPE = r"[0-9]{13}"
ISBN13_WEIGHTS = (1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1)
ISBN13_MODULUS = 10
SEPARATORS = r"[\p{IsWhite_Space}-]"


def strip_separators(isbn: Column | str) -> Column:
    return F.regexp_replace(isbn, SEPARATORS, "")


def has_isbn_length(isbn: Column, isbn13: Column) -> Column:
    """Check whether either ISBN has its expected length. Silver stores this flag; null OR false is null."""
    return (F.length(isbn) == 10) | (F.length(isbn13) == 13)


def classify_isbn(code: Column) -> Column:
    """Classify an ISBN by length alone. Separators must already be stripped."""
    length = F.length(code)
    return (
        F.when(length == 10, "isbn10")
        .when(length == 13, "isbn13")
        .when(length > 0, "other")
        .otherwise("missing")
    )


def has_valid_check_digit(code: Column) -> Column:
    """Check whether a code without separators is a valid ISBN-10 or ISBN-13. Never returns null."""
    # The colon follows "9" in ASCII, which gives the check character X its value of ten.
    digits = F.translate(code, "Xx", "::")
    return (
        F.when(
            code.rlike(rf"\A{ISBN10_SHAPE}\z"),
            _weighted_sum(digits, ISBN10_WEIGHTS) % ISBN10_MODULUS == 0,
        )
        .when(
            code.rlike(rf"\A{ISBN13_SHAPE}\z"),
            _weighted_sum(code, ISBN13_WEIGHTS) % ISBN13_MODULUS == 0,
        )
        .otherwise(False)
    )


def matching_code(isbn: Column | str) -> Column:
    """Return the normalised ISBN used to match listings, or null for malformed codes and all-zero placeholders."""
    code = F.translate(strip_separators(isbn), "x", "X")
    return F.when(code.rlike(rf"\A(?!0+\z)(?:{ISBN10_SHAPE}|{ISBN13_SHAPE})\z"), code)


def _weighted_sum(digits: Column, weights: Sequence[int]) -> Column:
    terms = (
        F.ascii(F.substring(digits, position, 1)) * weight
        for position, weight in enumerate(weights, 1)
    )
    return reduce(operator.add, terms) - ord("0") * sum(weights)
