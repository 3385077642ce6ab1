"""Record validation specs for each entity: required fields, JSON types and value rules."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions import json_values as J
from shelfmark.functions.numbers import RATING_RANGE

# Allowed JSON types for a field. Booleans are accepted as the integers 1 and 0.
STRING_TYPES = ("string",)
INTEGER_TYPES = ("integer", "boolean")
NUMBER_TYPES = ("number", "boolean")
# An ISBN field may be empty or have the length of an ISBN-10 or ISBN-13.
ISBN_LENGTHS = (0, 10, 13)


@dataclass(frozen=True)
class FieldSpec:
    """Validation checks for one field. They are independent, so a value can fail more than one.

    If ``types`` is empty, any JSON type is accepted. A ``rule`` takes a non-null JSON value and returns
    true if it passes, false if it fails, or null if it cannot be cast to the type the rule expects.
    """

    name: str
    required: bool = False
    types: tuple[str, ...] = ()
    rule: Callable[[Column], Column] | None = None


RecordSpecs = Mapping[str, Sequence[FieldSpec]]


def is_rating(value: Column) -> Column:
    rating = (
        F.when(value == "true", 1)
        .when(value == "false", 0)
        .otherwise(J.as_number(value))
    )
    return rating.between(*RATING_RANGE)


def is_count(value: Column) -> Column:
    """Check that the value is non-negative after truncation toward zero. Non-integer strings yield null."""
    is_decimal_string = J.is_string(value) & value.contains(".")
    return F.when(J.has_type(value, "boolean"), True).when(
        ~is_decimal_string, J.as_number(value) > -1
    )


def has_isbn_length(value: Column) -> Column:
    return F.length(J.as_text(value)).isin(*ISBN_LENGTHS)


RECORD_SPECS: RecordSpecs = {
    "books": (
        FieldSpec("id", required=True, types=INTEGER_TYPES + STRING_TYPES),
        FieldSpec("title", required=True, types=STRING_TYPES),
        FieldSpec("isbn", required=True, types=STRING_TYPES, rule=has_isbn_length),
        FieldSpec("authors", required=True),
        FieldSpec("average_rating", types=NUMBER_TYPES, rule=is_rating),
        FieldSpec("ratings_count", types=INTEGER_TYPES, rule=is_count),
        FieldSpec("publication_year", types=INTEGER_TYPES + STRING_TYPES),
    ),
    "authors": (
        FieldSpec("id", required=True, types=INTEGER_TYPES + STRING_TYPES),
        FieldSpec("name", required=True, types=STRING_TYPES),
        FieldSpec("works_count", types=INTEGER_TYPES, rule=is_count),
    ),
    "reviews": (
        FieldSpec("id", required=True, types=INTEGER_TYPES + STRING_TYPES),
        FieldSpec("book_id", required=True, types=INTEGER_TYPES + STRING_TYPES),
        FieldSpec("rating", required=True, types=NUMBER_TYPES, rule=is_rating),
        FieldSpec("likes_count", types=INTEGER_TYPES, rule=is_count),
    ),
    "genres": (
        FieldSpec("id", required=True, types=INTEGER_TYPES + STRING_TYPES),
        FieldSpec("name", required=True, types=STRING_TYPES),
    ),
}
