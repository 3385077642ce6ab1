"""Cleaning of out-of-range ratings, years and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid ranges, with inclusive bounds.
RATING_RANGE = (1, 5)
YEAR_RANGE = (1000, 2100)


def null_if_out_of_range(value: Column, bounds: tuple[float, float]) -> Column:
    """Return the value if it is within the bounds, otherwise null. NaN is always out of range."""
    return F.when(value.between(*bounds), value)


def whole_stars(rating: Column) -> Column:
    """Truncate a rating to an integer. The range is checked first, so 4.7 becomes 4 and 5.5 becomes null."""
    return null_if_out_of_range(rating, RATING_RANGE).cast("int")


def floor_at_zero(count: Column) -> Column:
    """Clamp negative counts to 0, preserving nulls."""
    return F.when(count < 0, 0).otherwise(count)


def summand(count: Column | str) -> Column:
    """Replace negative and null counts with 0 for summing."""
    return F.greatest(count, F.lit(0))
