"""Tests for embedding columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.schemas import EMBEDDING_SIZE


def is_valid_vector(vector: Column | str, size: int = EMBEDDING_SIZE) -> Column:
    """Whether a vector has a direction: the right size, every element finite, and not all zero."""
    # NaN counts as the greatest number, and a search that meets a null element gives null.
    magnitude = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_gaps = F.array_contains(vector, F.lit(float("nan")).cast("float"))
    return (
        (F.array_size(vector) == size)
        & ~has_gaps
        & (magnitude > 0)
        & (magnitude < float("inf"))
    )
