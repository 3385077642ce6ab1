"""Declarative expectations on ingested records, evaluated per day in a single pass."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    """A column constraint. ``not_null`` checks all rows; ``between`` skips nulls and may omit either bound."""

    kind: str
    column: str
    min_value: float | None = None
    max_value: float | None = None

    def __post_init__(self):
        if self.kind not in ("between", "not_null"):
            raise ValueError(f"unknown kind of expectation: {self.kind}")
        if self.kind == "between" and self.min_value is None and self.max_value is None:
            raise ValueError(f"a range on {self.column} needs a bound")

    def holds(self) -> Column:
        """Return a column that is true for passing rows, false for failing rows and null for skipped rows."""
        value = F.col(self.column)
        if self.kind == "not_null":
            return value.isNotNull()
        if self.min_value is None:
            return value <= self.max_value
        return (
            value >= self.min_value
            if self.max_value is None
            else value.between(self.min_value, self.max_value)
        )


REVIEW_SUITE = (
    Expectation("between", "rating", 1, 5),
    Expectation("not_null", "book_id"),
)


def load_suite(entries: Iterable[Mapping]) -> list[Expectation]:
    """Build a suite from config entries such as ``[{"kind": "not_null", "column": "book_id"}]``."""
    return [Expectation(**entry) for entry in entries]


def run_expectations(records: DataFrame, suite: Sequence[Expectation]) -> DataFrame:
    """Return one row per ingestion date and expectation, with the day's overall result. Redeliveries count once."""
    if not suite:
        raise ValueError("the suite has no expectations")
    suite_by_alias = {f"holds_{i}": expectation for i, expectation in enumerate(suite)}
    evaluated = records.select(
        "record_id",
        "ingestion_date",
        *(
            expectation.holds().alias(name)
            for name, expectation in suite_by_alias.items()
        ),
    ).distinct()
    outcomes = (
        F.struct(
            F.lit(expectation.kind).alias("expectation"),
            F.lit(expectation.column).alias("column_name"),
            F.count(name).alias("evaluated"),
            F.count_if(~F.col(name)).alias("unexpected"),
        )
        for name, expectation in suite_by_alias.items()
    )
    return (
        evaluated.groupBy("ingestion_date")
        .agg(F.array(*outcomes).alias("outcomes"))
        .selectExpr(
            "ingestion_date",
            "inline(outcomes)",
            "array_max(outcomes.unexpected) = 0 AS day_success",
        )
        .selectExpr(
            "* EXCEPT (day_success)",
            "try_divide(unexpected, evaluated) AS unexpected_rate",
            "unexpected = 0 AS success",
            "day_success",
        )
    )
