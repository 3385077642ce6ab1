"""Quality checks that a daily Silver partition must pass before promotion to Gold."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from fractions import Fraction
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.stacking import union_with_label
from shelfmark.schemas import ENTITIES
from shelfmark.sources.lake import silver_table


@dataclass(frozen=True)
class RowCheck:
    """Fails if the fraction of rows across ``entities`` matching the SQL predicate ``offends`` exceeds ``limit``."""

    name: str
    entities: Sequence[str]
    offends: str
    limit: float = 0.1


ROW_CHECKS = (
    RowCheck("rating", ["reviews"], "rating IS NULL"),
    RowCheck("book_id", ["reviews"], "book_id IS NULL"),
    RowCheck("isbn", ["books"], "is_valid_isbn IS NOT TRUE"),
    RowCheck(
        "freshness",
        ["books", "authors", "reviews"],
        "(unix_seconds(ingestion_timestamp) >= 86400L * unix_date(ingestion_date)) IS NOT TRUE",
    ),
)


@dataclass(frozen=True)
class QualityGate:
    """Runs row-level checks and a volume check.

    The ``volume`` check fails if any entity's row count is at most ``least_volume`` times the previous day's.
    """

    least_volume: float = 0.1
    checks: Sequence[RowCheck] = ROW_CHECKS

    @classmethod
    def from_settings(cls, settings: Mapping) -> Self:
        """Build a gate from parsed JSON keyed by field name. Omitted fields use their defaults."""
        checks = (
            [RowCheck(**check) for check in settings["checks"]]
            if "checks" in settings
            else ROW_CHECKS
        )
        return cls(**{**settings, "checks": checks})

    def failed_checks(
        self, spark: SparkSession, silver_root: str, day: date
    ) -> list[str]:
        """Run all checks on the Silver data for ``day`` in one scan and return the names of those that fail."""
        prev_day = day - timedelta(days=1)
        flagged = {}
        for entity in ENTITIES:
            flags = (
                F.expr(check.offends if entity in check.entities else "false")
                for check in self.checks
            )
            df = silver_table(silver_root, entity).read(spark, [prev_day, day])
            flagged[entity] = df.select(
                "ingestion_date",
                F.array(*flags).cast("array<boolean>").alias("offends"),
            )
        agg_exprs = (F.count_if(F.col("offends")[i]) for i in range(len(self.checks)))
        counts, violations = Counter(), Counter()
        totals = (
            union_with_label(flagged, "entity")
            .groupBy("entity", "ingestion_date")
            .agg(F.count("*"), *agg_exprs)
        )
        for entity, ingestion_date, row_count, *violation_counts in totals.collect():
            counts[entity, ingestion_date] = row_count
            violations.update(
                dict(enumerate(violation_counts)) if ingestion_date == day else {}
            )

        low_volume = any(
            counts[e, day]
            <= _to_exact_fraction(self.least_volume) * counts[e, prev_day]
            for e in ENTITIES
        )
        return ["volume"] * low_volume + [
            check.name
            for i, check in enumerate(self.checks)
            if violations[i]
            > _to_exact_fraction(check.limit)
            * sum(counts[entity, day] for entity in check.entities)
        ]


def _to_exact_fraction(ratio: float) -> Fraction:
    """Convert a ratio via its decimal string so that floating-point error cannot affect threshold comparisons."""
    return Fraction(str(ratio))
