"""The cleaned catalog used as the source for all analytics."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.dedup import latest_per_key
from shelfmark.plans.silver.cleaning import CLEANERS
from shelfmark.schemas import ENTITIES, ENTITY_KEYS
from shelfmark.sources.lake import silver_table
from shelfmark.sources.tables import read_records, read_table

# Deduplication keeps the latest ingestion timestamp per id, breaking ties by arrival order (record_id).
RECORD_RECENCY = ("ingestion_timestamp", "record_id")
SILVER_RECENCY = ("ingestion_timestamp", "ingestion_date")


class Catalog:
    """Provides books, authors, reviews and genres as lazy DataFrames with the Silver schema.

    An id can be ingested many times. :meth:`versions` returns every version and :meth:`current` the
    latest, even if an older one has better data. Cleaning runs before deduplication so that, for
    example, a report on review lengths shuffles only the lengths rather than the full text.
    """

    def __init__(self, versions: Callable[[str], DataFrame], recency: Sequence[str]):
        self.versions = versions
        self.recency = recency

    @classmethod
    def from_records(cls, spark: SparkSession, data_dir: str) -> Self:
        """Build a catalog from the ingested record tables in a data directory."""
        return cls(
            lambda entity: CLEANERS[entity](read_records(spark, data_dir, entity)),
            RECORD_RECENCY,
        )

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> Self:
        """Build a catalog from DataFrames of ingested records, keyed by entity."""
        return cls(lambda entity: CLEANERS[entity](tables[entity]), RECORD_RECENCY)

    @classmethod
    def from_silver(
        cls,
        spark: SparkSession,
        root: str,
        days: Sequence[date] | None = None,
        genre_parents: DataFrame | None = None,
    ) -> Self:
        """Build a catalog from a Silver directory, optionally limited to the given ingestion dates.

        Silver has no genre hierarchy. ``genre_parents`` supplies one ``parent_id`` per ``genre_id``.
        """

        def read_versions(entity: str) -> DataFrame:
            df = silver_table(root, entity).read(spark, days)
            if entity != "genres":
                return df
            df = df.withColumn("ingestion_timestamp", F.lit(None).cast("timestamp"))
            if genre_parents is None:
                return df.withColumn("parent_id", F.lit(None).cast("string"))
            return df.join(
                genre_parents.select("genre_id", "parent_id"), "genre_id", "left"
            )

        return cls(read_versions, SILVER_RECENCY)

    def current(self, entity: str) -> DataFrame:
        """Return the latest version of each non-null id across all ingestion dates."""
        return self._latest(entity)

    def daily(self, entity: str) -> DataFrame:
        """Return the latest version of each non-null id per ingestion date."""
        return self._latest(entity, "ingestion_date")

    def register_views(self, entities: Iterable[str] = ENTITIES) -> None:
        """Register each entity's current rows as a temp view named ``silver_<entity>``."""
        for entity in entities:
            self.current(entity).createOrReplaceTempView(f"silver_{entity}")

    def _latest(self, entity: str, *extra_keys: str) -> DataFrame:
        key = ENTITY_KEYS[entity]
        return latest_per_key(
            self.versions(entity).filter(f"{key} IS NOT NULL"),
            [key, *extra_keys],
            self.recency,
        )


def current(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Load an entity's current, cleaned rows from a data directory."""
    return Catalog.from_records(spark, data_dir).current(entity)


def latest_records(records: DataFrame) -> DataFrame:
    """Return the latest ingested record for each non-null id, without cleaning it."""
    return latest_per_key(records.filter("id IS NOT NULL"), ["id"], RECORD_RECENCY)


def distinct_links(book_genres: DataFrame) -> DataFrame:
    """Return the distinct book-genre pairs in which both ids are non-null."""
    return (
        book_genres.select("book_id", "genre_id")
        .filter("book_id IS NOT NULL AND genre_id IS NOT NULL")
        .distinct()
    )


def genre_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct book-genre pairs from a data directory."""
    return distinct_links(read_table(spark, data_dir, "book_genres"))


def explode_authors(books: DataFrame, keep_uncredited: bool = False) -> DataFrame:
    """Explode each book into one row per distinct non-null ``author_id``."""
    explode = F.explode_outer if keep_uncredited else F.explode
    return books.withColumn(
        "author_id", explode(F.expr("array_except(author_ids, array(string(NULL)))"))
    )
