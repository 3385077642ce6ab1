"""Warehouse pipelines in which each stage reads the previous stage's stored output."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.operators.calendar import get_ingestion_dates
from shelfmark.operators.stacking import full_outer_join_all, union_with_label
from shelfmark.plans.gold.job import publish
from shelfmark.plans.ingestion.job import validate_responses, land_valid_runs, read_runs
from shelfmark.plans.silver.catalog import Catalog
from shelfmark.plans.silver.job import write_silver_tables
from shelfmark.schemas import (
    BIGINT,
    DOUBLE,
    ENTITIES,
    ENTITY_KEYS,
    SILVER,
    STRING,
    struct_of,
)
from shelfmark.session import run_concurrently
from shelfmark.sources.bronze import read_bronze
from shelfmark.sources.files import FileSystem
from shelfmark.sources.lake import LakeTable, silver_table
from shelfmark.sources.published import PublishedTables

WAREHOUSE_ENTITIES = ("books", "reviews")
ANALYTICS_TABLE = "book_review_summary"
ANALYTICS = LakeTable(
    ANALYTICS_TABLE,
    struct_of(
        book_id=STRING,
        title=STRING,
        language_code=STRING,
        average_rating=DOUBLE,
        review_count=BIGINT,
        rated_reviews=BIGINT,
        mean_stars=DOUBLE,
    ),
)


@dataclass(frozen=True)
class LakePaths:
    """Root paths of the Bronze, Silver and Gold layers."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> Self:
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold")


def current_table(entity: str) -> LakeTable:
    """Define the Gold table that holds the latest Silver row per id.

    ``processing_timestamp`` is excluded because it would change on every rerun.
    """
    schema = StructType(
        [field for field in SILVER[entity] if field.name != "processing_timestamp"]
    )
    return LakeTable(f"gold_{entity}", schema, ("ingestion_date",), ENTITY_KEYS[entity])


def refresh_warehouse(
    files: DataFrame,
    lake: LakePaths,
    refresh_id: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Refresh Silver, Gold and the SQL views from Bronze files, then build the per-book analytics table.

    Each completed stage writes a marker under ``refresh_id``, and a failure stops the pipeline. Rerunning
    with the same id resumes from the failed stage; a new id reruns every stage.
    """
    spark = files.sparkSession
    storage = FileSystem(spark, lake.gold)

    def build_silver() -> None:
        write_silver_tables(
            files,
            lake.silver,
            WAREHOUSE_ENTITIES,
            get_ingestion_dates(files) if days is None else days,
        )

    def build_analytics() -> None:
        summary = book_review_summary(
            spark.table("gold_books"), spark.table("gold_reviews")
        )
        publish(summary, lake.gold, ANALYTICS_TABLE)

    def run_once(stage: str, action: Callable[[], None]) -> None:
        marker_path = f"{lake.gold}/_refreshes/{refresh_id}/{stage}"
        if not storage.exists(marker_path):
            action()
            storage.create_text(marker_path, "")

    run_once("silver", build_silver)
    run_once("gold", lambda: write_current_tables(spark, lake, WAREHOUSE_ENTITIES))
    # Temp views are session-scoped, so a resumed refresh must register them again.
    register_current_tables(spark, lake, WAREHOUSE_ENTITIES)
    run_once("analytics", build_analytics)
    return PublishedTables(spark, lake.gold).read(ANALYTICS)


def write_current_tables(
    spark: SparkSession, lake: LakePaths, entities: Iterable[str]
) -> None:
    catalog = Catalog.from_silver(spark, lake.silver)
    gold = PublishedTables(spark, lake.gold)
    run_concurrently(
        spark,
        lambda entity: gold.update(current_table(entity), catalog.current(entity)),
        entities,
    )
    gold.commit()


def register_current_tables(
    spark: SparkSession, lake: LakePaths, entities: Iterable[str]
) -> None:
    """Register each entity's current Gold table as a temp view named ``gold_<entity>``."""
    gold = PublishedTables(spark, lake.gold)
    for entity in entities:
        gold.read(current_table(entity)).createOrReplaceTempView(f"gold_{entity}")


def book_review_summary(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return every book with its review count, rated review count and mean rating."""
    review_stats = reviews.groupBy("book_id").agg(
        F.count("*").alias("review_count"),
        F.count("rating").alias("rated_reviews"),
        F.avg("rating").alias("mean_stars"),
    )
    book_attributes = books.select(
        "book_id", "title", "language_code", "average_rating"
    )
    return book_attributes.join(review_stats, "book_id", "left").fillna(
        0, ["review_count", "rated_reviews"]
    )


def run_end_to_end(responses: DataFrame, lake: LakePaths) -> DataFrame:
    """Validate saved responses, load them through Bronze, Silver and Gold, and report row counts per stage.

    Per entity, ``fetched`` and ``invalid`` come from the responses. The other counts are read from storage:
    Bronze for these runs, Silver for their ingestion dates, and Gold in full.
    """
    spark = responses.sparkSession
    validated = validate_responses(responses)
    _, runs = land_valid_runs(validated, lake.bronze)
    days = get_ingestion_dates(runs)
    write_silver_tables(
        read_bronze(spark, lake.bronze, days=days), lake.silver, ENTITIES, days
    )
    write_current_tables(spark, lake, ENTITIES)

    fetched = validated.groupBy("entity").agg(
        F.count("record_idx").alias("fetched"),
        F.count_if(F.size("violations") > 0).alias("invalid"),
    )
    bronze = (
        read_runs(spark, lake.bronze, runs)
        .groupBy("entity")
        .agg(
            F.count("*").alias("bronze_records"),
            F.max("fetched_at").alias("last_update"),
        )
    )
    silver = _count_rows(
        {e: silver_table(lake.silver, e).read(spark, days) for e in ENTITIES},
        "silver_rows",
    )
    gold = _count_rows(
        {e: PublishedTables(spark, lake.gold).read(current_table(e)) for e in ENTITIES},
        "gold_rows",
    )
    return (
        full_outer_join_all([fetched, bronze, silver, gold], ["entity"])
        .filter(F.col("entity").isin(*ENTITIES))
        .fillna(0)
        .select(
            "entity",
            "fetched",
            "invalid",
            "bronze_records",
            "silver_rows",
            "gold_rows",
            "last_update",
        )
    )


def _count_rows(tables: dict[str, DataFrame], name: str) -> DataFrame:
    return union_with_label(
        {entity: df.agg(F.count("*").alias(name)) for entity, df in tables.items()},
        "entity",
    )
