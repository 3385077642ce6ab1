"""Write Gold tables, register them as temp views and check their referential integrity."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.times import date_id_of
from shelfmark.operators.stacking import union_with_label
from shelfmark.plans.gold import star
from shelfmark.plans.silver.catalog import Catalog
from shelfmark.schemas import STAR
from shelfmark.session import run_concurrently
from shelfmark.sources.lake import LakeTable
from shelfmark.sources.published import PublishedTables

# Maps each foreign key to its dimension table and the report column that counts orphaned rows.
FOREIGN_KEYS = {
    "book_id": ("dim_book", "unknown_books"),
    "author_id": ("dim_author", "unknown_authors"),
    "genre_id": ("dim_genre", "unknown_genres"),
    "date_id": ("dim_time", "unknown_dates"),
}
FACT_LAYOUTS = {
    "fact_book_ratings": {
        "partition_by": ("date_id", "genre_id"),
        "key": "rating_id",
        "free_text": "genre_id",
    },
    "fact_reviews": {"partition_by": ("date_id",), "key": "review_id"},
}
STAR_TABLES = {
    name: LakeTable(name, schema, **FACT_LAYOUTS.get(name, {"key": schema.names[0]}))
    for name, schema in STAR.items()
}


def run_gold(
    catalog: Catalog,
    links: DataFrame,
    gold_root: str,
    snapshot_days: Sequence[date] | None = None,
) -> DataFrame:
    """Rebuild the four dimensions and two fact tables, register their views and return a reconciliation report.

    If ``snapshot_days`` is given, rating snapshots are recomputed only for those days. Unchanged partitions
    are not rewritten, and readers see the previous version until all six tables are committed.
    """
    spark = links.sparkSession
    gold = PublishedTables(links.sparkSession, gold_root)
    snapshot_date_ids = (
        None if snapshot_days is None else [date_id_of(day) for day in snapshot_days]
    )
    builders = {
        "fact_book_ratings": lambda: star.fact_book_ratings(
            catalog, links, snapshot_days
        ),
        "dim_genre": lambda: star.dim_genre(catalog),
        "fact_reviews": lambda: star.fact_reviews(catalog),
        "dim_book": lambda: star.dim_book(catalog),
        "dim_author": lambda: star.dim_author(catalog),
        "dim_time": lambda: star.dim_time(catalog),
    }

    def build_table(name: str) -> None:
        partitions = snapshot_date_ids if name == "fact_book_ratings" else None
        gold.update(STAR_TABLES[name], builders[name](), partitions=partitions)

    run_concurrently(spark, build_table, builders)
    gold.commit()
    return reconcile(register_star(spark, gold_root))


def register_star(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    """Register the published star schema tables as temp views and return them by name."""
    gold = PublishedTables(spark, gold_root)
    tables = {name: gold.read(table) for name, table in STAR_TABLES.items()}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def reconcile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each table's row count and the number of orphaned rows per foreign key."""
    dimension_keys = {
        key: tables[dimension].selectExpr(f"string({key}) AS value", "true AS known")
        for key, (dimension, _) in FOREIGN_KEYS.items()
    }
    valid_keys = union_with_label(dimension_keys, "key")
    dim_aggs = [
        F.count("*").alias("row_count"),
        *(F.lit(0).alias(column) for _, column in FOREIGN_KEYS.values()),
    ]
    reports = {
        name: (
            _reconcile_fact(df, valid_keys)
            if name in FACT_LAYOUTS
            else df.agg(*dim_aggs)
        )
        for name, df in tables.items()
    }
    return union_with_label(reports, "table_name")


def publish(df: DataFrame, gold_root: str, name: str) -> DataFrame:
    """Write a DataFrame as a Gold table, register it as a temp view and return the published rows."""
    gold = PublishedTables(df.sparkSession, gold_root)
    table = LakeTable(name, df.schema)
    gold.write(table, df)
    gold.commit()
    published = gold.read(table)
    published.createOrReplaceTempView(name)
    return published


def _reconcile_fact(fact: DataFrame, valid_keys: DataFrame) -> DataFrame:
    """Count total and orphaned rows in one scan, aggregating by key value before joining to the dimensions."""
    keys = [key for key in FOREIGN_KEYS if key in fact.columns]
    string_keys = fact.select(*(F.col(key).cast("string") for key in keys))
    key_counts = (
        string_keys.unpivot([], keys, "key", "value").groupBy("key", "value").count()
    )
    is_orphan = F.expr("value IS NOT NULL AND known IS NULL")

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    return key_counts.join(valid_keys, ["key", "value"], "left").agg(
        count_where(F.col("key") == keys[0]).alias("row_count"),
        *(
            count_where((F.col("key") == key) & is_orphan).alias(column)
            for key, (_, column) in FOREIGN_KEYS.items()
        ),
    )
