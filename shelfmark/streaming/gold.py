"""Stream Bronze files through Silver into the Gold star schema."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.times import date_id_of
from shelfmark.operators.joins import filter_by_keys
from shelfmark.plans.gold import star
from shelfmark.plans.gold.job import STAR_TABLES, register_star
from shelfmark.plans.silver.catalog import Catalog
from shelfmark.schemas import INT, struct_of
from shelfmark.session import run_concurrently
from shelfmark.sources.lake import silver_table, create_small_df
from shelfmark.sources.published import PublishedTables
from shelfmark.streaming.runner import POLLING_INTERVAL, start_micro_batches
from shelfmark.streaming.silver import update_silver


def start_gold(
    files: DataFrame,
    links: DataFrame,
    silver_root: str,
    gold_root: str,
    state_root: str,
    interval: str | None = POLLING_INTERVAL,
    bronze_root: str | None = None,
) -> StreamingQuery:
    """Incrementally update Silver and Gold to match a full rebuild, and register the star schema for SQL.

    Gold is recomputed from Silver for the ids and dates affected by each batch, and only changed
    partitions are written, so replays are idempotent. Silver has no genre hierarchy, so every genre
    is a root. ``bronze_root`` has the same meaning as in the Silver stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = update_silver(
            batch_df, batch_id, silver_root, state_root, bronze_root
        )
        _update_star(
            PublishedTables(batch_df.sparkSession, gold_root),
            silver_root,
            links,
            changes,
        )
        register_star(files.sparkSession, gold_root)

    register_star(files.sparkSession, gold_root)
    return start_micro_batches(files, process_batch, state_root, interval)


def _update_star(
    gold: PublishedTables,
    silver_root: str,
    links: DataFrame,
    changes: Mapping[str, tuple[Sequence[date], DataFrame]],
) -> None:
    catalog = Catalog.from_silver(gold.spark, silver_root)

    def update_table(name: str) -> None:
        table = STAR_TABLES[name]
        if name == "fact_book_ratings":
            dates, _ = changes["books"]
            fact_df = star.fact_book_ratings(
                Catalog.from_silver(gold.spark, silver_root, dates), links
            )
            gold.update(table, fact_df, partitions=map(date_id_of, dates))
        elif name in star.ENTITY_TABLES.values():
            [(_, changed_keys)] = (changes[entity] for entity in star.SOURCES[name])
            filtered_catalog = Catalog(
                lambda entity: filter_by_keys(
                    catalog.versions(entity), changed_keys, table.key
                ),
                catalog.recency,
            )
            gold.update(table, getattr(star, name)(filtered_catalog), keys=changed_keys)
        elif name == "dim_time":
            dates = {
                str(day)
                for entity in changes.keys() & star.SOURCES[name]
                for day in changes[entity][0]
            }
            gold.update(
                table,
                star.build_date_dimension(
                    _compute_date_bounds(gold, silver_root, dates)
                ),
            )
        else:
            gold.update(table, getattr(star, name)(catalog))

    run_concurrently(
        gold.spark,
        update_table,
        [name for name, entities in star.SOURCES.items() if changes.keys() & entities],
    )
    gold.commit()


def _compute_date_bounds(
    gold: PublishedTables, silver_root: str, changed_dates: set[str]
) -> DataFrame:
    """Return the minimum and maximum ``date`` referenced by each Silver ingestion date partition.

    The bounds are cached in the Gold commit metadata, so a batch scans only changed or uncached partitions.
    """
    spark = gold.spark
    cached_bounds = gold.notes.get("date_spans", {})
    partitions = {
        day
        for entity in star.SOURCES["dim_time"]
        for day in silver_table(silver_root, entity).partitions(spark)
    }
    bounds = {
        day: cached_bounds[day]
        for day in (partitions & cached_bounds.keys()) - changed_dates
    }
    dates_df = star.fact_dates(
        Catalog.from_silver(
            spark, silver_root, [*map(date.fromisoformat, partitions - bounds.keys())]
        )
    )
    new_bounds_df = dates_df.groupBy("ingestion_date").agg(
        F.unix_date(F.min("date")), F.unix_date(F.max("date"))
    )
    bounds = gold.notes["date_spans"] = bounds | {
        str(day): min_max for day, *min_max in new_bounds_df.collect()
    }
    bounds_df = create_small_df(
        spark,
        struct_of(day=INT),
        ([bound] for min_max in bounds.values() for bound in min_max),
    )
    return bounds_df.select(F.date_from_unix_date("day").alias("date"))
