"""Incrementally refresh the star schema one ingestion date at a time, without rebuilding history.

A narrow state table tracks the recency of each id's latest fetch per day, so late-arriving rows are
processed but never overwrite newer ones. The six star tables, the state table and the log are committed
atomically: an interrupted run leaves the previous day's Gold intact, and a restart repeats only the interrupted day.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.times import date_id_of
from shelfmark.operators.calendar import get_ingestion_dates
from shelfmark.operators.stacking import union_with_label
from shelfmark.plans.gold import star
from shelfmark.plans.gold.job import STAR_TABLES, register_star
from shelfmark.plans.silver.catalog import RECORD_RECENCY, Catalog
from shelfmark.schemas import (
    BIGINT,
    DATE,
    ENTITIES,
    ENTITY_KEYS,
    STRING,
    TIMESTAMP,
    struct_of,
)
from shelfmark.session import run_concurrently
from shelfmark.sources.lake import LakeTable, create_small_df
from shelfmark.sources.published import ChangeStats, PublishedTables
from shelfmark.sources.scratch import scratch_scope

REFRESH_LOG = LakeTable(
    "refresh_log",
    struct_of(
        ingestion_date=DATE,
        table_name=STRING,
        inserted=BIGINT,
        updated=BIGINT,
        row_count=BIGINT,
        changed_dates=BIGINT,
    ),
)
_RECENCY_SCHEMA = struct_of(ingestion_timestamp=TIMESTAMP, record_id=BIGINT)
_LATEST_FETCHES = LakeTable(
    "latest_fetches",
    struct_of(id=STRING, recency=_RECENCY_SCHEMA, day=DATE),
    ("day",),
    "id",
)


def refresh_gold(
    records: Mapping[str, DataFrame],
    links: DataFrame,
    gold_root: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Process the given ingestion dates (default: all unprocessed), oldest first, and return the refresh log.

    Reprocessing a day is idempotent. If new rows have arrived for it, their change counts are added
    to that day's log entry.
    """
    gold = PublishedTables(links.sparkSession, gold_root)
    if days is None:
        ingested = union_with_label(
            {entity: df.select("ingestion_date") for entity, df in records.items()},
            "entity",
        )
        days = set(get_ingestion_dates(ingested)) - set(
            get_ingestion_dates(gold.read(REFRESH_LOG))
        )
    for day in sorted(days):
        incoming = {
            entity: df.filter(F.col("ingestion_date") == day)
            for entity, df in records.items()
        }
        with scratch_scope(gold.spark):
            _log(gold, day, _apply(gold, Catalog.from_tables(incoming), links, day))
            gold.commit()
    register_star(gold.spark, gold_root)
    return gold.read(REFRESH_LOG)


def _apply(
    gold: PublishedTables, incoming: Catalog, links: DataFrame, day: date
) -> dict[str, ChangeStats]:
    fetches = {
        entity: _with_recency(incoming.current(entity), entity) for entity in ENTITIES
    }
    fetch_state = gold.read(_LATEST_FETCHES)

    def drop_stale_records(entity: str) -> DataFrame:
        existing = fetch_state.filter(F.col("id").startswith(f"{entity}/"))
        existing = existing.selectExpr(
            f"substr(id, {len(entity) + 2}) AS rival", "recency AS rival_recency"
        )
        is_stale = F.expr(f"{ENTITY_KEYS[entity]} = rival AND recency < rival_recency")
        return fetches[entity].join(existing, is_stale, "left_anti")

    latest = Catalog(drop_stale_records, RECORD_RECENCY)

    def upsert(name: str) -> ChangeStats:
        return gold.upsert(STAR_TABLES[name], getattr(star, name)(latest))

    def load_genres() -> ChangeStats:
        table = STAR_TABLES["dim_genre"]
        updates = latest.versions("genres").select("genre_id", "name", "parent_id")
        retained = (
            gold.read(table)
            .join(updates, "genre_id", "left_anti")
            .select("genre_id", "name", "parent_genre_id")
        )
        return gold.update(table, star.with_genre_hierarchy(updates.union(retained)))

    def load_dates() -> ChangeStats:
        table = STAR_TABLES["dim_time"]
        dates = star.fact_dates(incoming).select("date")
        return gold.update(
            table,
            star.build_date_dimension(dates.union(gold.read(table).select("date"))),
        )

    def load_ratings() -> ChangeStats:
        table = STAR_TABLES["fact_book_ratings"]
        partitions = [date_id_of(day)]
        snapshots = _assign_rating_ids(
            star.fact_book_ratings(incoming, links), gold.read(table, partitions)
        )
        return gold.update(table, snapshots, partitions=partitions)

    def save_state() -> ChangeStats:
        new_state = union_with_label(
            {entity: df.select("id", "recency") for entity, df in fetches.items()},
            "entity",
        )
        return gold.update(
            _LATEST_FETCHES, new_state.withColumn("day", F.lit(day)), partitions=[day]
        )

    steps = {
        "dim_genre": load_genres,
        "dim_time": load_dates,
        "fact_book_ratings": load_ratings,
        "fetches": save_state,
    }
    steps |= {name: partial(upsert, name) for name in star.ENTITY_TABLES.values()}
    changes = dict(
        zip(steps, run_concurrently(gold.spark, lambda step: step(), steps.values()))
    )
    return {name: changes[name] for name in STAR_TABLES}


def _with_recency(df: DataFrame, entity: str) -> DataFrame:
    qualified_id = F.concat(F.lit(f"{entity}/"), ENTITY_KEYS[entity])
    return df.withColumns({"id": qualified_id, "recency": F.struct(*RECORD_RECENCY)})


def _assign_rating_ids(facts: DataFrame, existing: DataFrame) -> DataFrame:
    """Preserve ``rating_id`` for a day's existing snapshot rows and assign higher ids to new rows."""
    id_offset = (
        existing.agg(
            F.max(F.pmod("rating_id", F.lit(star.RATING_IDS_PER_DAY)))
        ).first()[0]
        or 0
    )
    grain = F.struct("book_id", "author_id", "genre_id").alias("grain")
    existing_ids = existing.select(grain, F.col("rating_id").alias("stored_id"))
    rating_id = F.coalesce("stored_id", F.col("rating_id") + id_offset)
    return (
        facts.select("*", grain)
        .join(existing_ids, "grain", "left")
        .withColumn("rating_id", rating_id)
    )


def _log(gold: PublishedTables, day: date, changes: Mapping[str, ChangeStats]) -> None:
    """Add a day's change counts to the refresh log. It has only six rows per day, so it is rewritten in full."""
    entries = {
        (row.ingestion_date, row.table_name): row
        for row in gold.read(REFRESH_LOG).collect()
    }
    if any(changes.values()) or all(logged_day != day for logged_day, _ in entries):
        for name, change in changes.items():
            *_, inserted, updated, _, dates = entries.get((day, name), (0, 0, 0, 0))
            counts = (
                inserted + change.inserted,
                updated + change.updated,
                change.rows_after,
                dates + change.partitions,
            )
            entries[day, name] = day, name, *counts
        gold.write(
            REFRESH_LOG,
            create_small_df(gold.spark, REFRESH_LOG.schema, entries.values()),
        )
