"""Tables whose changes are staged and then published together in one atomic commit."""

import json
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.joins import filter_by_keys
from shelfmark.session import run_concurrently
from shelfmark.sources.files import FileSystem
from shelfmark.sources.lake import NULL_PARTITION_VALUE, LakeTable, create_empty_df
from shelfmark.sources.scratch import materialize

_SLOTS = (0, 1)
_WHOLE_TABLE = ""


@dataclass(frozen=True)
class ChangeStats:
    """Row counts for a table update. ``partitions`` is the number of top-level partitions changed."""

    inserted: int
    updated: int
    deleted: int
    partitions: int
    rows_after: int

    def __bool__(self) -> bool:
        return bool(self.inserted or self.updated or self.deleted)


class PublishedTables:
    """Atomically published tables, each given as a :class:`LakeTable` with a path relative to the root.

    Every top-level partition, or unpartitioned table, has one directory under ``slot=0`` and one under
    ``slot=1``. Changes are written to the inactive slot, and a manifest under ``commits/`` then records
    the active slots. Until the manifest exists, readers see a consistent snapshot of the previous tables.
    Only one writer at a time is supported. An instance sees the latest commit and its own changes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = root
        self._storage = FileSystem(spark, root)
        names = self._storage.names(f"{root}/commits")
        self._number = max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )
        self._committed = (
            self._storage.read_text(self._commit_file)
            if self._number
            else '{"tables": {}, "notes": {}}'
        )
        self._state = json.loads(self._committed)

    @property
    def notes(self) -> dict:
        """JSON-serializable job metadata that is committed with the tables."""
        return self._state["notes"]

    def read(self, table: LakeTable, partitions: Iterable | None = None) -> DataFrame:
        """Read a table or the given top-level partitions. The result is empty if it was never written."""
        manifest = self._state["tables"].get(table.path, {})
        requested = (
            manifest.keys()
            if partitions is None
            else manifest.keys() & set(map(str, partitions))
        )
        df = create_empty_df(self.spark, table.schema)
        for slot in _SLOTS:
            if slot_partitions := [
                name for name in requested if manifest[name]["slot"] == slot
            ]:
                df = df.union(
                    self._in_slot(table, slot).read(
                        self.spark, slot_partitions if table.partition_by else None
                    )
                )
        return df

    def write(self, table: LakeTable, df: DataFrame) -> None:
        """Overwrite an unpartitioned table with ``df``."""
        slot = self._free_slots(table, [_WHOLE_TABLE])[_WHOLE_TABLE]
        self._in_slot(table, slot).write(df)
        row_count = self._in_slot(table, slot).read(self.spark).count()
        self._state["tables"][table.path] = {
            _WHOLE_TABLE: {"slot": slot, "rows": row_count}
        }

    def update(
        self,
        table: LakeTable,
        df: DataFrame,
        keys: DataFrame | None = None,
        partitions: Iterable | None = None,
    ) -> ChangeStats:
        """Insert, update and delete rows to match ``df``, optionally limited to ``keys`` or ``partitions``.

        Rows are matched on the table's key, and only partitions with changes are rewritten.
        """
        existing_df = self.read(table, partitions)
        if keys is not None:
            existing_df = filter_by_keys(existing_df, keys, table.key)
        return self._apply(table, _diff_rows(table, existing_df, df, "full"))

    def upsert(self, table: LakeTable, df: DataFrame) -> ChangeStats:
        """Insert or update rows by key. Equivalent to :meth:`update` limited to the keys in ``df``."""
        return self._apply(table, _diff_rows(table, self.read(table), df, "right"))

    def commit(self) -> None:
        """Publish all staged changes atomically. No-op if nothing has changed."""
        if self._state != json.loads(self._committed):
            self._number, self._committed = self._number + 1, json.dumps(self._state)
            self._storage.create_text(self._commit_file, self._committed)

    @property
    def _commit_file(self) -> str:
        return f"{self._root}/commits/{self._number}.json"

    def _in_slot(self, table: LakeTable, slot: int) -> LakeTable:
        return replace(table, path=f"{self._root}/{table.path}/slot={slot}")

    def _free_slots(
        self, table: LakeTable, partitions: Iterable[str]
    ) -> dict[str, int]:
        committed = json.loads(self._committed)["tables"].get(table.path, {})
        return {
            name: 1 - committed[name]["slot"] if name in committed else 0
            for name in partitions
        }

    def _apply(self, table: LakeTable, diff_df: DataFrame) -> ChangeStats:
        """Apply a row-level diff by rewriting the affected partitions."""
        deltas = diff_df.selectExpr(
            "stack(2, -1, old, new IS NULL, 1, new, old IS NULL) AS (sign, row, alone)"
        )
        partition_col = (
            F.col(f"row.{table.partition_by[0]}").cast("string")
            if table.partition_by
            else F.lit(_WHOLE_TABLE)
        )
        deltas = deltas.filter("row IS NOT NULL").withColumn(
            "place", F.coalesce(partition_col, F.lit(NULL_PARTITION_VALUE))
        )
        manifest, row_counts, totals = (
            self._state["tables"].get(table.path, {}),
            {},
            Counter(),
        )
        for name, sign, is_unmatched, count in (
            deltas.groupBy("place", "sign", "alone").count().collect()
        ):
            row_counts[name] = (
                row_counts.get(name, manifest[name]["rows"] if name in manifest else 0)
                + sign * count
            )
            totals[sign, is_unmatched] += count
        slots = self._free_slots(table, row_counts)

        def write_slot(slot: int) -> None:
            target = self._in_slot(table, slot)
            partitions = [
                name for name in row_counts if row_counts[name] and slots[name] == slot
            ]
            upserts_df = deltas.filter(
                (F.col("sign") > 0) & F.col("place").isin(partitions)
            ).select("row.*")
            merged_df = (
                self.read(table, partitions)
                .join(diff_df, table.key, "left_anti")
                .unionByName(upserts_df)
            )
            if table.partition_by:
                target.replace(merged_df, partitions)
            else:
                target.write(merged_df.hint("rebalance"))

        run_concurrently(
            self.spark,
            write_slot,
            {slots[name] for name in row_counts if row_counts[name]},
        )
        manifest = manifest | {
            name: {"slot": slots[name], "rows": row_count}
            for name, row_count in row_counts.items()
        }
        self._state["tables"][table.path] = {
            name: entry for name, entry in manifest.items() if entry["rows"]
        }
        num_partitions = len(row_counts) if table.partition_by else 0
        total_rows = sum(entry["rows"] for entry in manifest.values())
        return ChangeStats(
            totals[1, True],
            totals[1, False],
            totals[-1, True],
            num_partitions,
            total_rows,
        )


def _diff_rows(
    table: LakeTable, before: DataFrame, after: DataFrame, how: str
) -> DataFrame:
    """Return each changed key with its ``old`` and ``new`` row. A missing row is null."""
    row_struct = F.struct(*table.schema.names).cast(table.schema)
    old = before.select(table.key, row_struct.alias("old"))
    new = after.select(table.key, row_struct.alias("new"))
    return materialize(old.join(new, table.key, how).filter("NOT old <=> new"))
