"""A keyed, merge-on-read Parquet table that is updated by appending changed rows instead of rewriting data."""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.operators.dedup import latest_per_key
from shelfmark.operators.joins import filter_by_keys
from shelfmark.schemas import BIGINT, with_fields
from shelfmark.sources.files import FileSystem
from shelfmark.sources.lake import LakeTable, create_empty_df

CHANGES_PER_SNAPSHOT = 30


def latest_version(rows: DataFrame, key: str) -> DataFrame:
    return latest_per_key(rows, [key], ["version"]).drop("version")


def sum_of_versions(rows: DataFrame, key: str) -> DataFrame:
    """Sum deltas per key, for aggregate tables that store increments so that a merge needs no reads."""
    return rows.groupBy(key).agg(
        *(
            F.sum(name).alias(name)
            for name in rows.columns
            if name not in (key, "version")
        )
    )


class VersionedTable:
    """A table with one row per key, stored as versioned changesets.

    A merge first stages its changed rows under ``changes/version=<n>`` and then commits them by
    creating ``log/<n>.json``. Readers see only committed versions, so an interrupted merge leaves the
    table intact and is safe to retry. Only one writer at a time is supported, and version numbers
    must increase. An instance sees the commits that existed when it was created, plus its own.

    Every thirty changesets are compacted under ``snapshots/``, as are every thirty snapshots, and so
    on. Reads therefore scan few changesets, and write amplification is logarithmic.
    ``combine`` reduces multiple versions to one row per key; by default it keeps the latest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        combine: Callable[[DataFrame, str], DataFrame] = latest_version,
    ):
        self.spark = spark
        self.key = key
        self._combine = combine
        versioned_schema = with_fields(schema, version=BIGINT)
        self._changes = LakeTable(
            f"{path}/changes", versioned_schema, ("version",), key
        )
        self._snapshots = LakeTable(
            f"{path}/snapshots", versioned_schema, ("version",), key
        )
        self._log = f"{path}/log"
        self._storage = FileSystem(spark, path)
        self._entries = self._storage.names(self._log)

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        return sorted(map(int, self._logged(".json")))

    def is_committed(self, version: int) -> bool:
        return version in self.versions()

    def last_note(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        versions = self.versions()
        return (
            json.loads(self._storage.read_text(f"{self._log}/{versions[-1]}.json"))
            if versions
            else {}
        )

    def notes(self, schema: StructType) -> DataFrame:
        """Read the commit metadata, one row per commit."""
        if not self.versions():
            return create_empty_df(self.spark, schema)
        return self.spark.read.json(self._log, schema, pathGlobFilter="*.json")

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtering by ``keys`` before versions are merged."""
        return self._combined(self.versions(), keys)

    def changes(self, versions: Sequence[int]) -> DataFrame:
        """Read the rows staged under the given versions."""
        return self._changes.read(self.spark, versions)

    def stage(self, rows: DataFrame, versions: Sequence[int]) -> None:
        """Write changed rows without committing them. Expects at most one row per key and ``version``."""
        self._changes.replace(rows, versions)

    def commit(self, version: int, metadata: dict | None = None) -> None:
        """Atomically commit a staged version together with its metadata."""
        self._append(f"{version}.json", json.dumps(metadata or {}, default=str))
        versions, snapshot_span = self.versions(), 1
        while len(versions) % (snapshot_span * CHANGES_PER_SNAPSHOT) == 0:
            snapshot_span *= CHANGES_PER_SNAPSHOT
        if snapshot_span > 1:
            self._snapshots.replace(
                self._combined(versions[-snapshot_span:]).withColumn(
                    "version", F.lit(version)
                ),
                [version],
            )
            self._append(f"{versions[-snapshot_span]}-{version}.snapshot", "")

    def put(self, rows: DataFrame, version: int) -> None:
        """Stage and commit one version."""
        self.stage(rows.withColumn("version", F.lit(version)), [version])
        self.commit(version)

    def _combined(
        self, versions: Sequence[int], keys: DataFrame | None = None
    ) -> DataFrame:
        snapshot_starts = {
            int(end): int(start)
            for start, end in (name.split("-") for name in self._logged(".snapshot"))
        }
        change_versions = []
        snapshot_versions = []
        covered_from = math.inf
        for version in reversed(versions):
            if version < covered_from:
                (
                    snapshot_versions if version in snapshot_starts else change_versions
                ).append(version)
                covered_from = snapshot_starts.get(version, version)
        rows = self.changes(change_versions).unionByName(
            self._snapshots.read(self.spark, snapshot_versions)
        )
        return self._combine(
            (
                filter_by_keys(rows, keys, self.key)
                if versions and keys is not None
                else rows
            ),
            self.key,
        )

    def _logged(self, suffix: str) -> list[str]:
        return [
            name.removesuffix(suffix) for name in self._entries if name.endswith(suffix)
        ]

    def _append(self, name: str, text: str) -> None:
        self._storage.create_text(f"{self._log}/{name}", text)
        self._entries.append(name)
