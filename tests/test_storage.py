"""Tests for scratch storage, partition values and versioned tables."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfmark.schemas import BIGINT, INT, STRING, struct_of
from shelfmark.session import run_concurrently
from shelfmark.sources import scratch, versioned
from shelfmark.sources.lake import LakeTable
from shelfmark.sources.published import PublishedTables
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get(scratch.CHECKPOINT_DIR_CONF) in path
        for path in materialized_df.inputFiles()
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    def input_files_exist(df) -> bool:
        return all(
            Path(path.removeprefix("file:")).exists() for path in df.inputFiles()
        )

    unscoped_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, scratch.materialize, [spark.range(1)])
        assert input_files_exist(scoped_df)
    assert input_files_exist(unscoped_df) and not input_files_exist(scoped_df)


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_free_text_partition_values_round_trip_and_support_pruning(spark, tmp_path):
    rows = list(
        enumerate(
            [
                None,
                "",
                "eng",
                "007",
                "a/b",
                "é",
                "x" * 999,
                "~other",
                "__HIVE_DEFAULT_PARTITION__",
            ]
        )
    )
    table = LakeTable(
        str(tmp_path),
        struct_of(id=INT, label=STRING),
        ("label",),
        "id",
        free_text="label",
    )
    table.write(create_df(spark, "id int, label string", rows))
    assert collect_sorted_rows(table.read(spark)) == rows
    assert re.search(
        r"PartitionFilters: \[[^]]*= eng",
        get_physical_plan(table.read(spark).filter("label = 'eng'")),
    )


def test_read_scans_only_snapshots_and_later_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "CHANGES_PER_SNAPSHOT", 3)

    def open_table() -> versioned.VersionedTable:
        return versioned.VersionedTable(
            spark, str(tmp_path), struct_of(key=INT, value=INT), "key"
        )

    for version in (8, 9, 10, 11):
        open_table().put(
            create_df(spark, "key int, value int", [(0, version), (version, version)]),
            version,
        )
    current_df = open_table().read()
    assert collect_sorted_rows(current_df) == [
        (0, 11),
        (8, 8),
        (9, 9),
        (10, 10),
        (11, 11),
    ]
    assert {"/".join(path.split("/")[-3:-1]) for path in current_df.inputFiles()} == {
        "snapshots/version=10",
        "changes/version=11",
    }
    with pytest.raises(OSError):
        open_table().commit(11)


def test_snapshots_merge_only_their_own_version_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "CHANGES_PER_SNAPSHOT", 2)
    schema = struct_of(key=INT, value=BIGINT)
    table = versioned.VersionedTable(
        spark, str(tmp_path), schema, "key", versioned.sum_of_versions
    )
    for version in range(1, 8):
        table.put(
            create_df(spark, "key int, value long", [(0, 1), (version, 1)]), version
        )
    assert collect_sorted_rows(table.read()) == [
        (0, 7),
        *((key, 1) for key in range(1, 8)),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/snapshots/version=6")
    ) == [(0, 2), (5, 1), (6, 1)]


def test_published_partitions_alternate_slots_and_become_visible_on_commit(
    spark, tmp_path
):
    table = LakeTable(
        "table", struct_of(id=INT, day=INT, label=STRING), ("day", "label"), "id"
    )
    writer = PublishedTables(spark, str(tmp_path))
    committed_rows = []
    for rows in (
        [(1, 1, "a"), (2, 2, "a")],
        [(1, 1, "b"), (2, 2, "a")],
        [(1, 1, "c")],
        [(1, 2, "d")],
    ):
        assert writer.update(
            table, create_df(spark, "id int, day int, label string", rows)
        ).rows_after == len(rows)
        assert (
            collect_sorted_rows(PublishedTables(spark, str(tmp_path)).read(table))
            == committed_rows
        )
        writer.commit()
        assert collect_sorted_rows(
            PublishedTables(spark, str(tmp_path)).read(table)
        ) == (committed_rows := rows)
