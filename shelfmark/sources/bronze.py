"""The Bronze layer: one JSON envelope per file, at ``ingestion_date=<date>/<entity>/<run time>[_<n>].json``.

Readers return *Bronze files*, one row per file. ``file_name`` is the path below the entity's folder.
``file_id`` is that path with its number padded, so that ids sort in landing order: by run time, and
then ``_2`` before ``_10``. Files are listed and written in tasks, so no list of them is ever collected.
"""

import json
import re
from collections.abc import Iterable, Iterator
from datetime import date
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.schemas import DATE, ENTITIES, STRING, struct_of
from shelfmark.sources.files import FileSystem
from shelfmark.sources.lake import batched_listing, create_empty_df
from shelfmark.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from shelfmark.sources.task_files import TaskFolder

BRONZE_FILE_SCHEMA = struct_of(
    file_id=STRING, ingestion_date=DATE, entity=STRING, file_name=STRING, content=STRING
)
# File streams do not detect overwritten files, so a new marker file with this suffix signals the change.
REPLACEMENT_MARKER_SUFFIX = ".replaced"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_PATH_PATTERN = r".*/ingestion_date=([^/]+)/([^/]+)/(?:run=)?(.+)"
_RUN_FILE_PATTERN = r"^(\d+_\d{6}(?:\.\d+)?)(?:_\d+)?\.json$"
_VISIBLE_ENVELOPE_PATTERN = r"(?:[^_./][^/]*/)*[^_./][^/]*\.(?:json|txt)"
_NUMBERED_FILE_PATTERN = r"^(.*_\d{6}(?:\.\d+)?_)(\d{1,20})(\.\w+)$"


def list_bronze_days(spark: SparkSession, root: str) -> list[date]:
    return [
        date.fromisoformat(day)
        for day in FileSystem(spark, root).partition_values(root, "ingestion_date")
    ]


def extract_run_time(file_name: Column | str) -> Column:
    """Extract the run timestamp from an envelope's file name."""
    return F.regexp_extract(file_name, _RUN_FILE_PATTERN, 1)


def read_bronze(
    spark: SparkSession,
    root: str,
    entities: Iterable[str] = ENTITIES,
    days: Iterable[date] | None = None,
    with_empty_files: bool = False,
) -> DataFrame:
    """Read Bronze files, pretty-printed or not, for the given entities and days. Other directories are not listed.

    Spark's scans skip zero-byte files. Set ``with_empty_files`` for audits that must count them.
    """
    fs, entities = FileSystem(spark, root), tuple(entities)
    days = list_bronze_days(spark, root) if days is None else days
    folders = [f"ingestion_date={day}/{entity}" for day in days for entity in entities]
    folders = [folder for folder in folders if fs.exists(f"{root}/{folder}")]
    if not folders:
        return create_empty_df(spark, BRONZE_FILE_SCHEMA)
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{json,txt}"}
    with batched_listing(spark):
        raw_df = spark.read.load(
            [f"{root}/{folder}" for folder in folders],
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            **options,
        )
    files_df = _with_location(raw_df)
    return _as_bronze_files(
        files_df.union(_list_empty_files(spark, fs.uri(root), folders))
        if with_empty_files
        else files_df
    )


def stream_bronze(
    spark: SparkSession, root: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream Bronze files and replacement markers for all days and entities, regardless of file age."""
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*{{.json,.txt,{REPLACEMENT_MARKER_SUFFIX}}}",
        **UNLIMITED_FILE_AGE_OPTIONS,
    }
    options |= {"maxFilesPerTrigger": files_per_batch, "ignoreMissingFiles": True}
    raw_df = spark.readStream.load(
        f"{root}/ingestion_date=*", "binaryFile", _BINARY_FILE_SCHEMA, **options
    )
    return _as_bronze_files(_with_location(raw_df))


def write_bronze(envelopes_df: DataFrame, root: str, runs_df: DataFrame) -> None:
    """Overwrite the given runs in Bronze with these envelopes, leaving other runs unchanged.

    ``runs_df`` has ``ingestion_date`` and ``run``; ``envelopes_df`` also has ``entity``, ``part`` and ``envelope``.
    A run without envelopes creates no files. Files are never deleted: stale files from an earlier attempt
    are overwritten with an empty envelope as a tombstone. Each overwritten file gets a replacement marker
    containing its name. Envelope file names are deterministic, so a retried task writes the same files.
    """
    uri = FileSystem(envelopes_df.sparkSession, root).uri(root)
    join_keys = ["folder", "run", "name"]
    folder_col = F.format_string(
        "ingestion_date=%s/%s", F.col("ingestion_date").cast("string"), "entity"
    ).alias("folder")
    name_col = F.concat(
        F.concat_ws("_", "run", F.nullif("part", F.lit(0))), F.lit(".json")
    ).alias("name")

    def list_existing_files(group: pa.Table) -> pa.Table:
        folder = group["folder"][0].as_py()
        run_ids = set(group["run"].to_pylist())
        matches = (
            re.match(_RUN_FILE_PATTERN, file_name)
            for file_name in TaskFolder(uri).sizes(folder)
        )
        existing_files = [
            dict(zip(join_keys, (folder, match[1], match[0])))
            for match in matches
            if match and match[1] in run_ids
        ]
        return pa.Table.from_pylist(
            existing_files, pa.schema(dict.fromkeys(join_keys, pa.string()))
        )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bronze_folder = TaskFolder(uri)
        for batch in batches:
            for file in batch.to_pylist():
                path = f"{file['folder']}/{file['name']}"
                tombstone_metadata = {
                    "record_count": 0,
                    "data_type": file["folder"].rpartition("/")[2],
                    "withdrawn": True,
                }
                bronze_folder.put(
                    path,
                    file["envelope"]
                    or json.dumps({"metadata": tombstone_metadata, "data": []}),
                )
                if file["landed"]:
                    bronze_folder.put(
                        f"{path}.{uuid4().hex}{REPLACEMENT_MARKER_SUFFIX}", file["name"]
                    )
            yield pa.record_batch({"files": [len(batch)]})

    run_folders_df = runs_df.withColumn(
        "entity", F.explode(F.lit(list(ENTITIES)))
    ).select(folder_col, "run")
    existing_df = run_folders_df.groupBy("folder").applyInArrow(
        list_existing_files, "folder string, run string, name string"
    )
    files_df = envelopes_df.select(
        folder_col, "run", name_col, "envelope", F.lit(False).alias("landed")
    )
    # A first attempt has no existing files, so skip the join to avoid shuffling the envelopes again.
    if not existing_df.isEmpty():
        files_df = files_df.drop("landed").join(
            existing_df.withColumn("landed", F.lit(True)), join_keys, "full"
        )
    files_df.mapInArrow(write_files, "files long").write.format("noop").mode(
        "append"
    ).save()


def _list_empty_files(spark: SparkSession, uri: str, folders: list[str]) -> DataFrame:
    def list_empty_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            folders[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            sizes = TaskFolder(uri).sizes(folder).items()
            empty_paths = [
                f"/{folder}/{name}"
                for name, size in sizes
                if not size and re.fullmatch(_VISIBLE_ENVELOPE_PATTERN, name)
            ]
            yield pa.record_batch({"location": pa.array(empty_paths, pa.string())})

    return (
        spark.range(len(folders))
        .mapInArrow(list_empty_paths, "location string")
        .withColumn("content", F.lit(b""))
    )


def _with_location(raw_df: DataFrame) -> DataFrame:
    # Filters on the metadata column prune files before they are opened.
    return raw_df.select(F.col("_metadata.file_path").alias("location"), "content")


def _as_bronze_files(files_df: DataFrame) -> DataFrame:
    day, entity, file_name = (
        F.regexp_extract("location", _PATH_PATTERN, group) for group in (1, 2, 3)
    )
    stem, part_number, extension = (
        F.regexp_extract(file_name, _NUMBERED_FILE_PATTERN, group)
        for group in (1, 2, 3)
    )
    return files_df.select(
        F.when(part_number == "", file_name)
        .otherwise(F.concat(stem, F.lpad(part_number, 20, "0"), extension))
        .alias("file_id"),
        day.try_cast("date").alias("ingestion_date"),
        entity.alias("entity"),
        file_name.alias("file_name"),
        F.col("content").cast("string"),
    )
