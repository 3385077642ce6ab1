"""Partitioned data lake tables: balanced writes, partition overwrites and reads."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.schemas import ENTITY_KEYS, SILVER, STRING, with_fields
from shelfmark.session import run_concurrently, default_setting
from shelfmark.sources.files import FileSystem
from shelfmark.sources.scratch import materialize

SAFE_PARTITION_PATTERN = r"\A[A-Za-z0-9][\w.-]{0,63}\z"
FALLBACK_PARTITION_VALUE = "~other"
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
MIN_WRITE_TASK_SIZE = "32k"


def to_partition_value(column: Column) -> Column:
    """Return a path-safe partition value, mapping empty, overlong or unsafe strings to a shared fallback."""
    return F.when(
        ~column.rlike(SAFE_PARTITION_PATTERN), FALLBACK_PARTITION_VALUE
    ).otherwise(column)


def overwrite_writer(
    df: DataFrame, only_written_partitions: bool = False
) -> DataFrameWriter:
    """Return a writer with an explicit partition overwrite mode, independent of the session config."""
    mode = "dynamic" if only_written_partitions else "static"
    return df.write.mode("overwrite").option("partitionOverwriteMode", mode)


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which partition discovery uses one task per core instead of one per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    values: Sequence,
    file_format: str = "parquet",
) -> None:
    """Overwrite the top-level partitions in ``values`` with ``df``, leaving all others unchanged.

    A single dynamic overwrite replaces each written directory when the job finishes. That leaves stale
    directories that received no rows, such as a language that no longer occurs on a given date. The rare
    top-level partition with a stale directory is then rewritten in full.
    """
    if not values:
        return
    spark, (column, *nested_cols) = df.sparkSession, partition_by
    storage = FileSystem(spark, path)

    def list_data_files() -> set[str]:
        return set(
            storage.matching(
                f"{path}/{column}={{{','.join(map(str, values))}}}/{'*/' * len(nested_cols)}[^_.]*"
            )
        )

    old_files = list_data_files()
    overwrite_writer(df, only_written_partitions=True).partitionBy(*partition_by).save(
        path, file_format
    )

    stale_dirs = {
        file.split("/")[-2 - len(nested_cols)]
        for file in old_files and old_files & list_data_files()
    }
    stale_values = [value for value in values if f"{column}={value}" in stale_dirs]
    rewrite_df = (
        materialize(df.where(F.col(column).isin(stale_values)), [column])
        if len(stale_values) > 1
        else df
    )

    def rewrite_partition(value) -> None:
        partition_df = rewrite_df.where(F.col(column) == value)
        # Without nested columns a stale partition has no rows, and a partitioned write avoids an empty file.
        writer = overwrite_writer(
            partition_df.drop(column) if nested_cols else partition_df
        ).partitionBy(*(nested_cols or [column]))
        writer.save(f"{path}/{column}={value}", file_format)

    run_concurrently(spark, rewrite_partition, stale_values)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned Parquet table with ``df`` and read it back."""
    overwrite_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_evolving(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet partitions with differing schemas as a single table.

    Without ``schema``, the schemas of all files are merged. With it, no file footers are read up
    front, and columns missing from every partition are filled with nulls.
    """
    with batched_listing(spark):
        if schema is None:
            return spark.read.option("mergeSchema", True).parquet(path)
        if not FileSystem(spark, path).exists(path):
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_small_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, e.g. for a report."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(1)


@dataclass(frozen=True)
class LakeTable:
    """A Parquet table with a declared schema.

    ``key`` distributes a large partition across write tasks. ``free_text`` names a partition column that
    may hold arbitrary strings; values that are not path-safe are stored in an overflow column instead.
    """

    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    key: str | None = None
    free_text: str | None = None

    def write(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        writer = overwrite_writer(self._clustered(self._stored_form(df)))
        with _small_write_tasks(df.sparkSession):
            writer.partitionBy(*self.partition_by).parquet(self.path)

    def replace(self, df: DataFrame, partitions: Sequence) -> None:
        """Overwrite the given top-level partitions with ``df``."""
        with _small_write_tasks(df.sparkSession):
            replace_partitions(
                self._clustered(self._stored_form(df)),
                self.path,
                self.partition_by,
                partitions,
            )

    def partitions(self, spark: SparkSession) -> list[str]:
        """List the existing top-level partition values."""
        return FileSystem(spark, self.path).partition_values(
            self.path, self.partition_by[0]
        )

    def read(
        self, spark: SparkSession, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read the table, or the given top-level partitions without listing the rest. Empty if never written."""
        schema = (
            with_fields(self.schema, **{self._overflow: STRING})
            if self.free_text
            else self.schema
        )
        if partitions is None:
            df = read_evolving(spark, self.path, schema)
        else:
            df = self._read_partitions(
                spark, schema, {str(value) for value in partitions}
            )
        if self.free_text:
            # Use two scans instead of one CASE to preserve partition pruning on this column.
            is_fallback = F.col(self.free_text).eqNullSafe(FALLBACK_PARTITION_VALUE)
            fallback_df = df.where(is_fallback).withColumn(
                self.free_text, F.col(self._overflow)
            )
            df = df.where(~is_fallback).unionByName(fallback_df)
        return df.select(*self.schema.names)

    @property
    def _overflow(self) -> str:
        return f"other_{self.free_text}"

    def _read_partitions(
        self, spark: SparkSession, schema: StructType, requested: set[str]
    ) -> DataFrame:
        values = sorted(requested.intersection(self.partitions(spark)))
        if not values:
            return create_empty_df(spark, schema)
        partition_paths = (
            f"{self.path}/{self.partition_by[0]}={value}" for value in values
        )
        with batched_listing(spark):
            return (
                spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*partition_paths)
            )

    def _stored_form(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.names)
        if not self.free_text:
            return df
        raw = F.col(self.free_text)
        sanitized = to_partition_value(raw)
        return df.withColumns(
            {
                self.free_text: sanitized,
                self._overflow: F.when(sanitized == FALLBACK_PARTITION_VALUE, raw),
            }
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Repartition by range and sort, so small partitions get few files and large ones get many tasks."""
        if not self.partition_by:
            return df
        columns = [*self.partition_by, *([self.key] if self.key else [])]
        return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def _small_write_tasks(spark: SparkSession) -> AbstractContextManager:
    """Stop AQE from coalescing a small table into one task that writes every partition sequentially."""
    return default_setting(
        spark,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        MIN_WRITE_TASK_SIZE,
    )


def silver_table(root: str, entity: str) -> LakeTable:
    """Return an entity's Silver table, partitioned by ingestion date and, for books, by language."""
    path = f"{root}/{entity}"
    schema = SILVER[entity]
    key = ENTITY_KEYS[entity]
    if entity == "books":
        return LakeTable(
            path,
            schema,
            ("ingestion_date", "language_code"),
            key,
            free_text="language_code",
        )
    return LakeTable(path, schema, ("ingestion_date",), key)
