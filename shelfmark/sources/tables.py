"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory in the data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfmark.schemas import ENTITIES, RECORD_TABLES, TABLES
from shelfmark.sources.files import FileSystem

BYTES_PER_BATCH = 256 * 2**30
# By default, a file stream silently skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_records(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read an entity's raw records, which are typed but not cleaned or deduplicated."""
    return read_table(spark, data_dir, RECORD_TABLES[entity])


def read_record_tables(
    spark: SparkSession, data_dir: str, entities: Iterable[str] = ENTITIES
) -> dict[str, DataFrame]:
    """Read the raw records of several entities, keyed by entity."""
    return {entity: read_records(spark, data_dir, entity) for entity in entities}


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved HTTP responses from the book API."""
    return repartition_for_parsing(
        read_table(spark, data_dir, "api_responses"), "response_id"
    )


def read_bronze_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Bronze files archived as table rows, with the same schema as a Bronze directory read."""
    return repartition_for_parsing(
        read_table(spark, data_dir, "bronze_files"), "file_id"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table, optionally partitioned by ingestion date, as a Parquet file stream."""
    schema = TABLES[name]
    path = f"{data_dir}/{name}.parquet"
    # Spark returns partition columns last, even if the first partition appears after the stream has started.
    read_schema = StructType(
        sorted(schema, key=lambda field: field.name == "ingestion_date")
    )
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    if FileSystem(spark, path).is_file(path):
        # A file stream only accepts a single file as a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    return spark.readStream.load(
        path, "parquet", read_schema, **rate_limit, **UNLIMITED_FILE_AGE_OPTIONS
    ).select(*schema.names)


def repartition_for_parsing(df: DataFrame, key: str) -> DataFrame:
    """Repartition JSON documents by ``key`` if too few input splits would leave cores idle during parsing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )
