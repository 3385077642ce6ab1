"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfmark.session import default_setting
from shelfmark.sources.files import FileSystem

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Each Arrow batch sent to Python has several copies in off-heap memory.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_SIZE = "4m"

_session_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the SQL warehouse in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
    )


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage.

    Its contents are deleted when the application or the enclosing :func:`scratch_scope` exits.
    """
    return f"{_scope.get() or _get_session_dir(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so they do not accumulate in a streaming job."""
    session_dir = _get_session_dir(spark)
    with FileSystem(spark, session_dir).temporary_folder(
        session_dir, "scope"
    ) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Storing it as Parquet gives downstream steps column pruning and accurate size statistics. Upstream
    shuffle files are no longer needed and are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = new_folder(rows.sparkSession, "step")
    with default_setting(spark, SHUFFLE_CLEANUP_CONF, "true"), default_setting(
        spark, ARROW_BATCH_BYTES_CONF, SMALL_BATCH_SIZE
    ):
        rows.write.partitionBy(*partition_by).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    return materialized_df.select(*rows.columns) if partition_by else materialized_df


def _get_session_dir(spark: SparkSession) -> str:
    parent = get_checkpoint_dir(spark)
    if parent not in _session_folders:
        _session_folders[parent] = FileSystem(spark, parent).create_session_folder(
            parent, "shelfmark"
        )
    return _session_folders[parent]
