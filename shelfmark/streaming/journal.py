"""A journal of a stream's processed rows, partitioned by date so that a batch reads only the affected dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.sources.lake import LakeTable, overwrite_writer


def write_journal_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    dates: Sequence[date],
    date_col: str = "ingestion_date",
) -> DataFrame:
    """Write a batch to the journal and return all journal rows for ``dates``, with their ``batch`` column.

    The write is idempotent: a replayed batch overwrites its own partitions instead of adding duplicates.
    """
    batch_df = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
    partition_cols = (date_col, "batch")
    writer = overwrite_writer(
        batch_df.hint("rebalance", date_col), only_written_partitions=True
    )
    writer.partitionBy(*partition_cols).parquet(path)
    return LakeTable(path, batch_df.schema, partition_cols).read(df.sparkSession, dates)
