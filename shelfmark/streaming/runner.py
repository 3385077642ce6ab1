"""Helpers for starting foreachBatch streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators.joins import MAX_LISTED_KEYS
from shelfmark.session import default_setting
from shelfmark.sources.scratch import scratch_scope

POLLING_INTERVAL = "10 minutes"
# IN filters up to this size are pushed down to Parquet per value; larger ones skip pages only by min/max range.
IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"


def start_micro_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    state_root: str,
    interval: str | None,
) -> StreamingQuery:
    """Trigger a micro-batch every ``interval``, or process all available data and stop if it is None."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with scratch_scope(spark), default_setting(
            spark, IN_FILTER_THRESHOLD_CONF, str(MAX_LISTED_KEYS)
        ):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch_with_cleanup)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{state_root}/checkpoint").start()
