"""Build slowly changing dimension (SCD) type 2 history from a series of snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.sources.scratch import materialize


def build_scd2_history(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD type 2 table with one row per key and consecutive run of equal ``tracked_cols`` values.

    ``df`` must have at most one row per non-null key and time. The result contains the key, ``version``,
    the tracked columns, ``valid_from`` and ``valid_to``, which is null for the current version.

    A window partitioned by key alone would put a key's entire history in one task. Instead, rows are
    range-partitioned by key and time, changes are detected within each partition, and the results
    are combined using one summary row per key and partition.
    """
    snapshots = df.select(
        key, F.col(time_col).alias("valid_from"), F.struct(*tracked_cols).alias("state")
    )
    partitioned = snapshots.repartitionByRange(key, "valid_from").withColumn(
        "piece", F.spark_partition_id()
    )
    window = Window.partitionBy(key, "piece").orderBy("valid_from")
    changes = materialize(
        partitioned.withColumn("previous", F.lag("state").over(window))
        .filter("NOT state <=> previous")
        .drop("previous")
        .withColumns(
            {
                "place": F.row_number().over(window),
                "valid_to": F.lead("valid_from").over(window),
            }
        )
    )
    return (
        changes.join(_link_partition_boundaries(changes, key), [key, "piece"])
        .filter("place > continued")
        .selectExpr(
            key,
            "int(earlier_versions + place - continued) AS version",
            "state.*",
            "valid_from",
            "coalesce(valid_to, next_start) AS valid_to",
        )
    )


def _link_partition_boundaries(changes: DataFrame, key: str) -> DataFrame:
    """Compute the version offset and the next version's start time for each partition of a key's history.

    ``continued`` is 1 if the partition's first state equals the previous partition's last state.
    """
    summaries = changes.groupBy(key, "piece").agg(
        F.min_by(F.struct("state", "valid_from", "valid_to"), "place").alias("opening"),
        F.max_by("state", "place").alias("closing"),
        F.count("*").alias("size"),
    )
    key_window = Window.partitionBy(key).orderBy("piece")
    following_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("piece"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        F.col("opening.state").eqNullSafe(F.lag("closing").over(key_window)).cast("int")
    )
    num_versions = F.col("size") - F.col("continued")
    first_version_start = F.expr(
        "if(continued = 1, opening.valid_to, opening.valid_from)"
    )
    return summaries.withColumn("continued", is_continuation).select(
        key,
        "piece",
        "continued",
        (F.sum(num_versions).over(key_window) - num_versions).alias("earlier_versions"),
        F.min(first_version_start).over(following_window).alias("next_start"),
    )
