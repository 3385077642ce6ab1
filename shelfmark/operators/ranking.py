"""Top-k, pagination and row numbering. Every ``order`` must be a total ordering for deterministic results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.joins import broadcast_if_small
from shelfmark.sources.scratch import materialize

Order = Sequence[Column | str]

# Up to this k, Spark computes a local top-k in each task and shuffles only those rows.
SMALL_K_THRESHOLD = 1000


def top_rows(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank`` as the first column."""
    if k > SMALL_K_THRESHOLD:
        ranked = top_per_group(df, [], order, k)
    else:
        ranked = (
            df.orderBy(*order)
            .limit(k)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        )
    return ranked.select("rank", *df.columns)


def paginate(df: DataFrame, order: Order, page_size: int, page: int = 1) -> DataFrame:
    """Return one page of rows with their global ``rank`` as the first column. Pages are 1-based."""
    if page_size < 1 or page < 1:
        raise ValueError(
            f"page and page size start at 1, not at {page} and {page_size}"
        )
    return top_rows(df, order, page * page_size).filter(
        F.col("rank") > (page - 1) * page_size
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``, without shuffling a large group to one task."""
    if k > SMALL_K_THRESHOLD:
        ranked = number_rows(df, order, "rank", keys).filter(F.col("rank") <= k)
        return ranked.withColumn("rank", F.col("rank").cast("int"))
    group_window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(group_window)).filter(
        F.col("rank") <= k
    )


def number_rows(
    df: DataFrame, order: Order, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers, globally or per group, without shuffling a whole group to one task.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row
    counts of the preceding partitions. The partitions are materialized first because their bounds
    are sampled and could change on recomputation.
    """
    partitioned = df.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    position_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = materialize(partitioned.withColumns(position_columns)).withColumn(
        "_piece", F.struct(*keys, "_range")
    )
    partition_stats = indexed.groupBy("_piece").agg(
        F.min("_place").alias("first"), F.count("*").alias("size")
    )
    cumulative_window = Window.partitionBy(*(f"_piece.{key}" for key in keys)).orderBy(
        "_piece._range"
    )
    offset = F.sum("size").over(cumulative_window) - F.col("size") - F.col("first") + 1
    offsets = partition_stats.select("_piece", offset.alias("_offset"))
    # Without grouping keys there is only one offset per partition, so broadcasting is always safe.
    with_offsets = indexed.join(
        broadcast_if_small(materialize(offsets)) if keys else F.broadcast(offsets),
        "_piece",
    )
    return with_offsets.select(
        *df.columns, (F.col("_place") + F.col("_offset")).alias(output_col)
    )
