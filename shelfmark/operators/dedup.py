"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, by ``order_cols`` descending with nulls last. Null keys form a group.

    Spark plans this pattern with a partial limit before the shuffle, so each task shuffles at most one
    row per key regardless of skew, and only the columns that are used downstream.
    """
    latest_first = Window.partitionBy(*keys).orderBy(
        *map(F.desc_nulls_last, order_cols)
    )
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def min_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each non-key column's minimum non-null value per key, as a deterministic ``dropDuplicates``."""
    return df.groupBy(*keys).agg(
        *(F.min(name).alias(name) for name in df.columns if name not in keys)
    )


def find_duplicates(df: DataFrame, keys: Sequence[str], source_col: str) -> DataFrame:
    """Return duplicate keys with their ``extra_count`` and the number of distinct ``sources`` they appear in."""
    source_counts = df.groupBy(*keys, source_col).count()
    key_counts = source_counts.groupBy(*keys).agg(
        (F.sum("count") - 1).alias("extra_count"), F.count("*").alias("sources")
    )
    return key_counts.filter("extra_count > 0")
