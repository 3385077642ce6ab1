"""Upsert planning for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.dedup import latest_per_key


def plan_upserts(
    target: DataFrame,
    source: DataFrame,
    key: str,
    recency_cols: Sequence[str],
    tracked_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest source row per key and ``version``, labelled with its merge ``action``.

    The action is ``inserted`` for a new key, ``updated`` if the row is newer than the existing row,
    and ``ignored`` otherwise. ``previous`` holds the existing row's ``recency_cols`` and ``tracked_cols``.
    Planning multiple versions at once gives the same actions as merging them sequentially.
    """
    candidates = latest_per_key(source, [key, "version"], recency_cols)
    existing = target.select(key, *recency_cols, *tracked_cols)
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("version")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state = F.struct(*recency_cols, *tracked_cols)
    previous = F.col("previous")
    action = (
        F.when(previous.isNull(), "inserted")
        .when(state > previous, "updated")
        .otherwise("ignored")
    )
    return (
        candidates.unionByName(existing, allowMissingColumns=True)
        .withColumn("previous", F.max(state).over(preceding_window))
        .filter("version IS NOT NULL")
        .withColumn("action", action)
    )
