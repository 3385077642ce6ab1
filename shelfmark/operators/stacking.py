"""Unions and joins across multiple DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.dedup import min_per_key


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames by name, prepending ``label_col`` to identify each row's source."""
    labelled = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def full_outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join the DataFrames in one shuffle. They must be unique on ``keys`` and share no other columns."""
    return min_per_key(
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs), keys
    )
