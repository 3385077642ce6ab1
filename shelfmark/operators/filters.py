"""Filter on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column | str) -> DataFrame:
    """Apply ``df.where(condition)`` without predicate pushdown.

    Spark pushes an ordinary filter below the preceding projection and inlines a column's full
    expression at every reference. For a parsed document, that means parsing it many times.
    """
    condition = F.expr(condition) if isinstance(condition, str) else condition
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
