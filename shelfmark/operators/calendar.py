"""Helpers for finding the dates a table covers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_ingestion_dates(df: DataFrame) -> list[date]:
    """Return the distinct ``ingestion_date`` values in ascending order."""
    return sorted(day for (day,) in df.select("ingestion_date").distinct().collect())


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day from the minimum to the maximum of ``date_col``, including days with no data."""
    days = F.sequence(F.unix_date(F.min(date_col)), F.unix_date(F.max(date_col)))
    return df.agg(F.explode(days).alias("day")).select(
        F.date_from_unix_date("day").alias(date_col)
    )
