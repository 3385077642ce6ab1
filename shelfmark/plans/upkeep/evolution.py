"""Schema evolution for books: each daily partition stores only the columns that the API returned that day."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfmark.functions import json_values as J
from shelfmark.operators.calendar import get_ingestion_dates
from shelfmark.plans.ingestion.envelopes import explode_envelopes
from shelfmark.schemas import BIGINT, DATE, INT, STRING, struct_of
from shelfmark.sources.lake import read_evolving, replace_partitions
from shelfmark.sources.scratch import materialize

EVOLVING_FIELDS = ("image_url", "binding", "cover_url")

_FIXED_COLUMNS = ("file_id", "record_idx", "ingestion_date", "book_id")


def write_evolving_books(
    bronze_df: DataFrame, path: str, fields: Sequence[str] = EVOLVING_FIELDS
) -> None:
    """Overwrite the book partitions for the days in ``bronze_df``; other partitions keep their files and schemas.

    Each partition stores the ``fields`` present in at least one of its records. Partitions with the
    same schema are written together.
    """
    bronze_df = bronze_df.filter("entity = 'books'")
    records_df = materialize(
        explode_envelopes(bronze_df)
        .filter(J.is_object(F.col("record")))
        .withColumn("values", J.members("record", ["id", *fields]))
        .select(
            "file_id",
            "record_idx",
            "ingestion_date",
            J.as_text(F.col("values.id")).alias("book_id"),
            *(J.as_text(F.col("values")[name]).alias(name) for name in fields),
            F.array_intersect(F.lit(list(fields)), J.member_names("record")).alias(
                "sent"
            ),
        )
    )
    presence_aggs = (
        F.bool_or(F.array_contains("sent", name)).alias(name) for name in fields
    )
    presence_by_day = {
        row.ingestion_date: row
        for row in records_df.groupBy("ingestion_date").agg(*presence_aggs).collect()
    }
    days_by_schema = defaultdict(list)
    for day in get_ingestion_dates(bronze_df):
        days_by_schema[
            tuple(
                name
                for name in fields
                if day in presence_by_day and presence_by_day[day][name]
            )
        ].append(day)
    for columns, days in days_by_schema.items():
        output_df = records_df.filter(F.col("ingestion_date").isin(days)).select(
            *_FIXED_COLUMNS, *columns
        )
        replace_partitions(
            output_df.hint("rebalance", "ingestion_date"),
            path,
            ["ingestion_date"],
            days,
        )


def read_evolving_books(
    spark: SparkSession,
    path: str,
    fields: Sequence[str] = EVOLVING_FIELDS,
    file_id_type: DataType = BIGINT,
) -> DataFrame:
    """Read all partitions with a unified schema. Columns missing from a partition are null."""
    evolving_types = dict.fromkeys(fields, STRING)
    schema = struct_of(
        file_id=file_id_type,
        record_idx=INT,
        ingestion_date=DATE,
        book_id=STRING,
        **evolving_types,
    )
    return read_evolving(spark, path, schema)
