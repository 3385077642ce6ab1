"""Shared helpers for preparing and transforming the operators' input DataFrames."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from shelfmark.llm.arrays import text_chunks


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare documents with each other.

    Rows with a null ID are dropped. For duplicate IDs, the row with the lexicographically greatest text
    is kept. The duplicate check reads only the IDs, so no text is shuffled if they are already unique.
    """
    valid_docs = documents.where(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_docs
    window = Window.partitionBy("row.doc_id").orderBy(
        F.desc("row.text"), F.to_json("row")
    )
    ranked = valid_docs.select(F.struct("*").alias("row")).withColumn(
        "rank", F.row_number().over(window)
    )
    return ranked.where("rank = 1").select("row.*")


def transform_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    func: Callable[..., Sequence],
) -> DataFrame:
    """Replace ``input_cols`` with the result of applying ``func`` to them in size-bounded Arrow chunks.

    The first input must be a text column, whose byte size bounds the chunks. ``output_ddl`` is the schema
    of the new columns. Other columns pass through unless an output column has the same name.
    """
    output_schema = StructType.fromDDL(output_ddl)
    replaced_names = {name.lower() for name in (*input_cols, *output_schema.names)}
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in replaced_names
    ]
    # Alias the passthrough columns, because mapInArrow does not support arbitrary column names.
    aliases = [f"_passed_{index}" for index in range(len(passthrough_fields))]
    schema = StructType(
        [
            *(
                StructField(alias, field.dataType)
                for alias, field in zip(aliases, passthrough_fields)
            ),
            *output_schema,
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, input_cols[0]):
            input_arrays = chunk.columns[: len(input_cols)]
            passthrough_arrays = chunk.columns[len(input_cols) :]
            yield pa.record_batch(
                [*passthrough_arrays, *func(*input_arrays)], schema=arrow_schema
            )

    selected = df.select(
        *input_cols,
        *(
            _quoted_col(field.name).alias(alias)
            for alias, field in zip(aliases, passthrough_fields)
        ),
    )
    return selected.mapInArrow(transform_batches, schema).toDF(
        *(field.name for field in passthrough_fields), *output_schema.names
    )


def _quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in the name are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")
