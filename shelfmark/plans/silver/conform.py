"""Conform raw JSON records to their entity's declared schema."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType

from shelfmark.functions import json_values as J
from shelfmark.schemas import DOUBLE, ENTITY_FIELDS, STRING, TIMESTAMP

_CONVERTERS = {STRING: J.as_scalar_text, DOUBLE: J.as_double, TIMESTAMP: J.as_instant}


def conform(records: DataFrame, entity: str) -> DataFrame:
    """Replace ``record`` with typed columns matching the schema of the entity's ingested records table.

    Missing, uncastable and overflowing values become null, as do arrays and objects in string fields.
    Numeric strings are cast, and integer columns truncate decimals. Undeclared fields remain only in Bronze.
    """
    parsed, typed_cols = _build_conform_exprs(entity)
    return records.withColumn("record", parsed).withColumns(typed_cols).drop("record")


@cache
def _build_conform_exprs(entity: str) -> tuple[Column, dict[str, Column]]:
    fields = {**ENTITY_FIELDS[entity], "ingestion_timestamp": TIMESTAMP}
    array_fields = [
        name for name, data_type in fields.items() if isinstance(data_type, ArrayType)
    ]
    parsed = J.members(
        "record", [name for name in fields if name not in array_fields], array_fields
    )
    return parsed, {
        name: _convert(F.col(f"record.{name}"), data_type)
        for name, data_type in fields.items()
    }


def _convert(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return F.transform(value, _parse_author)
    if isinstance(data_type, IntegralType):
        return J.as_integer(value, data_type)
    return _CONVERTERS[data_type](value)


def _parse_author(credit: Column) -> Column:
    """Parse an element of a book's ``authors``, which is either an object with id and name or a name string."""

    def build_author_struct(fields: Column) -> Column:
        name = F.when(J.is_string(credit), credit).otherwise(fields["name"])
        return F.struct(
            J.as_scalar_text(fields["id"]).alias("id"),
            J.as_scalar_text(name).alias("name"),
        )

    # Spark does not eliminate common subexpressions in lambdas, so use a one-element array to parse only once.
    parsed = F.when(J.is_object(credit), J.members(credit, ["id", "name"]))
    return F.transform(F.array(parsed), build_author_struct)[0]
