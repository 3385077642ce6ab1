"""Helpers for building small test inputs and comparing results. All records are synthetic."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.schemas import TABLES

VALID_RECORDS = {
    "books": {
        "id": "b1",
        "title": "A Title",
        "isbn": "0306406152",
        "authors": [{"id": "a1", "name": "Ann"}],
    },
    "authors": {"id": "a1", "name": "Ann"},
    "reviews": {"id": "r1", "book_id": "b1", "rating": 4},
    "genres": {"id": "g1", "name": "Poetry"},
}


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def utc_timestamp(
    day_of_month: int,
    hour: int = 0,
    minute: int = 0,
    second: int = 0,
    microsecond: int = 0,
) -> datetime:
    return datetime(2024, 1, day_of_month, hour, minute, second, microsecond, UTC)


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table in Arrow. Missing columns are null; a leading int64 column defaults to the row index."""
    schema = to_arrow_schema(TABLES[table_name])
    has_row_id = pa.types.is_int64(schema[0].type)
    table_rows = [
        {schema[0].name: index, **row} if has_row_id else row
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(table_rows, schema)


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLES[table_name]
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def append_parquet_file(
    data_dir: Path, table_name: str, rows: pa.Table | Iterable[Mapping]
) -> None:
    """Append one Parquet file to a table in the data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else create_arrow_table(table_name, rows)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def response(
    run_ts: datetime, endpoint: str, records: list | None = None, **overrides
) -> dict:
    body = json.dumps(
        {endpoint: [VALID_RECORDS[endpoint]] if records is None else records}
    )
    return {
        "run_ts": run_ts,
        "fetched_at": run_ts,
        "endpoint": endpoint,
        "http_status": 200,
        "body": body,
        **overrides,
    }


def make_valid_responses(run_ts: datetime) -> list[dict]:
    return [response(run_ts, entity) for entity in VALID_RECORDS]


def make_bronze_file_row(
    partition_date: date, entity: str, content: list | str, **overrides
) -> dict:
    if isinstance(content, list):
        content = json.dumps(
            {
                "metadata": {"record_count": len(content), "data_type": entity},
                "data": content,
            },
            indent=2,
        )
    return {
        "ingestion_date": partition_date,
        "entity": entity,
        "file_name": "run.json",
        "content": content,
        **overrides,
    }


def write_bronze_file(
    root: Path, partition_date: date, entity: str, file_name: str, content: list | str
) -> None:
    entity_dir = root / f"ingestion_date={partition_date}" / entity
    entity_dir.mkdir(parents=True, exist_ok=True)
    (entity_dir / file_name).write_text(
        make_bronze_file_row(partition_date, entity, content)["content"],
        encoding="utf-8",
    )


def get_file_mtimes(root: Path) -> dict[str, int]:
    """Return the modification time of each non-hidden file under ``root``, for detecting rewrites."""
    paths = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    visible_paths = (
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {str(path): (root / path).stat().st_mtime_ns for path in visible_paths}


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, normalizing timestamps to UTC."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    table = table.select(columns) if columns else table
    return sorted(
        (tuple(map(_normalize_value, row.values())) for row in table.to_pylist()),
        key=_sort_key,
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression over a ``value`` column built from ``values``, returning results in input order."""
    df = create_df(spark, f"place int, value {data_type}", enumerate(values)).select(
        "place", expression.alias("result")
    )
    return [result for _, result in collect_sorted_rows(df)]


def run_duckdb_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in the data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> list:
    non_floats = [value for value in row if not isinstance(value, float)]
    key_values = non_floats + [value for value in row if isinstance(value, float)]
    return [
        (type(v).__name__, repr(v) if isinstance(v, list | dict | None) else v)
        for v in key_values
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
