"""Blockwise all-pairs search for queries and candidates that have no join key."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.session import task_count


def search_in_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    match_fn: Callable[..., pa.Table],
    schema: StructType,
    block_size: int,
) -> DataFrame:
    """Apply ``match_fn`` to every pair of query and candidate blocks. Both inputs need an ``id`` column."""
    empty_result = to_arrow_schema(schema).empty_table()
    sides = {"row": queries, "column": candidates}
    block_counts = {
        axis: max(1, math.ceil(df.count() / block_size)) for axis, df in sides.items()
    }

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return (
            match_fn(query_block, candidate_block)
            if len(query_block) and len(candidate_block)
            else empty_result
        )

    def group_into_blocks(split_axis: str, replica_axis: str) -> GroupedData:
        replica_ids = F.explode(
            F.sequence(F.lit(0), F.lit(block_counts[replica_axis] - 1))
        )
        replicated = sides[split_axis].withColumns(
            {
                split_axis: F.pmod(F.hash("id"), F.lit(block_counts[split_axis])),
                replica_axis: replica_ids,
            }
        )
        return replicated.repartition(task_count(queries.sparkSession), *sides).groupBy(
            *sides
        )

    return (
        group_into_blocks("row", "column")
        .cogroup(group_into_blocks("column", "row"))
        .applyInArrow(search, schema)
    )
