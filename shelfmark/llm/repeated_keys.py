"""Duplicate hash key detection for workloads with hundreds of records per document.

Almost all records are unique and only need to be filtered out. They are shuffled as array columns,
one row per key bucket, which takes a fraction of the time and space of one row per record.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from shelfmark.llm.arrays import (
    changes,
    chunks,
    list_array,
    release_memory,
    run_offsets,
    text_chunks,
)

RECORDS_PER_BUCKET = 2**19


def bundled_schema(record_schema: str) -> StructType:
    """Return the output schema of :func:`bundle` for records with the given DDL schema."""
    array_fields = [
        StructField(field.name, ArrayType(field.dataType))
        for field in StructType.fromDDL(record_schema)
    ]
    return StructType([StructField("bucket", IntegerType()), *array_fields])


def bundle(records: pa.RecordBatch, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Group records into one row per bucket, collecting each column's values into a list."""
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(changes(bucket_ids[order]))
    list_columns = [
        list_array(column, offsets) for column in records.take(order).columns
    ]
    return pa.record_batch(
        [bucket_ids[order[offsets[:-1]]].astype(np.int32), *list_columns],
        ["bucket", *records.column_names],
    )


def unbundle(bundles: pa.Table) -> pa.RecordBatch:
    release_memory()
    names = bundles.column_names[1:]
    return pa.record_batch(
        [pc.list_flatten(bundles[name]).combine_chunks() for name in names], names
    )


def find_duplicate_key_records(
    documents: DataFrame,
    extract_records: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    record_schema: str,
    estimated_count: int,
) -> DataFrame:
    """Apply ``extract_records`` to chunks of documents and return the records whose ``key`` is not unique.

    ``record_schema`` must include ``key long``. ``extract_records`` appends a final column, ``repeats``,
    which it can set to force a record into the result. ``estimated_count`` is the approximate number of
    records and only determines the bucket count. To avoid skew, a hot key sends just one record per chunk
    to its own bucket; its other records are known duplicates and are spread evenly across buckets.
    """
    n_buckets = estimated_count // RECORDS_PER_BUCKET + 1

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_batches = (
            records
            for chunk in text_chunks(batches, "text")
            for records in extract_records(chunk)
        )
        for records in chunks(
            record_batches,
            lambda batch: np.ones(len(batch), np.int64),
            RECORDS_PER_BUCKET,
        ):
            records, is_first = _flag_duplicates(records)
            salts = np.where(is_first, 0, np.arange(len(records)))
            yield bundle(
                records, (np.asarray(records["key"]) % n_buckets + salts) % n_buckets
            )

    def select_duplicates(bundles: pa.Table) -> pa.Table:
        records, _ = _flag_duplicates(unbundle(bundles))
        return pa.table(records.filter(records["repeats"]).drop_columns("repeats"))

    # Sort so that a task retried after executor loss assigns its records to the same buckets.
    bucketed = documents.sortWithinPartitions("doc_id").mapInArrow(
        partition_records, bundled_schema(f"{record_schema}, repeats boolean")
    )
    return bucketed.groupBy("bucket").applyInArrow(select_duplicates, record_schema)


def _flag_duplicates(records: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the records sorted by key with ``repeats`` updated, and a mask of the first record for each key."""
    records = records.take(np.argsort(np.asarray(records["key"])))
    is_first = changes(np.asarray(records["key"]))
    is_duplicate = np.asarray(records["repeats"]) | ~(is_first & np.roll(is_first, -1))
    return (
        records.drop_columns("repeats").append_column(
            "repeats", pa.array(is_duplicate)
        ),
        is_first,
    )
