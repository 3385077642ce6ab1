"""Convert ARC files to WARC 1.1 (ISO 28500), and read and write WARC files.

Each input row holds the ``path`` of an archive. Tasks stream archives one record at a time, so a file
may be larger than task memory. If a ``content`` column is present, it is read instead of the file.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.llm.arc import (
    COMPRESSION_ERRORS,
    FILE_SCHEME,
    ArcRecord,
    CorruptArchiveError,
    arc_records,
    read_exactly,
    open_decompressed,
)
from shelfmark.llm.arrays import CHUNK_BYTES
from shelfmark.operators.joins import salted_join
from shelfmark.sources.files import FileSystem
from shelfmark.sources.scratch import materialize
from shelfmark.sources.task_files import TaskFolder, open_file

# Maps column names to WARC header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
BLOCK_DIGEST = "WARC-Block-Digest"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
MIN_REVISIT_BYTES = 1000

_RECORD_SCHEMA = (
    f"path string, offset long, {', '.join(f'{name} string' for name in FIELDS)}, "
    "http_headers binary, payload binary, payload_sha1 string, error string"
)
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_BYTES_PER_HEADER = 500


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list each file's ``path`` as a URI. Files are partitioned by size and are not opened."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    return files.select(F.col("_metadata.file_path").alias("path"))


def convert_arcs(archives: DataFrame) -> DataFrame:
    """Convert each ARC record to a WARC record: header fields, plus the block as ``http_headers`` and ``payload``.

    File descriptions become ``metadata`` records, HTTP and DNS responses become ``response`` records and
    everything else becomes a ``resource``. Record ids depend only on the capture's URL, IP address, timestamp
    and content, so they are stable when files are moved or regrouped, and duplicate captures share an id.
    ``payload_sha1`` is the hex-encoded payload digest.

    A corrupt file yields the records before the corruption, then one row with only ``path`` and ``error``.
    Null or empty files yield no rows, and repeated files are not deduplicated. Records are never
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    return _records(archives, lambda archive: map(_from_arc, arc_records(archive)))


def deduplicate_payloads(
    records: DataFrame,
    order_by: Column | None = None,
    min_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Replace responses that have duplicate payloads of at least ``min_bytes`` with ``revisit`` records.

    The response with the lowest ``order_by`` value (by default, the earliest) is kept as the original, with ties
    broken by lowest id. Records that share an id are treated the same. Revisits retain their HTTP headers and
    payload digest. Grouping uses payload hashes, so copies of a common payload are never shuffled to one task.
    """
    responses = records.where(
        (F.col("record_type") == "response") & (F.length("payload") >= min_bytes)
    )
    sort_key = F.struct(
        (F.col("date") if order_by is None else order_by).alias("rank"),
        "record_id",
        "target_uri",
        "date",
    )
    index = materialize(
        responses.select(
            "record_id",
            F.unhex(F.sha2("payload", 256)).alias("key"),
            sort_key.alias("own"),
        )
    )
    originals = (
        index.groupBy("key")
        .agg(F.min("own").alias("original"), F.count("*").alias("uses"))
        .where("uses > 1")
    )
    duplicates = salted_join(index, originals, "key", "record_id").where(
        "record_id != original.record_id"
    )
    joined = records.join(
        duplicates.select("record_id", "original").distinct(), "record_id", "left"
    )
    revisit_values = {
        "record_type": F.lit("revisit"),
        "profile": F.lit(REVISIT_PROFILE),
        "refers_to": F.col("original.record_id"),
        "refers_to_uri": F.col("original.target_uri"),
        "refers_to_date": F.col("original.date"),
        "payload": F.lit(b""),
    }
    is_unchanged = F.col("original").isNull()
    updates = {
        name: F.when(is_unchanged, F.col(name)).otherwise(value)
        for name, value in revisit_values.items()
    }
    return joined.withColumns(updates).select(*records.columns)


def write_warcs(records: DataFrame, output_dir: str) -> int:
    """Write ``.warc.gz`` files to a new directory, one gzip member per record, and return the record count.

    Each task streams one file, which gets its final name only once complete, so tasks are safe to retry.
    Rows with an ``error`` fail the job; filter them out first if the data loss is acceptable.
    """
    fs = FileSystem(records.sparkSession, output_dir)
    if fs.exists(output_dir):
        raise FileExistsError(f"the folder for the archives must be new: {output_dir}")
    location = fs.create_folder(output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            with TaskFolder(location).create(
                f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            ) as file:
                for batch in chain([first_batch], batches):
                    file.write(
                        b"".join(
                            gzip.compress(serialize(row), 4, mtime=0)
                            for row in _iter_rows(batch)
                        )
                    )
                    yield pa.record_batch({"records": [len(batch)]})

    return (
        records.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_warcs(archives: DataFrame) -> DataFrame:
    """Read records from plain or gzipped WARC files, using the same schema as :func:`convert_arcs`.

    ``error`` is set on records whose block fails the SHA-1 digest check, and on the last row of a corrupt file.
    """
    return _records(archives, warc_records)


def build_payload_index(records: DataFrame, capture_id: Column) -> DataFrame:
    """Map each response or revisit, identified by ``capture_id``, to the capture that stores its payload.

    Returns ``capture_id, payload_bytes, payload_digest, record_type, refers_to``. A revisit reports the size
    of the response it refers to. If that response is missing, ``payload_bytes`` and ``refers_to`` are null.
    """
    captures = records.where(F.col("record_type").isin("response", "revisit")).select(
        "record_id",
        "record_type",
        "payload_sha1",
        capture_id.alias("capture_id"),
        F.length("payload").cast("long").alias("size"),
        F.coalesce("refers_to", "record_id").alias("holder"),
    )
    captures = materialize(captures)
    originals = captures.where("record_type = 'response'").groupBy("holder")
    originals = originals.agg(
        F.min("capture_id").alias("original"), F.min("size").alias("payload_bytes")
    )
    return salted_join(captures, originals, "holder", "record_id", "left").selectExpr(
        "capture_id",
        "payload_bytes",
        "payload_sha1 AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', original, null) AS refers_to",
    )


def http_header(name: str) -> Column:
    """Extract an HTTP header value from a record, or null if it is missing or empty."""
    value = F.regexp_extract(
        F.decode("http_headers", "ISO-8859-1"),
        rf"(?im)^{re.escape(name)}:[ \t]*(.*)$",
        1,
    )
    return F.nullif(value, F.lit(""))


def serialize(record: dict) -> bytes:
    if record.get("error"):
        raise CorruptArchiveError(f"{record['path']}: {record['error']}")
    block = (record["http_headers"] or b"") + (record["payload"] or b"")
    fields = {name: record.get(column) for column, name in FIELDS.items()}
    fields |= {
        BLOCK_DIGEST: _format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {' '.join(value.splitlines())}\r\n"
        for name, value in fields.items()
        if value
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def warc_records(archive: BinaryIO) -> Iterator[dict]:
    stream = open_decompressed(archive)
    try:
        while line := stream.readline():
            offset = stream.tell() - len(line)
            if line.startswith(b"WARC/"):
                yield {"offset": offset, **_read_record(stream)}
            elif line.strip():
                raise CorruptArchiveError(f"no record at byte {offset}")
    except (*COMPRESSION_ERRORS, ValueError) as error:
        raise CorruptArchiveError(str(error)) from error


def _read_record(stream: BinaryIO) -> dict:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record declares no length")
    block = read_exactly(stream, int(fields["content-length"]))
    record = {column: fields.get(name.lower()) for column, name in FIELDS.items()}
    is_http = (record["content_type"] or "").startswith("application/http")
    record["http_headers"], record["payload"] = (
        _split_http(block) if is_http else (b"", block)
    )
    is_valid = _parse_sha1_digest(fields.get(BLOCK_DIGEST.lower())) in (
        None,
        hashlib.sha1(block).hexdigest(),
    )
    return record | {
        "payload_sha1": _parse_sha1_digest(record["payload_digest"]),
        "error": None if is_valid else "wrong digest",
    }


def _from_arc(arc: ArcRecord) -> dict:
    scheme = arc.url.partition(":")[0].lower()
    declared_type = arc.content_type if "/" in arc.content_type else None
    headers, payload = b"", arc.content
    if arc.url.startswith(FILE_SCHEME):
        record_type = "metadata"
        content_type = "text/plain"
    elif scheme in ("http", "https") and arc.content.startswith(b"HTTP/"):
        record_type, content_type, (headers, payload) = (
            "response",
            HTTP_RESPONSE,
            _split_http(arc.content),
        )
    else:
        record_type = "response" if scheme == "dns" else "resource"
        content_type = declared_type
    digest = hashlib.sha1(payload).digest()
    capture_key = f"{arc.url} {arc.address} {arc.date}\n".encode() + headers + digest
    return {
        "offset": arc.offset,
        "record_type": record_type,
        "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>",
        "date": arc.date,
        "target_uri": quote(arc.url, safe="%/:?#[]@!$&'()*+,;="),
        "ip_address": None if arc.address in ("", "-", "0", "0.0.0.0") else arc.address,
        "payload_digest": _format_sha1_digest(digest),
        "content_type": content_type or "application/octet-stream",
        "http_headers": headers,
        "payload": payload,
        "payload_sha1": digest.hex(),
    }


def _split_http(message: bytes) -> tuple[bytes, bytes]:
    end = match.end() if (match := _END_OF_HEADERS.search(message)) else len(message)
    return message[:end], message[end:]


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _parse_sha1_digest(digest: str | None) -> str | None:
    """Convert an ``algorithm:value`` digest to hex, or return None if it is not SHA-1."""
    algorithm, _, value = (digest or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )


def _records(
    archives: DataFrame, parse: Callable[[BinaryIO], Iterable[dict]]
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    has_content = "content" in archives.columns

    def read_archive(path: str | None, content: bytes | None = None) -> Iterator[dict]:
        try:
            with (
                io.BytesIO(content or b"")
                if has_content or not path
                else open_file(path)
            ) as archive:
                yield from ({"path": path, **record} for record in parse(archive))
        except CorruptArchiveError as error:
            yield {"path": path, "error": str(error)}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in (
            record
            for batch in batches
            for archive in _iter_rows(batch)
            for record in read_archive(**archive)
        ):
            buffer.append(record)
            buffered_bytes += len(record.get("payload", b"")) + _BYTES_PER_HEADER
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return archives.select(["path", "content"] if has_content else ["path"]).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Iterate over a batch's rows, converting them to Python objects one chunk at a time."""
    chunk_rows = max(1, len(batch) * CHUNK_BYTES // max(batch.nbytes, 1))
    return (
        row
        for start in range(0, len(batch), chunk_rows)
        for row in batch.slice(start, chunk_rows).to_pylist()
    )
