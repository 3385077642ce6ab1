"""Reader for ARC, the web archive format that preceded WARC.

Each record starts with a space-delimited header line whose last field is the length of the content
that follows. The first record holds file metadata, including the format version.
"""

import gzip
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

# Header fields that follow the URL, keyed by format version.
HEADER_FIELDS = {
    1: ("address", "date", "content_type", "length"),
    2: (
        "address",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
FILE_SCHEME = "filedesc:"
# These errors indicate corruption. Storage errors do not: they fail the task so that Spark retries it.
COMPRESSION_ERRORS = EOFError, gzip.BadGzipFile, zlib.error

# Old crawlers left spaces in URLs and content types, so the header regex is anchored on the numeric fields.
_FIELD_PATTERNS = {"date": r"\d{4,17}|-", "content_type": ".*?", "length": r"\d{1,18}"}
_HEADERS = {
    version: re.compile(
        "(?P<url>.+)"
        + "".join(f" (?P<{key}>{_FIELD_PATTERNS.get(key, '[^ ]*')})" for key in fields)
    )
    for version, fields in HEADER_FIELDS.items()
}
_EARLIEST_DATE = "19700101000000"
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 2**24


class CorruptArchiveError(ValueError):
    """Raised when corruption prevents reading the rest of an archive."""


class ArcRecord(NamedTuple):
    """An ARC record. ``offset`` is the header's byte offset in the uncompressed file; ``date`` is ISO-8601 in UTC."""

    offset: int
    url: str
    address: str
    date: str
    content_type: str
    content: bytes


def arc_records(archive: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from a plain or gzipped ARC v1 or v2 file, or a concatenation of such files.

    Partial dates are padded with the earliest valid values, and invalid dates fall back to 1970-01-01.
    """
    stream = open_decompressed(archive)
    header_pattern = None
    try:
        while line := stream.readline():
            offset, text = (
                stream.tell() - len(line),
                line.decode(errors="backslashreplace").strip(),
            )
            if not text:
                continue
            declared_length = text.rpartition(" ")[2]
            if not re.fullmatch(_FIELD_PATTERNS["length"], declared_length):
                raise CorruptArchiveError(f"no header at byte {offset}")
            content = read_exactly(stream, int(declared_length))
            if text.startswith(FILE_SCHEME):
                header_pattern = (
                    _HEADERS.get(int(content[:2]))
                    if content[:2].strip().isdigit()
                    else None
                )
            if not (fields := header_pattern and header_pattern.fullmatch(text)):
                raise CorruptArchiveError(
                    f"no header of a known version at byte {offset}"
                )
            date = _timestamp(fields["date"])
            yield ArcRecord(
                offset,
                fields["url"],
                fields["address"],
                date,
                fields["content_type"],
                content,
            )
    except COMPRESSION_ERRORS as error:
        raise CorruptArchiveError(f"broken compression: {error}") from error


def open_decompressed(archive: BinaryIO) -> BinaryIO:
    """Return a byte stream for a newly opened archive, decompressing it if it is gzipped."""
    magic = archive.read(len(_GZIP_MAGIC))
    archive.seek(0)
    return (
        gzip.GzipFile(fileobj=archive, mode="rb") if magic == _GZIP_MAGIC else archive
    )


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so that a corrupt length does not preallocate a huge buffer."""
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise CorruptArchiveError(
            f"a record declares {length} bytes but has {length - remaining}"
        )
    return b"".join(chunks)


def _timestamp(digits: str) -> str:
    padded = digits[:14] + _EARLIEST_DATE[len(digits) :]
    try:
        return f"{datetime.fromisoformat(f'{padded[:8]}T{padded[8:]}').isoformat()}Z"
    except ValueError:
        return _timestamp(_EARLIEST_DATE)
