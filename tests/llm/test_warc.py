"""Tests for ARC and WARC processing. All archives are synthetic, and some are intentionally corrupt."""

import gzip
import hashlib
from io import BytesIO

import pytest
from pyspark.sql import functions as F

from shelfmark.llm.arc import CorruptArchiveError, arc_records
from shelfmark.llm.warc import (
    convert_arcs,
    build_payload_index,
    list_archives,
    read_warcs,
    serialize,
    warc_records,
    deduplicate_payloads,
    write_warcs,
)
from shelfmark.session import default_setting
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_sorted_rows

HTTP_OK_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
FAKE_RECORD_HEADERS = b"\nhttp://a.example/ 192.0.2.1 19960101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n\xff\0"


def arc(version: int, *records: tuple[str, str, bytes]) -> list[bytes]:
    v2_fields = " 200 - - 0 test.arc" if version == 2 else ""
    all_records = (
        "filedesc://test.arc",
        "19960923142103",
        f"{version} 0 Test\nURL IP-address\n".encode(),
    ), *records
    return [
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(body)}\n".encode()
        + body
        + b"\n"
        for url, date, body in all_records
    ]


def create_archives_df(spark, *rows):
    return create_df(spark, "path string, content binary", rows)


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_arc_parser_reads_headers_by_version_and_content_by_length(version, pack):
    records = [
        ("http://a.example/a b 2001", "199611041421", FAKE_RECORD_HEADERS),
        ("dns:a.example", "19961399000000", b""),
    ]
    file_header, *parsed = arc_records(
        BytesIO(b"".join(map(pack, arc(version, *records))))
    )
    assert (file_header.offset, parsed[0].offset) == (0, len(arc(version)[0]))
    assert [record[1:] for record in parsed] == [
        (
            "http://a.example/a b 2001",
            "192.0.2.1",
            "1996-11-04T14:21:00Z",
            "text/html",
            FAKE_RECORD_HEADERS,
        ),
        ("dns:a.example", "192.0.2.1", "1970-01-01T00:00:00Z", "text/html", b""),
    ]


def test_warc_serialization_and_digest_validation():
    record = {
        "record_type": "resource",
        "record_id": "<urn:x>",
        "http_headers": None,
        "payload": b"abc",
    }
    serialized = serialize(record)
    assert serialized == (
        b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\n"
        b"WARC-Block-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    corrupted = serialized.replace(b"abc", b"abd")
    assert [
        parsed["error"] for parsed in warc_records(BytesIO(serialized + corrupted))
    ] == [None, "wrong digest"]
    with pytest.raises(CorruptArchiveError):
        list(warc_records(BytesIO(serialized[:-6])))


def test_conversion_round_trips_with_revisits(spark, tmp_path):
    large = FAKE_RECORD_HEADERS * 50_000
    small = b"x" * 999
    v1_records = arc(
        1,
        ("http://a/1", "2001", HTTP_OK_HEADER + large),
        ("http://a/2", "2000", HTTP_OK_HEADER + small),
        ("ftp://a/3", "2000", large),
    )
    v2_records = arc(
        2,
        ("http://a/4", "2000", HTTP_OK_HEADER + large),
        ("http://a/5", "2001", HTTP_OK_HEADER + small),
    )
    compressed = gzip.compress(b"".join(v2_records))
    archives_df = create_archives_df(
        spark,
        ("a.arc", b"".join(v1_records)),
        (None, compressed),
        ("c", None),
        ("d", b""),
    )
    converted_df = deduplicate_payloads(
        convert_arcs(with_conflicting_columns(archives_df))
    )
    output_dir = str(tmp_path / "warc files")
    assert write_warcs(converted_df, output_dir) == 7
    stored_df = read_warcs(list_archives(spark, output_dir))
    assert_same_rows(
        stored_df.drop("path", "offset"), converted_df.drop("path", "offset")
    )
    assert len(set(collect_sorted_rows(stored_df, "record_id"))) == 7
    assert set(collect_sorted_rows(stored_df, "record_type")) == {
        ("metadata",),
        ("resource",),
        ("response",),
        ("revisit",),
    }
    assert collect_sorted_rows(build_payload_index(stored_df, F.col("target_uri"))) == [
        (
            "http://a/1",
            len(large),
            hashlib.sha1(large).hexdigest(),
            "revisit",
            "http://a/4",
        ),
        ("http://a/2", 999, hashlib.sha1(small).hexdigest(), "response", None),
        ("http://a/4", len(large), hashlib.sha1(large).hexdigest(), "response", None),
        ("http://a/5", 999, hashlib.sha1(small).hexdigest(), "response", None),
    ]
    with pytest.raises(FileExistsError):
        write_warcs(converted_df, output_dir)


def test_corrupt_archive_yields_readable_records_and_an_error(spark):
    archive = b"".join(
        arc(
            1,
            ("http://a/", "2000", HTTP_OK_HEADER),
            ("http://b/", "2000", HTTP_OK_HEADER + b"cut"),
        )
    )
    rows = (
        ("cut", archive[:-3]),
        ("junk", b"no archive"),
        ("gzip", gzip.compress(archive)[:20]),
        *[("twice", archive)] * 2,
    )
    counts_df = (
        convert_arcs(create_archives_df(spark, *rows))
        .groupBy("path")
        .agg(F.count("record_id"), F.count("error"))
    )
    assert collect_sorted_rows(counts_df) == [
        ("cut", 2, 1),
        ("gzip", 0, 1),
        ("junk", 0, 1),
        ("twice", 6, 0),
    ]


def test_files_too_large_to_load_are_streamed(spark, tmp_path):
    records = arc(
        1,
        *(
            (f"http://a/{i}", "2000", HTTP_OK_HEADER + FAKE_RECORD_HEADERS * i)
            for i in range(500)
        ),
    )
    (tmp_path / "plain 100%.arc").write_bytes(b"".join(records))
    (tmp_path / "zipped #é.arc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    paths_df = list_archives(spark, str(tmp_path)).union(
        create_df(spark, "path string", [(None,)])
    )
    with default_setting(spark, "spark.sql.sources.binaryFile.maxLength", "1000"):
        payload_lengths = collect_sorted_rows(
            convert_arcs(paths_df)
            .filter("record_type = 'response'")
            .select(F.length("payload"))
        )
    assert payload_lengths == [
        (len(FAKE_RECORD_HEADERS) * (i // 2),) for i in range(1000)
    ]


@pytest.mark.parametrize("read", [arc_records, warc_records])
def test_storage_errors_are_not_reported_as_corruption(read):
    class FailingStream(BytesIO):
        def readline(self):
            raise ConnectionResetError

    with pytest.raises(ConnectionResetError):
        list(read(FailingStream(b"WARC/1.1")))


def test_record_ids_are_independent_of_file_layout(spark):
    captures = [
        ("http://a/", "2000", HTTP_OK_HEADER + b"x"),
        ("http://a/", "2001", HTTP_OK_HEADER + b"x"),
        ("http://a/", "2001", HTTP_OK_HEADER + b"y"),
    ]

    def collect_record_ids(*files) -> list[tuple]:
        records_df = convert_arcs(
            create_archives_df(
                spark, *((name, b"".join(parts)) for name, parts in files)
            )
        )
        return collect_sorted_rows(
            records_df.filter("record_type = 'response'"), "record_id"
        )

    single_file_ids = collect_record_ids(("all", arc(1, *captures)))
    assert (
        single_file_ids
        == collect_record_ids(
            ("one", arc(2, captures[2])), ("two", arc(1, *captures[:2]))
        )
        and len(set(single_file_ids)) == 3
    )


def test_empty_table(spark, tmp_path):
    assert (
        write_warcs(
            deduplicate_payloads(convert_arcs(create_archives_df(spark))),
            str(tmp_path / "none"),
        )
        == 0
    )
    assert read_warcs(list_archives(spark, str(tmp_path / "none"))).isEmpty()
