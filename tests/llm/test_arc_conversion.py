"""Tests for ARC to WARC conversion. All captures and corrupt inputs are synthetic."""

import base64
import gzip
import hashlib
import io
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meteospark.execution import create_small_dataframe
from meteospark.llm.arc import ArcReader
from meteospark.llm.arc_conversion import convert_arc
from meteospark.llm.warc import read_warc
from meteospark.sources.files import list_files
from tests.support import LARGE_SCALE_CONF, spark_settings

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: made up\r\n\r\n"

# The payload mimics record headers, so parsers must use the declared length to find its end.
LARGE_PAYLOAD = (
    b"\nhttp://x.example/ 192.0.2.9 19990101000000 text/html 3\r\n\r\nWARC/1.1\r\n\xff\x00"
).ljust(1_000, b".")


def make_arc_record(
    version: int, url: str, date: str, block: bytes, content_type: str = "text/html"
) -> bytes:
    v2_fields = " 200 - - 0 test.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_file(version: int, *captures: tuple) -> bytes:
    file_header = (
        "filedesc://test.arc",
        "19960923142103",
        b"%d 0 Tests\nURL IP-address\n" % version,
        "text/plain",
    )
    return b"".join(
        make_arc_record(version, *capture) for capture in (file_header, *captures)
    )


def test_arc_v1_and_v2_convert_to_equivalent_warc_records(spark, data, out):
    captures = [
        (
            "http://a.example/with space",
            "19961104142103",
            HTTP_HEADER + LARGE_PAYLOAD[:999],
        ),
        (
            "http://a.example/empty",
            "199611041421",
            HTTP_HEADER,
            "text/html; charset=utf-8",
        ),
        ("dns:a.example", "20040229235959123", b"192.0.2.1", "text/dns"),
    ]
    (data / "one.arc").write_bytes(make_arc_file(1, *captures))
    (data / "two.arc.gz").write_bytes(gzip.compress(make_arc_file(2, *captures)))
    files = list_files(spark, str(data), "*.arc*").withColumn("task", F.lit("mine"))
    converted = convert_arc(files.union(files), out)
    records = read_warc(converted).collect()

    expected = [
        ("warcinfo", "1996-09-23T14:21:03Z", None, "text/plain"),
        (
            "response",
            "1996-11-04T14:21:03Z",
            "http://a.example/with%20space",
            "application/http; msgtype=response",
        ),
        (
            "response",
            "1996-11-04T14:21:00Z",
            "http://a.example/empty",
            "application/http; msgtype=response",
        ),
        ("resource", "2004-02-29T23:59:59Z", "dns:a.example", "text/dns"),
    ]
    assert [
        (r.record_type, r.date, r.target_uri, r.content_type) for r in records
    ] == expected * 2
    capture_records = [record for record in records if record.target_uri]
    assert [r.http_headers.encode() + r.payload for r in capture_records] == [
        capture[2] for capture in captures
    ] * 2
    assert all(
        base64.b32decode(r.payload_digest[5:]) == hashlib.sha1(r.payload).digest()
        for r in capture_records
    )
    assert all(
        r.intact and re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", r.record_id)
        for r in records
    )
    assert len({record.record_id for record in records}) == 8

    warc_contents = {path: path.read_bytes() for path in out.glob("*.warc.gz")}
    assert all(
        gzip.decompress(content).startswith(b"WARC/1.1\r\n")
        for content in warc_contents.values()
    )
    convert_arc(files, out)
    assert {path: path.read_bytes() for path in out.glob("*.warc.gz")} == warc_contents


def test_deduplicates_large_payloads_across_files_as_revisit_records(spark, data):
    for version in (1, 2):
        years = range(1990 + version, 2030, 2)
        captures = [
            (
                f"http://a.example/{year}",
                f"{year}0101000000",
                HTTP_HEADER + LARGE_PAYLOAD,
            )
            for year in years
        ]
        unique_capture = (
            f"http://b.example/{version}",
            "20000101000000",
            HTTP_HEADER + LARGE_PAYLOAD * 5_000 * version,
        )
        (data / f"{version}.arc").write_bytes(
            make_arc_file(version, *captures, unique_capture, captures[-1])
        )
    files = list_files(spark, str(data), "*.arc")

    for precedence, year in (
        (None, 1991),
        (-F.substring("date", 1, 4).cast("int"), 2029),
    ):
        with spark_settings(spark, LARGE_SCALE_CONF):
            records = (
                read_warc(convert_arc(files, precedence=precedence))
                .filter("target_uri IS NOT NULL")
                .collect()
            )
        [original] = [record for record in records if record.payload == LARGE_PAYLOAD]
        revisits = [record for record in records if record.record_type == "revisit"]
        assert (
            original.target_uri == f"http://a.example/{year}"
            and len(revisits) == len(records) - 3 == 40
        )
        assert {
            (r.refers_to, r.payload_digest, r.http_headers.encode(), r.payload)
            for r in revisits
        } == {(original.record_id, original.payload_digest, HTTP_HEADER, b"")}


def test_arc_reader_counts_skipped_bytes_and_flags_truncated_record():
    valid_record, invalid_date_record = (
        make_arc_record(1, "http://a.example/", date, b"abc")
        for date in ("20010203", "20011303")
    )
    truncated_record = (
        b"http://a.example/cut 192.0.2.1 20010203040506 text/html 999999999999999\nab"
    )
    reader = ArcReader(
        io.BufferedReader(
            io.BytesIO(
                b"noise\n"
                + valid_record
                + invalid_date_record
                + valid_record
                + truncated_record
            )
        )
    )
    assert [(record.block, record.truncated) for record in reader] == [
        (b"abc", False),
        (b"abc", False),
        (b"ab", True),
    ]
    assert reader.skipped_bytes == len(b"noise\n" + invalid_date_record)


def test_corrupt_gzip_raises_unless_salvage_is_enabled(spark, data):
    records = [
        make_arc_record(
            1, f"http://a.example/{i}", "20010203", HTTP_HEADER + b"x" * 500
        )
        for i in range(3)
    ]
    first, second, third = (
        gzip.compress(record, compresslevel=0) for record in records
    )
    contents = {
        "whole": first + second + third,
        "cut": first + second + third[:-100],
        "corrupt": first + second[:10] + b"\xff" * 20 + third,
        "foreign": b"no gzip at all",
    }
    for name, content in contents.items():
        (data / f"{name}.arc.gz").write_bytes(content)
    files = list_files(spark, str(data), "*.arc.gz")
    with pytest.raises(
        Exception, match="zlib inflate failed|Truncated compressed stream"
    ):
        convert_arc(files)

    converted = convert_arc(files, salvage=True)
    report = {
        Path(row.source).name.partition(".")[0]: (row.response, row.damaged)
        for row in converted.collect()
    }
    assert report == {
        "whole": (3, False),
        "cut": (3, True),
        "corrupt": (1, True),
        "foreign": (0, True),
    }
    warc_records = read_warc(converted).collect()
    assert all(
        record.intact and bool(record.truncated) == (len(record.payload) < 500)
        for record in warc_records
    )
    assert sum(bool(record.truncated) for record in warc_records) == 1


def test_warc_reader_detects_modified_block(spark, data):
    (data / "one.arc").write_bytes(
        make_arc_file(
            1, ("http://a.example/", "20010203040506", HTTP_HEADER + b"original")
        )
    )
    warc_path = Path(
        convert_arc(list_files(spark, str(data), "*.arc"), data / "warc").first().path
    )
    (data / "changed.warc").write_bytes(
        gzip.decompress(warc_path.read_bytes()).replace(b"original", b"tampered")
    )
    assert [
        record.intact
        for record in read_warc(list_files(spark, str(data), "*.warc")).collect()
    ] == [True, False]


def test_empty_files_and_null_paths_produce_no_records(spark, data):
    (data / "empty.arc").touch()
    for paths in ([(None,)], [(str(data / "empty.arc"),)]):
        assert (
            read_warc(
                convert_arc(create_small_dataframe(spark, paths, "path string"))
            ).count()
            == 0
        )
