"""Tests for converting ARC v1 and v2 files to equivalent WARC files. All captures are synthetic."""

from __future__ import annotations

import gzip
import io
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from formbook.llm import archive_formats as formats
from formbook.llm.archives import list_archive_files, convert_arc, read_warc, write_arc
from tests.llm.corpus import collect_by_id, table

CAPTURES_SCHEMA = """
    version int, url string, ip string, captured_at timestamp_ntz, content_type string, status int,
    content binary
"""
HTTP_HEADER = b"HTTP/1.0 200 OK\r\n\r\n"
SHA1_OF_HELLO = "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N"

ARC_V1_SAMPLE = (
    b"filedesc://old.arc 0.0.0.0 19960923142103 text/plain 9\n1 0 test\n\n"
    b"http://a.test/my page 192.0.2.1 19961104142103 text/html 24\n"
    + HTTP_HEADER
    + b"hello\n"
    b"dns:a.test 192.0.2.9 199611041421 text/dns 5\nhello\n"
)
ARC_V2_SAMPLE = (
    b"filedesc://new.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 new.arc 9\n2 0 test\n\n"
    b"http://b.test/ 192.0.2.2 20010203040506 text/html 200 - - 83 new.arc 22\n"
    b"HTTP/1.0 200 OK\n\nhello\n"
)


def test_converts_arc_v1_and_v2_and_isolates_corrupt_files(spark, tmp_path):
    source_dir = tmp_path / "old crawl"
    source_dir.mkdir()
    (source_dir / "one.arc").write_bytes(ARC_V1_SAMPLE)
    (source_dir / "two 100%.arc.gz").write_bytes(gzip.compress(ARC_V2_SAMPLE))
    # This file is intentionally truncated.
    (source_dir / "torn.arc").write_bytes(ARC_V2_SAMPLE[:-9])
    files_df = list_archive_files(spark, str(source_dir))
    converted_df = convert_arc(files_df.union(files_df), str(tmp_path / "new crawl"))
    assert sorted(
        (row.captures, row.damage is None) for row in converted_df.collect()
    ) == [
        (0, False),
        (1, True),
        (2, True),
    ]

    records = read_warc(converted_df).collect()
    assert len({row.record_id for row in records}) == 6
    records_by_url = {row.url: row for row in records if row.record_type != "warcinfo"}
    original = records_by_url["http://a.test/my%20page"]
    assert {
        url: (r.record_type, r.captured_at, r.payload, r.refers_to)
        for url, r in records_by_url.items()
    } == {
        "http://a.test/my%20page": (
            "response",
            datetime(1996, 11, 4, 14, 21, 3),
            b"hello",
            None,
        ),
        "dns:a.test": ("resource", datetime(1996, 11, 4, 14, 21), b"hello", None),
        "http://b.test/": (
            "revisit",
            datetime(2001, 2, 3, 4, 5, 6),
            b"",
            original.record_id,
        ),
    }
    assert {row.payload_digest for row in records_by_url.values()} == {SHA1_OF_HELLO}
    with pytest.raises(FileExistsError):
        convert_arc(files_df, str(source_dir))


def test_round_trips_edge_case_captures(spark, tmp_path):
    payloads = [
        b"",
        b"",
        ARC_V1_SAMPLE + b"\r\n\r\nWARC/1.1\r\n",
        bytes(range(256)) * 80_000,
        b"x" * 9,
    ]
    rows = [
        (1 + n % 2, f"u{n}", None, None, "a b", None, HTTP_HEADER + p)
        for n, p in enumerate(payloads)
    ]
    rows += [
        rows[-1],
        (2, "line\nbreak é", "", datetime(2020, 1, 2), None, 200, b"?"),
        (None,) * 7,
    ]
    captures_df = table(spark, CAPTURES_SCHEMA, rows).withColumn("path", F.lit("mine"))
    arc_files_df = write_arc(captures_df, str(tmp_path / "arc")).withColumn(
        "revisits", F.lit("mine")
    )
    converted_df = convert_arc(
        arc_files_df, str(tmp_path / "warc"), min_revisit_bytes=1
    )
    records_df = read_warc(converted_df).filter("record_type <> 'warcinfo'")
    assert sorted(
        (row.url, row.record_type, row.payload) for row in records_df.collect()
    ) == [
        ("about:blank", "resource", b""),
        ("line%0Abreak%20é", "resource", b"?"),
        *((f"u{n}", "response", payload) for n, payload in enumerate(payloads)),
        ("u4", "revisit", b""),
    ]
    assert collect_by_id(records_df.drop("payload"), "url")[
        "u0"
    ].captured_at == datetime(1970, 1, 1)


def test_empty_input_produces_no_records(spark, tmp_path):
    arc_files_df = write_arc(table(spark, CAPTURES_SCHEMA, []), str(tmp_path / "arc"))
    assert read_warc(convert_arc(arc_files_df, str(tmp_path / "warc"))).collect() == []


# Each input is intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [
        b"not an archive\n",
        ARC_V1_SAMPLE.replace(b" 24\n", b" -24\n"),
        ARC_V1_SAMPLE.replace(b" 24\n", b" 99999999999999999999\n"),
        ARC_V1_SAMPLE.replace(b" 24\n", b" 20\n"),
        ARC_V1_SAMPLE.replace(b"19961104142103", b"19961304142103"),
    ],
)
def test_read_arc_raises_on_corrupt_input(content):
    with pytest.raises(formats.CorruptArchiveError):
        list(formats.read_arc(io.BytesIO(content)))


def test_read_warc_raises_on_block_digest_mismatch():
    record = formats.encode_warc_record({"WARC-Type": "resource"}, b"hello")
    assert (
        record
        == (
            f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Block-Digest: {SHA1_OF_HELLO}\r\n"
            "Content-Length: 5\r\n\r\nhello\r\n\r\n"
        ).encode()
    )
    with pytest.raises(formats.CorruptArchiveError):
        list(formats.read_warc(io.BytesIO(record.replace(b"hello", b"jello"))))
