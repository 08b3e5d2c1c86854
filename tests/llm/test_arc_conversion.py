"""Tests for ARC-to-WARC conversion. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import uuid
import zlib

import pytest

from tests.compare import collect_sorted_rows
from wakeline.llm.arc_conversion import convert_arc_to_warc
from wakeline.llm.web_archives import read_binary_files, parse_warc_records

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# Every byte value, plus a line that would parse as a record header if declared lengths were ignored.
EDGE_CASE_PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://fake.test/ 1.2.3.4 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"
)
LARGE_PAYLOAD = b"0123456789" * 1_700_000


def make_arc_record(header_prefix: str, block: bytes) -> bytes:
    return f"{header_prefix} {len(block)}\n".encode() + block + b"\n"


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Test\nURL IP-address\n",
    ),
    make_arc_record(
        "http://late.test/a b 192.0.2.1 199911041421 text/html; charset=x",
        HTTP_HEADERS + EDGE_CASE_PAYLOAD,
    ),
    b"damage\nmore damage\n",
    make_arc_record(
        "dns:late.test 192.0.2.9 19961104142103 text/dns", b"late.test. IN A 192.0.2.1"
    ),
    make_arc_record(
        "ftp://files.test/f 192.0.2.2 19961104142103 no-type", EDGE_CASE_PAYLOAD
    ),
    make_arc_record(
        "http://date.test/ 192.0.2.2 19961304142103 text/html", HTTP_HEADERS
    ),
    make_arc_record(
        "http://cut.test/ 192.0.2.2 19961104142103 text/html", HTTP_HEADERS + b"cut off"
    )[:-4],
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
        b"2 0 Test\nURL\n",
    ),
    make_arc_record(
        "http://early.test/ 192.0.2.3 19970101000000 text/html 200 abc123 - 90 two.arc",
        HTTP_HEADERS + EDGE_CASE_PAYLOAD,
    ),
    make_arc_record(
        "http://empty.test/ 192.0.2.3 19970101000000 text/html 200 - - 500 two.arc",
        HTTP_HEADERS,
    ),
    make_arc_record(
        "http://large.test/ 192.0.2.3 19970101000000 text/html 200 - - 600 two.arc",
        HTTP_HEADERS + LARGE_PAYLOAD,
    ),
]


def files(spark, rows):
    return spark.createDataFrame(
        [(*row, 0) for row in rows], "path string, content binary, fault int"
    )


@pytest.fixture(scope="module")
def converted(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "files"
    gzipped = b"".join(map(gzip.compress, ARC_V2_RECORDS))
    rows = [
        ("in/one.arc", b"".join(ARC_V1_RECORDS)),
        ("in/two.arc.gz", gzipped),
        ("bad.gz", gzipped[:20]),
        (None, None),
    ]
    faults = collect_sorted_rows(
        convert_arc_to_warc(files(spark, rows), str(output_dir)), "archive", "fault"
    )
    return (
        output_dir,
        faults,
        parse_warc_records(read_binary_files(spark, str(output_dir))).collect(),
    )


@pytest.fixture(scope="module")
def by_url(converted):
    return {row.headers.get("warc-target-uri"): row for row in converted[2]}


def test_assigns_record_types_dates_and_unique_ids(converted, by_url):
    types = sorted(row.headers["warc-type"] for row in converted[2])
    assert types == ["resource", *["response"] * 4, "revisit", "warcinfo", "warcinfo"]
    ids = {uuid.UUID(row.headers["warc-record-id"].strip("<>")) for row in converted[2]}
    assert (
        len(ids),
        {record_id.version for record_id in ids},
        {row.fault for row in converted[2]},
    ) == (8, {5}, {None})
    assert (
        by_url["http://late.test/a%20b"].headers["warc-date"] == "1999-11-04T14:21:00Z"
    )
    assert by_url["http://early.test/"].headers["arc-checksum"] == "abc123"


def test_preserves_payload_bytes(by_url):
    urls = (
        "http://early.test/",
        "ftp://files.test/f",
        "http://empty.test/",
        "http://large.test/",
    )
    assert [by_url[url].payload for url in urls] == [
        EDGE_CASE_PAYLOAD,
        EDGE_CASE_PAYLOAD,
        b"",
        LARGE_PAYLOAD,
    ]


def test_revisit_record_references_earliest_capture(by_url):
    revisit = by_url["http://late.test/a%20b"]
    original = by_url["http://early.test/"]
    assert (revisit.http_headers, revisit.payload) == (HTTP_HEADERS, b"")
    assert revisit.headers["warc-refers-to"] == original.headers["warc-record-id"]
    assert (
        revisit.headers["warc-payload-digest"]
        == "sha1:" + base64.b32encode(hashlib.sha1(EDGE_CASE_PAYLOAD).digest()).decode()
    )


def test_reports_corrupt_archives_and_records(converted):
    faults = ("bad_date", "bad_header", "truncated")
    assert converted[1] == [
        ("bad.gz", "bad_gzip"),
        *(("in/one.arc", fault) for fault in faults),
    ]


def test_writes_each_record_as_separate_gzip_member(converted):
    members = []
    for path in converted[0].glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in members if member] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 8


def test_detects_block_digest_mismatch(spark):
    content = f"WARC/1.0\r\nWARC-Block-Digest: sha1:{'A' * 32}\r\nContent-Length: 1\r\n\r\nx\r\n\r\n".encode()
    assert (
        parse_warc_records(files(spark, [("a.warc", content)])).first().fault
        == "bad_digest"
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_converts_file_once_per_input_row(spark, tmp_path, copies):
    output_dir = str(tmp_path / "files")
    assert convert_arc_to_warc(
        files(spark, [("a.arc", b"".join(ARC_V1_RECORDS[:2]))] * copies), output_dir
    ).isEmpty()
    assert (
        parse_warc_records(read_binary_files(spark, output_dir)).count() == 2 * copies
    )
