"""Parse ARC and WARC files into DataFrames, and write DataFrames as WARC files.

Input rows have ``path`` and binary ``content`` columns, as produced by Spark's ``binaryFile`` source.
Files may be plain or gzipped and are decompressed one record at a time. Corrupt data produces a row
with ``fault`` set.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.binary_files import write_chunks

_COMMON_FIELDS = {
    "archive": pa.string(),
    "offset": pa.int64(),
    "fault": pa.string(),
    "http_headers": pa.binary(),
    "payload": pa.binary(),
    "payload_digest": pa.string(),
    "block_digest": pa.string(),
}
_ARC_STRING_FIELDS = (
    "url",
    "ip_address",
    "date",
    "content_type",
    "status",
    "checksum",
    "location",
    "file_name",
)
_ARC_RECORD_SCHEMA = pa.schema(
    _COMMON_FIELDS
    | {"version": pa.int32()}
    | dict.fromkeys(_ARC_STRING_FIELDS, pa.string())
)
_WARC_RECORD_SCHEMA = pa.schema(
    _COMMON_FIELDS | {"headers": pa.map_(pa.string(), pa.string())}
)

# Record header patterns by ARC version. Older crawlers left spaces in URLs and content types.
_ARC_HEADER_PREFIX = (
    r"(?P<url>\S.*?) (?P<ip_address>\S+) (?P<date>\d{12,17}) (?P<content_type>.*)"
)
_ARC_HEADER_PATTERNS = {
    1: re.compile(_ARC_HEADER_PREFIX + r" (?P<length>\d{1,18})"),
    2: re.compile(
        _ARC_HEADER_PREFIX
        + r" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) (?P<file_name>\S+)"
        r" (?P<length>\d{1,18})"
    ),
}
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_MAX_LINE_BYTES = 1 << 24
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 256


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under ``path``, one row per file. Spark limits each file to 2 GB."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )


def parse_arc_records(files_df: DataFrame) -> DataFrame:
    """Parse ARC v1 or v2 files into one row per record, including its header fields.

    Each ``filedesc`` record sets the version of subsequent records. Records are read to exactly their
    declared length. After a ``bad_header``, parsing resumes at the next valid header line; ``truncated``
    and ``bad_gzip`` stop parsing the file. ``offset`` is in decompressed bytes. Null or empty files
    produce no rows.
    """
    return _parse_archives(files_df, _parse_arc, _ARC_RECORD_SCHEMA)


def parse_warc_records(files_df: DataFrame) -> DataFrame:
    """Parse WARC files into one row per record, with a ``headers`` map keyed by lowercase header name.

    Digests are computed from the bytes read; ``fault`` is ``bad_digest`` if the block does not match its
    declared SHA-1. See :func:`parse_arc_records` for the other ``fault`` values.
    """
    return _parse_archives(files_df, _parse_warc, _WARC_RECORD_SCHEMA)


def write_warc(
    records_df: DataFrame, output_dir: str, records_per_file: int = 10_000
) -> None:
    """Write ``headers`` and ``block`` rows to a new directory as WARC 1.1, gzipping each record separately.

    Adds the content length and block digest headers. Null headers are omitted, and a null block is
    written as empty.
    """

    @F.arrow_udf("binary")
    def serialize_records(headers: pa.Array, blocks: pa.Array) -> pa.Array:
        members = [
            _gzip_record(fields.as_py() or [], block.as_py() or b"")
            for fields, block in zip(headers, blocks)
        ]
        return pa.array(members, pa.binary())

    write_chunks(
        records_df.select(serialize_records("headers", "block")),
        output_dir,
        ".warc.gz",
        records_per_file,
    )


def _gzip_record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize and gzip a WARC record, omitting the trailing zero byte that the writer appends.

    If the gzip member does not end in a zero byte, an empty member is added to supply one.
    """
    headers = [
        *headers,
        ("WARC-Block-Digest", f"sha1:{_compute_digest(block)}"),
        ("Content-Length", str(len(block))),
    ]
    lines = "".join(
        f"{name}: {' '.join(value.splitlines())}\r\n"
        for name, value in headers
        if value is not None
    )
    member = gzip.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n",
        compresslevel=3,
        mtime=0,
    )
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _compute_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _parse_archives(
    files_df: DataFrame, parser: Callable[[BinaryIO], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    return files_df.select("path", "content").mapInArrow(
        partial(_parse_files, parser, schema), from_arrow_schema(schema)
    )


def _parse_files(
    parser: Callable[[BinaryIO], Iterator[dict]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record in _parse_file(parser, content.as_py() or b""):
                rows.append(record | {"archive": path})
                n_bytes += _ROW_BYTES + len(record.get("payload", b""))
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_file(
    parser: Callable[[BinaryIO], Iterator[dict]], content: bytes
) -> Iterator[dict]:
    stream = io.BytesIO(content)
    try:
        yield from parser(
            gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"fault": "bad_gzip"}


def _find_record_starts(
    stream: BinaryIO, match_header: Callable[[str], re.Match | None]
) -> Iterator[tuple[int, re.Match | None]]:
    """Yield ``(offset, match)`` for each record's first line, and ``(offset, None)`` per run of invalid lines."""
    in_corrupt_region = False
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.strip():
            match = match_header(line.decode(errors="replace").strip())
            if match or not in_corrupt_region:
                yield stream.tell() - len(line), match
            in_corrupt_region = not match


def _read_block(stream: BinaryIO, length: int, is_http: bool) -> dict:
    """Read a record block in chunks, since a corrupt length may far exceed the file size or available memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    block, payload_start = b"".join(chunks), 0
    if is_http and block.startswith(b"HTTP/"):
        blank_line = _END_OF_HEADERS.search(block)
        payload_start = blank_line.end() if blank_line else len(block)
    payload = block[payload_start:]
    return {
        "fault": "truncated" if length else None,
        "http_headers": block[:payload_start],
        "payload": payload,
        "payload_digest": _compute_digest(payload),
        "block_digest": _compute_digest(block),
    }


def _parse_arc(stream: BinaryIO) -> Iterator[dict]:
    version = 1

    def match_header(line: str) -> re.Match | None:
        if line.startswith("filedesc:"):
            return _ARC_HEADER_PATTERNS[2].fullmatch(line) or _ARC_HEADER_PATTERNS[
                1
            ].fullmatch(line)
        return _ARC_HEADER_PATTERNS[version].fullmatch(line)

    for offset, header in _find_record_starts(stream, match_header):
        if not header:
            yield {"offset": offset, "fault": "bad_header"}
            continue
        block = _read_block(
            stream,
            int(header["length"]),
            is_http=header["url"].lower().startswith("http"),
        )
        if header["url"].startswith("filedesc:"):
            version = 2 if block["payload"].startswith(b"2 ") else 1
        yield header.groupdict() | block | {"offset": offset, "version": version}


def _parse_warc(stream: BinaryIO) -> Iterator[dict]:
    for offset, version_match in _find_record_starts(
        stream, re.compile(r"WARC/\d+\.\d+").fullmatch
    ):
        headers = _read_headers(stream) if version_match else {}
        if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
            yield {"offset": offset, "fault": "bad_header"}
            continue
        is_http = headers.get("content-type", "").startswith("application/http")
        block = _read_block(stream, int(headers["content-length"]), is_http)
        declared_digest = re.fullmatch(
            "SHA1:([A-Z2-7]{32})", headers.get("warc-block-digest", "").upper()
        )
        if declared_digest and declared_digest[1] != block["block_digest"]:
            block["fault"] = block["fault"] or "bad_digest"
        yield block | {"offset": offset, "headers": headers}


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while (line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace")).strip():
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers
