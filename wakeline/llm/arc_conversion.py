"""Convert legacy ARC files to WARC with payload deduplication.

ARC has no record ids, types or digests and uses its own date format, so these WARC fields are derived.
Ids are name-based UUIDs, so converting the same files from any folder produces the same records.
The files are read twice, first to compute digests only, to avoid materialising the payloads.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.corpus import checkpoint_to_storage
from wakeline.llm.web_archives import parse_arc_records, write_warc
from wakeline.operators.joins import lookup

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def convert_arc_to_warc(
    files: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    precedence: Sequence[Column | str] = ("warc_date",),
) -> DataFrame:
    """Convert ARC files to WARC files in a new folder and return the malformed records.

    File descriptions become ``warcinfo`` records, HTTP and DNS responses ``response``, and anything else
    ``resource``. HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the first by ``precedence`` stays a response, and the rest become ``revisit`` records that keep their
    HTTP headers and refer to it. ``precedence`` may use ``warc_date`` and the columns of
    ``parse_arc_records``; ties are broken by ascending file name and offset. ``files`` is read twice and
    must return the same paths and bytes each time, as stored files do.

    Malformed records aren't written. They are returned as ``archive``, ``offset`` and ``fault``, which is
    ``bad_date`` or a fault from ``parse_arc_records``. Null and empty files produce no records, a null path
    is treated as an empty name, a file listed twice is converted twice, other columns are ignored, and
    payloads may be empty or of any length.
    """
    records = _with_warc_fields(parse_arc_records(files))
    is_valid = F.isnull("fault")
    is_dedup_candidate = (
        is_valid
        & (F.length("http_headers") > 0)
        & (F.length("payload") >= min_revisit_bytes)
    )
    index = checkpoint_to_storage(
        records.select(
            "archive",
            "offset",
            "fault",
            "record_id",
            F.when(is_dedup_candidate, F.col("payload_digest")).alias("payload_digest"),
            F.struct(*precedence, "archive", "offset").alias("rank"),
            F.struct("record_id", "url", "warc_date").alias("capture"),
        )
    )
    valid = records.filter(is_valid).join(
        checkpoint_to_storage(_find_revisits(index)), "record_id", "left"
    )
    write_warc(
        valid.select(
            _build_warc_headers().alias("headers"), _build_warc_block().alias("block")
        ),
        folder,
    )
    return index.filter(~is_valid).select("archive", "offset", "fault")


def _with_warc_fields(records: DataFrame) -> DataFrame:
    formatted_date = F.regexp_replace(
        F.rpad("date", 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    captured_at = formatted_date.try_cast("timestamp_ntz")
    file_name = F.substring_index(F.coalesce("archive", F.lit("")), "/", -1)
    is_response = (F.length("http_headers") > 0) | F.col("url").startswith("dns:")
    kind = (
        F.when(F.col("url").startswith("filedesc:"), "warcinfo")
        .when(is_response, "response")
        .otherwise("resource")
    )
    return records.withColumns(
        {
            "record_id": _record_id(
                F.concat_ws(" ", file_name, "offset", "date", "url", "block_digest")
            ),
            "warc_date": F.concat(
                F.translate(captured_at.cast("string"), " ", "T"), F.lit("Z")
            ),
            "warc_type": kind,
            "url": F.replace("url", F.lit(" "), F.lit("%20")),
            "fault": F.coalesce("fault", F.when(captured_at.isNull(), "bad_date")),
        }
    )


def _record_id(name: Column) -> Column:
    """Return the UUIDv5 of a name in the URL namespace, formatted as a URN in angle brackets."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    with_variant = F.overlay(digest, variant, 17)
    return F.regexp_replace(
        with_variant,
        "^(.{8})(.{4}).(.{3})(.{4})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-$4-$5>",
    )


def _find_revisits(index: DataFrame) -> DataFrame:
    """Map each record with a duplicate payload to its ``original`` capture."""
    responses = index.filter(F.isnotnull("payload_digest"))
    original = F.min_by("capture", "rank").alias("original")
    payloads = responses.groupBy("payload_digest").agg(
        original, F.count("*").alias("n")
    )
    duplicates = checkpoint_to_storage(payloads.filter("n > 1").drop("n"))
    joined = lookup(
        responses.select("record_id", "payload_digest"),
        duplicates,
        ["payload_digest"],
        "inner",
    )
    return (
        joined.filter("record_id != original.record_id")
        .select("record_id", "original")
        .distinct()
    )


def _build_warc_headers() -> Column:
    is_revisit = F.isnotnull("original")
    is_capture = F.col("warc_type") != "warcinfo"
    declared_type = F.when(F.col("content_type").contains("/"), F.col("content_type"))
    content_type = F.when(
        F.length("http_headers") > 0, "application/http; msgtype=response"
    ).otherwise(declared_type)
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise(F.col("warc_type")),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("warc_date"),
        "WARC-Target-URI": F.when(is_capture, F.col("url")),
        "WARC-IP-Address": F.when(
            is_capture & ~F.col("ip_address").isin("0.0.0.0", "0", "-"),
            F.col("ip_address"),
        ),
        "WARC-Payload-Digest": F.when(
            is_capture, F.concat(F.lit("sha1:"), "payload_digest")
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.col("original.warc_date"),
        "ARC-File": F.substring_index("archive", "/", -1),
        "ARC-Offset": F.col("offset").cast("string"),
        "ARC-Checksum": F.nullif("checksum", F.lit("-")),
        "Content-Type": F.coalesce(content_type, F.lit("application/octet-stream")),
    }
    return F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values()))


def _build_warc_block() -> Column:
    return F.when(F.isnotnull("original"), F.col("http_headers")).otherwise(
        F.concat("http_headers", "payload")
    )
