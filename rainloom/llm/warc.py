"""Write web pages to WARC archives and read archives back as complete records.

An oversized record is split into segments: the first keeps the record's type, and the rest are `continuation` records
that reference it as their origin. Segments may span files, so the reader repartitions them by origin.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainloom.llm.rows import salted_join, stream_rows
from rainloom.llm.text import null_to_empty
from rainloom.llm.warc_format import (
    MalformedDataError,
    encode_chunked,
    format_record,
    parse_records,
    split_http,
    parse_non_negative_int,
)
from rainloom.sources.files import Location
from rainloom.workspace import materialize

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"

RECORD_SCHEMA = (
    "file string, record_id string, record_type string, url string, refers_to string, fields map<string, string>, "
    "http_head string, payload binary, n_segments int, error string"
)
SEGMENT_SCHEMA = (
    "file string, origin string, number long, fields map<string, string>, block binary"
)

# A gzip member ends with its uncompressed size as four little-endian bytes. Below this limit the last byte is zero,
# so Spark's text writer can supply it as the line separator.
MAX_RECORD_BYTES = 1 << 24


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 1 << 15,
    chunk_bytes: int = 1 << 13,
    records_per_file: int = 2000,
    date: datetime | None = None,
) -> None:
    """Write a record for each (`page_id`, `url`, `html`) row to `.warc.gz` files in the new directory `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is stored as a
    `response`, and the others as `revisit` records that reference it. Payloads larger than `chunk_bytes` use chunked
    transfer encoding, and blocks larger than `segment_bytes` are segmented, which also bounds the file size. Each
    record is a separate gzip member. Spark commits the files, so an executor failure leaves no partial archive.

    Null html becomes an empty payload, and a null id or URL omits its header field; null ids sort first.
    Whitespace and control characters in URLs are percent-encoded. Rows that tie for the largest id are all
    responses, and duplicate rows produce duplicate records. Other columns are ignored, and empty input produces an
    archive with no records.
    """
    if not 0 < segment_bytes <= MAX_RECORD_BYTES // 2 or chunk_bytes < 1:
        raise ValueError(
            f"Chunks need at least one byte, and segments between 1 and {MAX_RECORD_BYTES // 2}"
        )
    payload = null_to_empty("html").cast("binary")
    page = F.struct("page_id", "url", F.sha1(payload).alias("digest"))
    df = pages.select(page.alias("page"), payload.alias("payload"))
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def to_gzip_members(captures: Iterator[dict]) -> Iterator[dict]:
        for capture in captures:
            for record in _serialize_capture(
                capture, timestamp, segment_bytes, chunk_bytes
            ):
                if len(record) >= MAX_RECORD_BYTES:
                    raise ValueError(
                        f"The header of page {capture['page']['page_id']} is too large for a record"
                    )
                yield {"member": zlib.compress(record, level=1, wbits=31)[:-1]}

    archive = stream_rows(
        df.join(_find_revisits(df, min_revisit_bytes), "page", "left"),
        to_gzip_members,
        "member binary",
    )
    writer = archive.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, compression="none", lineSep="\0")
    output_dir = Location(pages.sparkSession, path)
    for name in output_dir.names():
        (output_dir / name).rename(name.removesuffix(".txt") + ".warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at `path` into one RECORD_SCHEMA row per reassembled record.

    `fields` holds the headers with lowercase names, and `payload` the block without HTTP head or chunked framing.
    Malformed data neither fails the job nor is dropped silently: it produces a row with an `error` and a null payload.
    This covers missing segments, a wrong total length and invalid framing; a truncated file yields its earlier records
    and one error row. Duplicate continuations are deduplicated, but a duplicate first segment duplicates its record.
    Each task holds one file in memory at a time, which Spark limits to 2 GB.
    """
    files = spark.read.load(path, format="binaryFile").select("path", "content")
    segments = stream_rows(files, _read_segments, SEGMENT_SCHEMA)
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number", "file"
    )
    unsegmented_records = stream_rows(files, _read_unsegmented_records, RECORD_SCHEMA)
    return unsegmented_records.unionByName(
        stream_rows(sorted_segments, _reassemble_segments, RECORD_SCHEMA)
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `record_type`, `n_segments`, `error` and payload metadata for responses and revisits.

    `payload_bytes` and `payload_digest` (SHA-1) are computed from the bytes read. A revisit inherits them from its
    response, with that response's page id as `refers_to`; all three are null if the response is not in `records`.
    """
    metadata = F.struct(
        F.try_element_at("fields", F.lit(PAGE_ID_FIELD.lower()))
        .try_cast("long")
        .alias("page_id"),
        F.octet_length("payload").cast("long").alias("bytes"),
        F.sha1("payload").alias("digest"),
    )
    passthrough_columns = ["url", "record_type", "n_segments", "error"]
    captures = materialize(
        records.select(
            "record_id", "refers_to", *passthrough_columns, metadata.alias("own")
        )
    )
    responses, revisits = (
        captures.filter(F.col("record_type") == kind)
        for kind in ("response", "revisit")
    )
    lookup = responses.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("own").alias("stored")
    )
    originals = materialize(
        revisits.groupBy("refers_to")
        .agg(F.count("*").alias("n_rows"))
        .join(lookup, "refers_to")
    )
    resolved_revisits = salted_join(revisits, originals, ["refers_to"], "left")
    return resolved_revisits.unionByName(
        responses.withColumn("stored", F.col("own"))
    ).select(
        "own.page_id",
        *passthrough_columns,
        F.col("stored.bytes").alias("payload_bytes"),
        F.col("stored.digest").alias("payload_digest"),
        F.when(F.col("record_type") == "revisit", F.col("stored.page_id")).alias(
            "refers_to"
        ),
    )


def _find_revisits(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Map each `page` with a duplicate payload to its `original`, without shuffling payloads by digest."""
    candidates = materialize(
        df.filter(F.octet_length("payload") >= min_revisit_bytes).select(
            "page", "page.digest"
        )
    )
    groups = candidates.groupBy("digest").agg(
        F.max("page").alias("original"), F.count("*").alias("n_rows")
    )
    duplicates = salted_join(
        candidates, materialize(groups.filter("n_rows > 1")), ["digest"]
    )
    return (
        duplicates.filter("not page.page_id <=> original.page_id")
        .select("page", "original")
        .distinct()
    )


def _record_id(page: dict, segment_number: int = 1) -> str:
    name = repr((page["page_id"], page["url"], page["digest"], segment_number))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str | None:
    return page["url"] and re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", page["url"]
    )


def _serialize_capture(
    capture: dict, timestamp: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    page = capture["page"]
    original = capture["original"]
    payload = capture["payload"]
    common_fields = {"WARC-Date": timestamp, "WARC-Target-URI": _target_uri(page)}
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page),
        **common_fields,
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    head_with_length = HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload)
    if original:
        reference_fields = {
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _target_uri(original),
        }
        yield format_record(
            {**fields, "WARC-Profile": REVISIT_PROFILE, **reference_fields},
            head_with_length,
        )
        return
    if len(payload) > chunk_bytes:
        block = (
            HTTP_HEAD
            + b"Transfer-Encoding: chunked\r\n\r\n"
            + encode_chunked(payload, chunk_bytes)
        )
    else:
        block = head_with_length + payload
    if len(block) <= segment_bytes:
        yield format_record(fields, block)
        return
    yield format_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation_fields, block[start : start + segment_bytes])


def _parse_segment_position(fields: dict[str, str]) -> dict | None:
    """Return a segment's `origin` and `number`, or None if the record is unsegmented or either value is invalid."""
    origin = fields.get("warc-segment-origin-id", fields.get("warc-record-id"))
    segment_number = parse_non_negative_int(fields.get("warc-segment-number"))
    return (
        {"origin": origin, "number": segment_number}
        if origin and segment_number
        else None
    )


def _read_segments(files: Iterator[dict]) -> Iterator[dict]:
    for file in files:
        # `_read_unsegmented_records` reads the same files and reports their parse errors.
        with suppress(MalformedDataError):
            for fields, block in parse_records(file["content"]):
                if position := _parse_segment_position(fields):
                    yield {
                        "file": file["path"],
                        **position,
                        "fields": fields,
                        "block": block,
                    }


def _read_unsegmented_records(files: Iterator[dict]) -> Iterator[dict]:
    """Yield unsegmented records, which need no shuffle, and error rows for malformed data."""
    for file in files:
        try:
            for fields, block in parse_records(file["content"]):
                if not _parse_segment_position(fields):
                    is_orphan = (
                        "warc-segment-number" in fields
                        or fields.get("warc-type") == "continuation"
                    )
                    yield _record_row(
                        file["path"],
                        fields,
                        block,
                        1,
                        "unplaceable segment" if is_orphan else None,
                    )
        except MalformedDataError as exc:
            yield {"file": file["path"], "error": str(exc)}


def _reassemble_segments(segments: Iterator[dict]) -> Iterator[dict]:
    """Reassemble records from segments sorted by origin and segment number."""
    for origin, group in groupby(segments, itemgetter("origin")):
        parts, n_copies = {}, 0
        for segment in group:
            parts.setdefault(segment["number"], segment)
            n_copies += segment["number"] == 1
        first, last = parts[min(parts)], parts[max(parts)]
        block = b"".join(part["block"] for part in parts.values())
        expected_length = parse_non_negative_int(
            dict(last["fields"]).get("warc-segment-total-length")
        )
        if len(parts) != last["number"] or expected_length is None:
            error = "missing segment"
        else:
            error = None if expected_length == len(block) else "wrong total length"
        row = _record_row(
            first["file"], dict(first["fields"]), block, len(parts), error
        ) | {"record_id": origin}
        for _ in range(max(n_copies, 1)):
            yield row


def _record_row(
    file_path: str,
    fields: dict[str, str],
    block: bytes,
    n_segments: int,
    error: str | None,
) -> dict:
    head, payload = None, block
    if not error and fields.get("content-type", "").startswith("application/http"):
        try:
            head, payload = split_http(block)
        except MalformedDataError as exc:
            error = str(exc)
    return {
        "file": file_path,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "fields": fields,
        "http_head": head,
        "payload": None if error else payload,
        "n_segments": n_segments,
        "error": error,
    }
