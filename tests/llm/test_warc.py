"""Tests for WARC round trips and for reading handcrafted files with out-of-order or corrupt segments."""

import gzip
import hashlib
from collections import Counter

import pytest

from rainloom.llm import queries, warc
from rainloom.llm.warc_format import MalformedDataError, decode_chunked
from rainloom.sources.tables import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import prose

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"5;note=1\r\nHello\r\nA\r\n, archive!\r\n0\r\nTrailer: x\r\n\r\n"
)


def _expected_records(pages: list[tuple]) -> Counter:
    record_counts = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            (page[0] for page in pages if page[2] == html and page[0] is not None),
            default=None,
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        record_counts[
            page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref
        ] += 1
    return record_counts


def _make_segment(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    response_headers = f"WARC-Type: response\r\nWARC-Record-ID: {origin_id}\r\nContent-Type: application/http;\r\n msgtype=response"
    continuation_headers = f"WARC-Type: continuation\r\nWARC-Record-ID: {origin_id}-{segment_number}\r\nWARC-Segment-Origin-ID: {origin_id}"
    total_length_header = (
        "" if total_length is None else f"WARC-Segment-Total-Length: {total_length}\r\n"
    )
    headers = f"WARC/1.0\r\n{response_headers if segment_number == 1 else continuation_headers}\r\nWARC-Segment-Number: {segment_number}\r\n{total_length_header}"
    return (
        f"{headers}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def _make_segments(
    origin_id: str, total_length: int = len(CHUNKED_RESPONSE)
) -> list[bytes]:
    blocks = [
        CHUNKED_RESPONSE[start : start + 8]
        for start in range(0, len(CHUNKED_RESPONSE), 8)
    ]
    return [
        _make_segment(origin_id, n, block, total_length if n == len(blocks) else None)
        for n, block in enumerate(blocks, 1)
    ]


def test_round_trip_query_returns_every_page(spark, tables):
    pages = spark.read.parquet(f"{tables}/pages.parquet").collect()
    assert Counter(
        map(
            tuple,
            queries.warc_round_trip(spark, tables).select(*RECORD_COLUMNS).collect(),
        )
    ) == _expected_records(pages)


def test_edge_case_pages_round_trip_when_chunked_and_segmented_across_files(
    spark, tmp_path
):
    # The payload deliberately mimics record and chunk boundaries.
    adversarial_html = (
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\x00😀" * 30
    )
    html_bodies = [
        None,
        "",
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
        adversarial_html,
        prose("long", 20_000),
        adversarial_html,
    ]
    pages = [
        (i, f"https://example.org/{i}", html) for i, html in enumerate(html_bodies)
    ]
    pages += [
        pages[6],
        pages[8],
        (None, None, adversarial_html),
        (None, "https://example.org/a b\r\nWARC-Type: x", "y" * 1000),
    ]
    path = str(tmp_path / "archives")
    pages_df = corpus.with_conflicting_columns(
        create_local_dataframe(spark, pages, PAGE_SCHEMA)
    )
    warc.write_warc(
        pages_df, path, segment_bytes=700, chunk_bytes=333, records_per_file=7
    )
    files = list((tmp_path / "archives").glob("*.warc.gz"))
    assert len(files) > 20 and all(
        gzip.decompress(file.read_bytes())[:10] in (b"WARC/1.1\r\n", b"")
        for file in files
    )

    records_df = warc.read_warc(spark, path)
    assert Counter(
        map(tuple, warc.index_captures(records_df).select(*RECORD_COLUMNS).collect())
    ) == _expected_records(pages)
    long_record = records_df.filter("url = 'https://example.org/7'").first()
    assert (
        long_record.payload.decode() == html_bodies[7]
        and long_record.n_segments > 100
        and "chunked" in long_record.http_head
    )


def test_read_warc_reassembles_segments_in_order_and_reports_errors(spark, tmp_path):
    valid_segments = _make_segments("whole")
    gap_segments = _make_segments("gap")
    plain_segments = (
        valid_segments[::-2]
        + gap_segments[:3]
        + gap_segments[4:]
        + _make_segments("headless")[1:]
        + valid_segments[2:4]
    )
    gzip_segments = (
        valid_segments[-2::-2] + _make_segments("long", 5) + _make_segments("open")[:-1]
    )
    (tmp_path / "a.warc").write_bytes(b"".join(plain_segments))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(gzip_segments)))
    (tmp_path / "c.warc").write_bytes(
        _make_segment("cut", 1, CHUNKED_RESPONSE[:-25], len(CHUNKED_RESPONSE) - 25)
        + valid_segments[1][:-9]
    )
    (tmp_path / "d.warc.gz").write_bytes(gzip.compress(valid_segments[1])[:30])
    actual = Counter(
        (row.record_id, row.payload, row.error)
        for row in warc.read_warc(spark, str(tmp_path)).collect()
    )
    assert actual == Counter(
        [
            ("whole", b"Hello, archive!", None),
            *(
                (origin_id, None, "missing segment")
                for origin_id in ("gap", "headless", "open")
            ),
            ("long", None, "wrong total length"),
            ("cut", None, "broken chunked framing"),
            (None, None, "truncated record"),
            (None, None, "broken compression"),
        ]
    )


@pytest.mark.parametrize(
    "body",
    [b"5\r\nHello\r\n", b"6\r\nHello\r\r0\r\n\r\n", b"-1\r\n", b"f" * 30 + b"\r\nx"],
)
def test_decode_chunked_rejects_malformed_framing(body):
    with pytest.raises(MalformedDataError):
        decode_chunked(body)


def test_empty_dataframe_writes_empty_archive(spark, tmp_path):
    warc.write_warc(
        create_local_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path / "none")
    )
    assert warc.index_captures(warc.read_warc(spark, str(tmp_path / "none"))).isEmpty()
