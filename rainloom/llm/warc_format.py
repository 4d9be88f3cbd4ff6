"""Serialize and parse individual WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE = re.compile(rb"\r?\n\r?\n")
CHUNK_SIZE_LINE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
LINE_END = re.compile(rb"\r?\n")


class MalformedDataError(ValueError):
    """Raised when input does not conform to the expected format. The message describes the problem."""


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + CRLF * 2


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lowercase names) and block of each record in a plain or gzipped archive."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(archive))
        if archive.startswith(GZIP_MAGIC)
        else io.BytesIO(archive)
    )
    try:
        for line in stream:
            if line.strip():
                yield _parse_record(line, stream)
    except (EOFError, OSError, zlib.error) as exc:
        raise MalformedDataError("broken compression") from exc


def _parse_record(
    version: bytes, stream: io.BufferedIOBase
) -> tuple[dict[str, str], bytes]:
    if not version.startswith(b"WARC/"):
        raise MalformedDataError("not a WARC record")
    fields, name = {}, None
    while line := stream.readline().rstrip(CRLF).decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    length = parse_non_negative_int(fields.get("content-length"))
    if length is None:
        raise MalformedDataError("no content length")
    # Read in chunks so that a corrupt Content-Length cannot trigger an oversized allocation.
    block = bytearray()
    while len(block) < length:
        if not (chunk := stream.read(min(length - len(block), 1 << 20))):
            raise MalformedDataError("truncated record")
        block += chunk
    return fields, bytes(block)


def parse_non_negative_int(value: str | None) -> int | None:
    return (
        int(value)
        if value and value.isascii() and value.isdigit() and len(value) < 19
        else None
    )


def encode_chunked(payload: bytes, size: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (payload[start : start + size] for start in range(0, len(payload), size))
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailer fields."""
    chunks, offset = [], 0
    while size_line := CHUNK_SIZE_LINE.match(body, offset):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        end = min(size_line.end() + size, len(body))
        if not (line_end := LINE_END.match(body, end)):
            break
        chunks.append(body[size_line.end() : end])
        offset = line_end.end()
    raise MalformedDataError("broken chunked framing")


def split_http(message: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (as text) and payload, decoding any chunked transfer encoding."""
    head, *body = BLANK_LINE.split(message, maxsplit=1)
    chunked = re.search(rb"(?im)^transfer-encoding:.*\bchunked\s*$", head)
    payload = b"".join(body)
    return head.decode("latin-1"), (
        decode_chunked(payload) if chunked and payload else payload
    )
