"""Encode and decode WARC 1.1 records (ISO 28500) and the chunked HTTP messages they contain (RFC 9112)."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class CorruptWarcError(Exception):
    """Raised when the rest of a file cannot be parsed as WARC records."""


def parse_int(text: str | None, bits: int = 64) -> int | None:
    """Parse a header value as a signed integer, returning None if it is invalid or overflows ``bits`` bits."""
    if (
        text
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(1 << bits - 1) <= int(text) < 1 << bits - 1
    ):
        return int(text)
    return None


def encode_chunked(payload: bytes, chunk_size: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, ignoring extensions and trailers. Return None if the framing is malformed."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        start = size_line.end()
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        if not (line_end := _LINE_END.match(body, min(start + size, len(body)))):
            break
        chunks.append(body[start : start + size])
        offset = line_end.end()
    return None


def _encode_record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_PUNCTUATION)


def encode_capture_records(
    capture: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield a page's revisit record, or its response and continuation records, without trailing blank lines."""
    origin_id = capture["record_id"]
    common_fields = {"WARC-Date": date, "WARC-Target-URI": _encode_uri(capture["url"])}
    response_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['digest']).decode()}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original := capture["original"]:
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        }
        yield _encode_record(response_fields | revisit_fields, _HTTP_HEAD)
        return
    block = _HTTP_HEAD + encode_chunked(capture["payload"], chunk_bytes)
    segments = [
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    ]
    yield _encode_record(
        response_fields | {"WARC-Segment-Number": 1 if len(segments) > 1 else None},
        segments[0],
    )
    for segment_number, segment in enumerate(segments[1:], 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin_id}#{segment_number}').urn}>",
            **common_fields,
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(segments) else None
            ),
        }
        yield _encode_record(continuation_fields, segment)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the first line."""
    lines = _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split("\n")[
        1:
    ]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def split_records(content: bytes) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """Yield each record's raw header, parsed fields and content block, decompressing gzip input on the fly."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for first_line in filter(bytes.strip, iter(stream.readline, b"")):
            if not first_line.startswith(b"WARC/"):
                raise CorruptWarcError("no record starts here")
            lines = [first_line]
            while (line := stream.readline()).strip():
                lines.append(line)
            header = b"".join(lines)
            fields = _parse_header_fields(header)
            length = parse_int(fields.get("content-length"), bits=32)
            if length is None or len(block := stream.read(length)) != length:
                raise CorruptWarcError("a record is cut off")
            yield header, fields, block
    except (EOFError, OSError, zlib.error) as error:
        raise CorruptWarcError(error) from error


def _extract_http_payload(block: bytes) -> bytes | None:
    blank_line = _BLANK_LINE.search(block)
    header, body = (
        (block[: blank_line.start()], block[blank_line.end() :])
        if blank_line
        else (block, b"")
    )
    return (
        decode_chunked(body)
        if _parse_header_fields(header)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
        else body
    )


def _matches_digest(payload: bytes, expected_digest: str) -> bool:
    """Check the payload against a Base32 or hex digest. Missing digests and unsupported algorithms pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )


def decode_record(header: bytes, block: bytes, error: str | None = None) -> dict:
    """Decode a complete record into a row. For HTTP messages, the payload is the body without chunk framing."""
    fields = _parse_header_fields(header)
    payload = None
    if not error and fields.get("warc-type") != "revisit":
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        payload = _extract_http_payload(block) if is_http else block
        if payload is None:
            error = "bad chunk framing"
        elif not _matches_digest(payload, fields.get("warc-payload-digest", "")):
            payload, error = None, "wrong payload digest"
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": parse_int(fields.get("page-id")),
        "refers_to": fields.get("warc-refers-to"),
        "payload": payload,
        "problem": error,
    }
