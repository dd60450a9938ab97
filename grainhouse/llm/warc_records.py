"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import string
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

END_OF_RECORD = b"\r\n\r\n"

_MAX_HEADER_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when the input is not a well-formed WARC record."""


class RecordHeader(NamedTuple):
    """A record's raw header bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(
    record_id: str, url: str, date: str, payload: bytes, refers_to: str | None
) -> bytes:
    """Build an HTML response record, or a revisit record with only the HTTP header if `refers_to` is set."""
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = refers_to
    block = http_header if refers_to else http_header + payload
    return (
        _serialize_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + END_OF_RECORD
    )


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next record header, or return None at the end of the stream."""
    line = b"\n"
    while line in (b"\n", b"\r\n"):
        line = stream.readline(_MAX_HEADER_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not begin with a WARC version")
    raw = bytearray(line)
    while line not in (b"\n", b"\r\n"):
        line = stream.readline(_MAX_HEADER_BYTES - len(raw))
        if not line:
            raise CorruptArchiveError("a header does not end")
        raw += line
    return RecordHeader(bytes(raw), parse_fields(raw))


def read_content_block(stream: BinaryIO, header: RecordHeader) -> Iterator[bytes]:
    """Yield the content block of the record whose `header` was just read, in chunks of bounded size."""
    content_length = header.fields.get("content-length", "")
    if not content_length.isdecimal() or len(content_length) > 18:
        raise CorruptArchiveError("a record has no valid Content-Length")
    remaining = int(content_length)
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("a record is cut short")
        remaining -= len(chunk)
        yield chunk


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into fields keyed by lowercase name, skipping the start line."""
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    parts = (line.partition(":") for line in unfolded.split("\n")[1:] if line)
    return {name.lower(): value.strip() for name, _, value in parts}


def _serialize_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    return "\r\n".join(
        [start_line, *(f"{name}: {value}" for name, value in fields.items()), "", ""]
    ).encode()
