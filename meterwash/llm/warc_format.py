"""Serialize and parse the subset of the WARC 1.1 format (ISO 28500) used by the archive jobs."""

import re
import uuid
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"

# Custom header fields that link records to their source rows.
PAGE_ID_HEADER = "Page-ID"
ORIGINAL_PAGE_ID_HEADER = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\s\x00-\x1f\x7f]")
_CHUNK_BYTES = 1 << 20


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: Mapping | None,
) -> bytes:
    """Build a ``response`` record, or a ``revisit`` record if ``original`` (its ``page_id`` and ``url``) is given."""
    digest = payload_digest(payload)
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_HEADER: page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            ORIGINAL_PAGE_ID_HEADER: original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + RECORD_END


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return b32encode(sha1(payload).digest()).decode()


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including its terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(len(b"WARC/1.1\r\n"))) in (b"\r\n", b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError("a record does not begin with a WARC version")
    lines = [line]
    while line and lines[-1] not in (b"\r\n", b"\n"):
        lines.append(stream.readline())
        if not lines[-1]:
            raise EOFError("the archive ends inside a header")
    return b"".join(lines)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip() for name, colon, value in pairs if colon}


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block that follows a header, in chunks of bounded size."""
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record does not state its length")
    remaining = int(fields["content-length"])
    while remaining:
        if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            raise EOFError("the archive ends inside a record")
        remaining -= len(chunk)
        yield chunk


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")
