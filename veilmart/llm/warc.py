"""Serialize and parse individual WARC 1.1 records and their CDXJ index lines."""

import base64
import hashlib
import json
import string
import zlib
from collections.abc import Mapping
from datetime import UTC, datetime
from urllib.parse import quote

from veilmart.llm.zip_directory import BrokenArchiveError

GZIP_WBITS = 16 + zlib.MAX_WBITS

# Standard WARC profile URI for revisit records with an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_SIGNATURE = b"\x1f\x8b"
_GZIP_LEVEL = 3
_HEADER_TERMINATOR = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, without the WARC ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Make a URL header-safe by percent-encoding whitespace, control and non-ASCII characters."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def format_record(page: Mapping, captured_at: datetime) -> tuple[bytes, dict]:
    """Return a page's WARC record as a standalone gzip member, along with its index fields.

    ``page`` must contain ``page_id``, ``url``, ``record_id``, ``payload`` and ``original``. If
    ``original`` is set (with ``record_id`` and ``url``), a revisit record with no payload is built.
    """
    payload = page["payload"]
    original = page["original"]
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    uri = target_uri(page["url"])
    digest = f"sha1:{payload_digest(payload)}"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    record = zlib.compress(
        _format_headers("WARC/1.1", headers) + block + _HEADER_TERMINATOR,
        _GZIP_LEVEL,
        GZIP_WBITS,
    )
    mime = "warc/revisit" if original else "text/html"
    return record, {"url": uri, "mime": mime, "status": 200, "digest": digest}


def parse_record(raw: bytes) -> dict:
    """Parse a gzipped or uncompressed WARC record, verifying the payload digest of responses."""
    try:
        record = (
            zlib.decompress(raw, GZIP_WBITS) if raw.startswith(_GZIP_SIGNATURE) else raw
        )
    except zlib.error as error:
        raise BrokenArchiveError(f"a record cannot be decompressed: {error}") from error
    headers, body = _parse_message(record)
    content_length = headers.get("content-length", "")
    if (
        not record.startswith(b"WARC/")
        or not content_length.isdecimal()
        or len(body) < int(content_length)
    ):
        raise BrokenArchiveError("the index does not point at a whole WARC record")

    payload = body[: int(content_length)]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_HEADER_TERMINATOR)[2]
    record_type = headers.get("warc-type")
    expected_digest = headers.get("warc-payload-digest", "")
    if record_type == "revisit":
        payload = None
        digest = expected_digest.removeprefix("sha1:") or None
    else:
        digest = payload_digest(payload)
        if (
            len(expected_digest) == len(f"sha1:{digest}")
            and expected_digest.upper() != f"SHA1:{digest}"
        ):
            raise BrokenArchiveError(
                f"the payload of {headers.get('warc-record-id')} has changed"
            )
    page_id = headers.get("warc-page-id", "")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": record_type,
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "original_id": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }


def format_index_line(entry: Mapping, captured_at: datetime) -> str:
    """Format a CDXJ line that sorts by SURT key (reversed host, then path) and timestamp."""
    normalized_url = entry["url"].lower().partition("#")[0].split("://", 1)[-1]
    host, _, path = normalized_url.partition("/")
    surt_key = f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
    return (
        f"{surt_key} {captured_at.astimezone(UTC):%Y%m%d%H%M%S} {json.dumps(entry)}\n"
    )


def parse_index_line(line: bytes) -> dict | None:
    """Parse a CDXJ line into an index entry, or return None for a blank or header line."""
    if not line.strip() or line.startswith(b"!meta "):
        return None
    try:
        entry = json.loads(line.split(b" ", 2)[2])
        byte_range = {name: int(entry[name]) for name in ("offset", "length")}
        return entry | byte_range | {"filename": str(entry["filename"])}
    except (LookupError, TypeError, ValueError) as error:
        raise BrokenArchiveError(
            f"an index line cannot be read: {line[:80]!r}"
        ) from error


def _format_headers(start_line: str, headers: Mapping) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_HEADER_TERMINATOR)
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body
