"""Serialize and parse individual WARC records (ISO 28500) and their CDXJ index lines."""

import base64
import gzip
import hashlib
import json
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from urllib.parse import quote

PAGE_ID_HEADER = "Rooftree-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_SHA1_BASE32_LENGTH = 32


def build_record(page: dict, fetched_at: datetime) -> tuple[bytes, dict]:
    """Return a page's WARC record as a standalone gzip member, along with a partial index entry.

    If ``original`` refers to another page, build a revisit record for it and omit the payload.
    """
    payload = page["payload"]
    page_id = page["page_id"]
    original_id = page["original"]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    url = quote(page["url"], safe=string.punctuation) or f"urn:page:{page_id}"

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_page_id} {digest}').urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        payload if original_id is None else b""
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original_id),
        }
    record = _format_header("WARC/1.1", fields) + block + _HEADER_END
    mime = "text/html" if original_id is None else "warc/revisit"
    return gzip.compress(record, 1, mtime=0), {
        "url": url,
        "mime": mime,
        "digest": digest,
    }


def parse_record(data: bytes) -> dict:
    """Parse the fields and payload of a plain or gzipped record. Raise ``ValueError`` if corrupt."""
    record = b"".join(decompress_gzip([data])) if data.startswith(_GZIP_MAGIC) else data
    header, _, body = record.partition(_HEADER_END)
    version, *lines = header.decode(errors="replace").split("\r\n")
    split_lines = (line.partition(":") for line in lines)
    fields = {name.strip().lower(): value.strip() for name, _, value in split_lines}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError(
            "The index points at something that is not a whole WARC record."
        )

    payload = body[:length]
    page_id = fields.get(PAGE_ID_HEADER.lower())
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_HEADER_END)[2]
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": _digest_to_hex(fields.get("warc-payload-digest", "")),
        "payload": payload,
    }


def format_index_line(entry: dict, fetched_at: datetime) -> bytes:
    """Format a CDXJ line. Its sort key is the URL with the host reversed: ``com,example)/a``."""
    host, _, path = entry["url"].lower().split("://", 1)[-1].partition("/")
    key = f"{','.join(reversed(host.split('.')))})/{path}"
    return f"{key} {fetched_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n".encode()


def parse_index(chunks: Iterable[bytes]) -> Iterator[tuple[str, int, int]]:
    """Yield the file name, offset and length from each index line."""
    for line in _iter_lines(chunks):
        if line.strip() and not line.startswith(b"!meta "):
            entry = json.loads(line.split(b" ", 2)[-1])
            yield entry["filename"], int(entry["offset"]), int(entry["length"])


def decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WINDOW)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("A gzip member is cut short.")


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_END


def _digest_to_hex(digest: str) -> str | None:
    algorithm, _, value = digest.partition(":")
    if algorithm.lower() == "sha1" and len(value) == _SHA1_BASE32_LENGTH:
        return base64.b32decode(value, casefold=True).hex()
    return value.lower() or None


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder
