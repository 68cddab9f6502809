"""Build and parse WARC 1.1 records (ISO 28500), and format their CDXJ index lines."""

import json
import re
from collections.abc import Iterator
from datetime import datetime
from hashlib import sha1
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

from readerpulse.llm.zip_directory import ArchiveError

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, "
    "refers_to string, stated_digest string, http_headers string, payload binary"
)

_URL_PARTS = re.compile(r"(?:[a-z]+://)?(?:www\.)?([^/?#]*)(.*)")
_HEADER_END = re.compile(rb"\r?\n\r?\n")


def encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL as header-safe printable ASCII, defaulting to ``about:blank`` if it is missing."""
    return quote(url or "about:blank", safe=punctuation)


def build_page_record(
    page_id: int | None,
    uri: str,
    payload: bytes,
    original_id: int | None,
    captured_at: datetime,
) -> bytes:
    """Build a response record, or a revisit record with no payload if the page duplicates page ``original_id``."""
    digest = sha1(payload).hexdigest()
    is_revisit = original_id is not None
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_headers.encode() + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest}>",
        "WARC-Page-ID": page_id,
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        headers["WARC-Refers-To"] = f"<urn:page:{original_id}:{digest}>"
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def format_index_line(
    uri: str, captured_at: datetime, filename: str, offset: int, length: int
) -> str:
    """Format a CDXJ index line with a SURT-style sort key (the URL with its host labels reversed)."""
    host, url_suffix = _URL_PARTS.fullmatch(uri.lower()).groups()
    fields = json.dumps(
        {"url": uri, "filename": filename, "offset": offset, "length": length}
    )
    return f"{','.join(reversed(host.split('.')))}){url_suffix} {captured_at:%Y%m%d%H%M%S} {fields}\n"


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse an uncompressed WARC stream into ``RECORD_SCHEMA`` rows. Payloads are not decoded."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"Expected a WARC record, found {line[:40]!r}")
        headers = _parse_headers(stream)
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ArchiveError(
                f"Record {headers.get('warc-record-id')} has no length or is cut short"
            )
        http_headers = None
        if headers.get("content-type", "").startswith("application/http"):
            header_bytes, block, *_ = *_HEADER_END.split(block, maxsplit=1), b""
            http_headers = header_bytes.decode("latin-1")
        page_id = headers.get("warc-page-id", "")
        yield {
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type"),
            "page_id": (
                int(page_id) if re.fullmatch(r"-?[0-9]{1,19}", page_id) else None
            ),
            "url": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "refers_to": headers.get("warc-refers-to"),
            "stated_digest": headers.get("warc-payload-digest"),
            "http_headers": http_headers,
            "payload": block,
        }


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    return headers
