"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records for HTML pages."""

import uuid
from base64 import b32encode
from hashlib import sha1
from typing import NamedTuple

RECORD_SCHEMA = (
    "page_id bigint, url string, record_id string, record_type string, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, refers_to_url string, refers_to_record string, "
    "payload binary"
)

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


class CorruptRecordError(ValueError):
    """Raised when a record's content does not match its headers."""


class Page(NamedTuple):
    """The id and URL of the page that a record captures or refers to."""

    page_id: int | None
    url: str

    def record_id(self, digest: str, date: str) -> str:
        """Return a deterministic id, so a revisit can reference a response written elsewhere."""
        name = f"{self.url} {self.page_id} {digest} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return b32encode(sha1(payload).digest()).decode()


def format_record(
    page: Page, payload: bytes, date: str, original: Page | None
) -> tuple[bytes, str]:
    """Serialize a page and return the record's bytes and id.

    If ``original`` is given, the record is a revisit without a payload; otherwise it is a response.
    """
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest, date),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": original.url,
            "Refers-To-Page-ID": original.page_id,
        }
    return (
        _format_head(_VERSION, fields) + block + _BLANK_LINE,
        fields["WARC-Record-ID"],
    )


def parse_record(record: bytes) -> tuple:
    """Parse a record into a `RECORD_SCHEMA` row, validating its lengths and payload digest."""
    version, fields, body = _parse_head(record)
    if version != _VERSION or body[int(fields["Content-Length"]) :] != _BLANK_LINE:
        raise CorruptRecordError(
            f"Record {fields.get('WARC-Record-ID')} is not framed as WARC"
        )
    _, http_headers, payload = _parse_head(body[: -len(_BLANK_LINE)])
    expected = int(http_headers["Content-Length"]), fields[
        "WARC-Payload-Digest"
    ].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), payload_digest(payload)) != expected:
        raise CorruptRecordError(
            f"The payload of record {fields['WARC-Record-ID']} has changed"
        )

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return (
        get_int_field("Page-ID"),
        fields["WARC-Target-URI"],
        fields["WARC-Record-ID"],
        fields["WARC-Type"],
        *expected,
        get_int_field("Refers-To-Page-ID"),
        fields.get("WARC-Refers-To-Target-URI"),
        fields.get("WARC-Refers-To"),
        payload if is_response else None,
    )


def _format_head(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_head(message: bytes) -> tuple[str, dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    start_line, *lines = head.decode().split("\r\n")
    return start_line, dict(line.split(": ", 1) for line in lines), body
