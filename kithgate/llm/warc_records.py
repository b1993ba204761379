"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
from dataclasses import dataclass
from uuid import NAMESPACE_URL, uuid5

import regex

BLANK_LINE = b"\r\n\r\n"

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Extension header field that stores the page's ID in the source table.
PAGE_ID_FIELD = "Kithgate-Page-ID"

PLACEHOLDER_URL = "about:blank"


@dataclass(frozen=True)
class Record:
    """A parsed WARC record: header `fields` keyed by lowercase name, and the `payload` without HTTP headers."""

    fields: dict[str, str]
    payload: bytes

    @property
    def page_id(self) -> int | None:
        """The page ID, or None if the record was not written from a table."""
        raw_id = self.fields.get(PAGE_ID_FIELD.lower())
        return None if raw_id is None else int(raw_id)


def format_target_uri(url: str | None) -> str:
    """Percent-encode control characters and spaces for use in a header. A missing or empty URL gets a placeholder."""
    return (
        regex.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)
        if url
        else PLACEHOLDER_URL
    )


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    page_id: int, url: str | None, payload: bytes, date: str, original: dict | None
) -> bytes:
    """Serialize a response record, or a revisit record without the payload if `original` is given.

    `original` holds the `page_id` and `url` of the response that stores the payload.
    """
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + BLANK_LINE + (b"" if original else payload)
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": format_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], date, digest
            ),
            "WARC-Refers-To-Target-URI": format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return warc_header.encode() + BLANK_LINE + block + BLANK_LINE


def parse_record(content: bytes) -> Record:
    """Parse a single WARC record. Raises ValueError if it is malformed or truncated."""
    header, _, body = content.partition(BLANK_LINE)
    version, *lines = regex.split(r"\r\n(?![ \t])", header.decode(errors="replace"))
    fields = {
        name.lower(): value.strip(" \t\r\n")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("not a whole WARC record")
    is_http = fields.get("content-type", "").startswith("application/http")
    return Record(
        fields, body[:length].partition(BLANK_LINE)[2] if is_http else body[:length]
    )


def _record_id(page_id: int, url: str | None, date: str, digest: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{format_target_uri(url)} {date} {digest} {page_id}')}>"
