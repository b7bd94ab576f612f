"""Serialization and parsing of WARC 1.1 (ISO 28500) response and revisit records."""

import base64
import hashlib
import re
import uuid
from urllib.parse import quote

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, payload binary, payload_digest string, "
    "refers_to_record string"
)

_END_OF_HEADER = _END_OF_RECORD = b"\r\n\r\n"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "urn:x-unknown"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def record_id(page_id: int | None, url: str | None, sha1: bytes) -> str:
    """Derive a deterministic id from the page, so a revisit can reference a record written by another task."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {sha1.hex()} {url!r}").urn


def format_record(page: dict, date: str) -> tuple[str, bytes]:
    """Serialize a page to (record id, bytes): a revisit record if it has an `original`, otherwise a response."""
    original = page["original"]
    block = _HTTP_HEADER % page["payload_bytes"] + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{(identifier := record_id(page['page_id'], page['url'], page['sha1']))}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_base32(page['sha1'])}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": f"<{record_id(original['page_id'], original['url'], page['sha1'])}>",
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return identifier, b"".join(
        (header.encode(), _END_OF_HEADER, block, _END_OF_RECORD)
    )


def parse_record(content: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at `offset`, returning a `RECORD_SCHEMA` row and the next offset. Raise if it is corrupt."""
    header_end = content.index(_END_OF_HEADER, offset)
    version, *lines = content[offset:header_end].decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(_END_OF_HEADER)
    block_end = block_start + int(fields["Content-Length"])
    if not version.startswith("WARC/") or not content.startswith(
        _END_OF_RECORD, block_end
    ):
        raise ValueError(f"no whole WARC record at offset {offset}")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = content[
            content.index(_END_OF_HEADER, block_start) + len(_END_OF_HEADER) : block_end
        ]
        if _base32(hashlib.sha1(payload).digest()) != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
    row = {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": (
            None
            if fields["WARC-Target-URI"] == _UNKNOWN_URL
            else fields["WARC-Target-URI"]
        ),
        "payload": payload,
        "payload_digest": digest,
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
    }
    return row, block_end + len(_END_OF_RECORD)


def _target_uri(url: str | None) -> str:
    return (
        _UNKNOWN_URL
        if url is None
        else _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)
    )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
