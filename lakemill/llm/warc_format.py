"""Build and parse WARC 1.1 (ISO 28500) web page records. Each is a separate gzip member to allow random access."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

# Standard WARC profile for a revisit record whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP, _LEVEL = 31, 3
_HEADER_TERMINATOR = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A parsed record. A revisit has no `payload`, only the payload size and digest of the page it `refers_to`."""

    page_id: int
    target_uri: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the `warcinfo` record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _record(headers, b"software: lakemill\r\nformat: WARC File Format 1.1\r\n")


def build_page_record(
    archive: str,
    date: str,
    page_id: int,
    url: str,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    """Build a response record, or a revisit of page `refers_to` if given. Record ids are scoped to `archive`."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(archive, page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = _format_headers(
        "HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8"}, len(payload)
    )
    if refers_to is None:
        return _record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(archive, refers_to),
        "Refers-To-Page-ID": refers_to,
    }
    return _record(headers | revisit_headers, http_headers)


def parse_record(member: bytes) -> WarcRecord:
    """Parse a record from `build_page_record`. Raise `ValueError` on a payload length or digest mismatch."""
    headers, body = _parse_message(zlib.decompress(member, _GZIP))
    http_headers, payload = _parse_message(body[: int(headers["Content-Length"])])
    record_fields = (
        int(headers["Page-ID"]),
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
    )
    size_and_digest = int(http_headers["Content-Length"]), headers[
        "WARC-Payload-Digest"
    ].removeprefix("sha1:")
    if headers["WARC-Type"] == "revisit":
        return WarcRecord(
            *record_fields, int(headers["Refers-To-Page-ID"]), *size_and_digest, None
        )
    if (len(payload), payload_digest(payload)) != size_and_digest:
        raise ValueError(f"The payload of {headers['WARC-Record-ID']} is damaged.")
    return WarcRecord(*record_fields, None, *size_and_digest, payload)


def _record_id(scope: str, name: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{scope}#{name}').urn}>"


def _record(headers: dict[str, object], block: bytes) -> bytes:
    compressor = zlib.compressobj(_LEVEL, wbits=_GZIP)
    return (
        compressor.compress(
            _format_headers("WARC/1.1", headers, len(block))
            + block
            + _HEADER_TERMINATOR
        )
        + compressor.flush()
    )


def _format_headers(
    start_line: str, headers: dict[str, object], content_length: int
) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {content_length}",
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_HEADER_TERMINATOR)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )
