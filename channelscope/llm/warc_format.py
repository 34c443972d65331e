"""Encode and decode WARC 1.1 response and revisit records, each as a separate gzip member to allow random access."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from typing import NamedTuple
from urllib.parse import quote

from channelscope.errors import InputError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a missing URL, since the format requires WARC-Target-URI.
NO_URL = "urn:x-unknown:url"
_END_OF_HEADERS = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A WARC record. A revisit holds its response's ``record_id`` in ``refers_to`` and has no payload once decoded."""

    page_id: int | None
    url: str | None
    record_type: str
    record_id: str
    refers_to: str | None
    payload_digest: str
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in upper-case base32, following the WARC convention."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def encode_record(
    record: Record, date: str, content_type: str, compression_level: int
) -> bytes:
    """Encode a record deterministically as a gzip member. A revisit keeps the HTTP headers but omits the payload."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {len(record.payload)}".encode()
    block = (
        http_headers + _END_OF_HEADERS + (b"" if record.refers_to else record.payload)
    )
    target_uri = (
        NO_URL
        if record.url is None
        else _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), record.url)
    )
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "WARC-Profile": record.refers_to and REVISIT_PROFILE,
        "WARC-Refers-To": record.refers_to,
        "Page-ID": record.page_id,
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
    return gzip.compress(
        _END_OF_HEADERS.join([header.encode(), block, b""]), compression_level, mtime=0
    )


def decode_record(member: bytes) -> Record:
    """Decode the output of ``encode_record``, raising an error if the gzip checksum or content length is invalid."""
    header, _, body = gzip.decompress(member).partition(_END_OF_HEADERS)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or body[int(fields["Content-Length"]) :] != _END_OF_HEADERS
    ):
        raise InputError("a byte range of the index is not one whole WARC record")
    _, _, payload = body.removesuffix(_END_OF_HEADERS).partition(_END_OF_HEADERS)
    return Record(
        page_id=int(fields["Page-ID"]) if "Page-ID" in fields else None,
        url=None if fields["WARC-Target-URI"] == NO_URL else fields["WARC-Target-URI"],
        record_type=fields["WARC-Type"],
        record_id=fields["WARC-Record-ID"],
        refers_to=fields.get("WARC-Refers-To"),
        payload_digest=fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        payload=None if fields["WARC-Type"] == "revisit" else payload,
    )
