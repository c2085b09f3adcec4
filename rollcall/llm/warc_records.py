"""WARC records as single gzip members: written, and read back from their bytes."""

from __future__ import annotations

import hashlib
import re
import zlib

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = 16 + zlib.MAX_WBITS
_UNSAFE = re.compile(r"[\x00-\x20\x7f<>]")


def record_uri(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def page_of(uri: str | None) -> int | None:
    """The page ID in a record's URI, in angle brackets or not."""
    number = (uri or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def compress(data: bytes, level: int = 3) -> bytes:
    """One gzip member."""
    packer = zlib.compressobj(level, zlib.DEFLATED, _GZIP)
    return packer.compress(data) + packer.flush()


def decompress(data: bytes) -> bytes:
    return zlib.decompress(data, _GZIP)


def make_record(
    page_id: int | None, url: str | None, date: str, digest: str, size: int, payload: bytes | None, refers_to: int | None = None
) -> bytes:
    """A response record, or without payload a revisit of the record of page `refers_to`.

    Both hold the HTTP headers, which give the payload's full size.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    target = _UNSAFE.sub(lambda found: f"%{ord(found[0]):02X}", url) if url else record_uri(page_id)
    headers = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": f"<{record_uri(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if payload is None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{record_uri(refers_to)}>"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    return compress(head.encode("utf-8") + block + b"\r\n\r\n")


def _headers(lines: bytes) -> dict[str, str]:
    return {name: value.strip() for line in lines.decode("utf-8").split("\r\n")[1:] for name, _, value in [line.partition(":")]}


def read_record(member: bytes) -> dict:
    """Page ID, record type, payload (None for revisits), its size and digest, and the page that a revisit refers to.

    A response's digest is taken anew from its payload and must be the recorded one.
    """
    head, _, rest = decompress(member).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    recorded = warc["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = warc["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != recorded:
        raise ValueError(f"damaged payload in record {warc['WARC-Record-ID']}")
    return {
        "page_id": page_of(warc["WARC-Record-ID"]),
        "record_type": warc["WARC-Type"],
        "payload": payload if is_response else None,
        "payload_bytes": len(payload) if is_response else int(_headers(http)["Content-Length"]),
        "payload_digest": recorded,
        "refers_to": page_of(warc.get("WARC-Refers-To")),
    }
