"""Read and write WARC 1.1 records of captured pages, with one gzip member per record."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

DEFAULT_URL = "about:blank"

# Standard WARC profile for a revisit whose payload is identical to that of another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP, _LEVEL = 31, 3
_READ_BYTES = 2**15
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """Metadata of a response or revisit record, including its byte range in the archive."""

    url: str
    date: str
    offset: int
    length: int
    record_type: str
    payload_digest: str | None
    payload_bytes: int | None
    page_id: int | None
    refers_to: int | None


def build_warcinfo_record(archive_path: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(archive_path),
        "WARC-Date": date,
        "WARC-Filename": archive_path.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return _record(fields, b"software: hearthmark\r\nformat: WARC File Format 1.1\r\n")


def build_page_record(
    page_id: int, url: str | None, date: str, payload: bytes, refers_to: int | None
) -> bytes:
    """Build a response record, or a header-only revisit record if ``refers_to`` is set."""
    digest = _payload_digest(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(f"{page_id}/{digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or DEFAULT_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if refers_to is None:
        return _record(
            fields, _serialize_header("HTTP/1.1 200 OK", http_headers) + payload
        )
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(f"{refers_to}/{digest}"),
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": refers_to,
    }
    return _record(fields, _serialize_header("HTTP/1.1 200 OK", http_headers))


def iter_captures(stream: BinaryIO) -> Iterator[tuple[Capture, bytes | None]]:
    """Yield ``(capture, payload)`` for each response and ``(capture, None)`` for each revisit.

    Size and digest are computed from the payload for responses and read from the headers for
    revisits. A corrupt record raises an error.
    """
    for offset, length, record in _iter_gzip_members(stream):
        fields, body = _parse_header(record)
        size = _parse_int(fields.get("content-length"))
        if (
            not record.startswith(b"WARC/")
            or size is None
            or body[size:] != _BLANK_LINE
        ):
            raise ValueError(
                f"The gzip member at byte {offset} is not one whole WARC record."
            )
        record_type = fields.get("warc-type")
        http_headers, payload = _parse_header(body[:size])
        if record_type == "response":
            payload_info = _payload_digest(payload), len(payload)
        elif record_type == "revisit":
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            payload_info = (
                digest or None,
                _parse_int(http_headers.get("content-length")),
            )
            payload = None
        else:
            continue
        page_ids = (
            _parse_int(fields.get(name)) for name in ("page-id", "refers-to-page-id")
        )
        url = fields["warc-target-uri"]
        date = fields["warc-date"]
        yield Capture(
            url, date, offset, length, record_type, *payload_info, *page_ids
        ), payload


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _parse_int(field: str | None) -> int | None:
    return int(field) if field and field.removeprefix("-").isdecimal() else None


def _serialize_header(start_line: str, fields: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _record(fields: dict, block: bytes) -> bytes:
    header = _serialize_header("WARC/1.1", fields | {"Content-Length": len(block)})
    return zlib.compress(header + block + _BLANK_LINE, _LEVEL, _GZIP)


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        parts = [decompressor.decompress(buffer)]
        bytes_read = len(buffer)
        while not decompressor.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError(
                    f"The archive ends within the record at byte {offset}."
                )
            parts.append(decompressor.decompress(chunk))
            bytes_read += len(chunk)
        buffer = decompressor.unused_data
        yield offset, bytes_read - len(buffer), b"".join(parts)
        offset += bytes_read - len(buffer)
