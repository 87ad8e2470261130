"""Encoding and parsing of gzipped WARC records, with record boundary detection from any offset."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

# `offset` and `length` locate the gzip member. `headers` holds all WARC fields by lowercase name.
# `payload` is the content block without any HTTP headers, in its original encoding.
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)

GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maximum size of a DEFLATE stored (uncompressed) block before another block header is required.
STORED_BLOCK_BYTES = 65535

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024
_BUFFER_BYTES = 1024**2
_VERSION_PATTERN = re.compile(rb"WARC/\d\.\d+\r\n")


def encode_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    record_id: str,
    refers_to: str | None,
    date: str,
) -> bytes:
    """Encode a response record as a gzip member, or a revisit record if `refers_to` is set."""
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    block = http_head.encode() + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "WARC-Refers-To": refers_to,
        "WARC-Profile": refers_to and REVISIT_PROFILE,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0
    )


def records_in_range(
    file: pa.NativeFile, path: str, byte_range: range
) -> Iterator[dict]:
    """Yield the records that start in `byte_range`. The last one may extend well past its end."""
    reader = _ArchiveReader(file)
    offset = (
        next(filter(reader.starts_record, reader.candidates(byte_range)), None)
        if byte_range[0]
        else 0
    )
    if offset is None:
        return
    while offset < min(byte_range.stop, reader.size) and (
        member := reader.member_at(offset)
    ):
        yield {
            "archive": path,
            "offset": offset,
            "length": member.end - offset,
            **_parse_record(member),
        }
        offset = member.end
    # The next split would silently skip a corrupt record, so raise the error here.
    if not reader.starts_record(offset):
        raise ValueError(f"{path} is damaged at or shortly after byte {offset}")


class _GzipMember(NamedTuple):
    end: int
    headers: dict[str, str]
    block: bytes


class _ArchiveReader:
    """Buffered reader that scans a file for gzip members."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.size = file.size()
        self._file = file
        self._start = 0
        self._buffer = b""

    def candidates(self, byte_range: range) -> Iterator[int]:
        """Yield the offset of each gzip magic number that starts in `byte_range`."""
        for start in range(
            byte_range.start, min(byte_range.stop, self.size), _READ_BYTES
        ):
            data = self._read(
                start, min(_READ_BYTES, byte_range.stop - start) + len(GZIP_MAGIC) - 1
            )
            yield from (
                start + match.start() for match in re.finditer(GZIP_MAGIC, data)
            )

    def starts_record(self, offset: int) -> bool:
        """Check that valid records run from `offset` to EOF or for more than one stored block.

        One valid record isn't enough: a payload that is itself an archive can be stored verbatim,
        so its nested records would look like top-level ones.
        """
        target_offset = min(offset + STORED_BLOCK_BYTES + 1, self.size)
        while offset < target_offset and (member := self.member_at(offset)):
            offset = member.end
        return offset >= target_offset

    def member_at(self, offset: int) -> _GzipMember | None:
        """Read the record at `offset`.

        Returns None if its checksum, version line, header or content length is invalid.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        record = bytearray()
        while not decompressor.eof:
            data = self._read(offset, _READ_BYTES)
            try:
                record += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not b"WARC/".startswith(record[:5]):
                return None
            offset += len(data) - len(decompressor.unused_data)
        raw_header, _, body = bytes(record).partition(b"\r\n\r\n")
        headers = _parse_headers(raw_header)
        length = headers.get("content-length", "")
        if (
            not _VERSION_PATTERN.match(raw_header)
            or not length.isdecimal()
            or body[int(length) :] != b"\r\n\r\n"
        ):
            return None
        return _GzipMember(offset, headers, body[: int(length)])

    def _read(self, offset: int, size: int) -> bytes:
        end = min(offset + size, self.size)
        if offset < self._start or end > self._start + len(self._buffer):
            self._start = offset
            self._buffer = self._file.read_at(
                min(_BUFFER_BYTES, self.size - offset), offset
            )
        return self._buffer[offset - self._start : end - self._start]


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, unfolding continuation lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.lower(): value.strip()
        for name, _, value in (x.partition(":") for x in lines)
    }


def _parse_record(member: _GzipMember) -> dict:
    headers = member.headers
    http_head = None
    payload = member.block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_head, _, payload = payload.partition(b"\r\n\r\n")
        http_head = raw_http_head.decode("latin-1")
    page_id = headers.get("page-id", "")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": headers.get("warc-target-uri"),
        "headers": list(headers.items()),
        "http_head": http_head,
        "payload": payload,
    }
