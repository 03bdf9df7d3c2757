"""Encode and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A parsed record or error at byte ``offset`` in an archive. Header names are lowercase."""

    offset: int
    error: str | None
    headers: Mapping[str, str] = {}
    http_headers: Mapping[str, str] = {}
    payload: bytes | None = None


def digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def head(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a start line and headers, skipping None values and ending with a blank line."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Compress a record as a gzip member, adding block digest and content length headers."""
    block_headers = {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    record = head("WARC/1.1", {**headers, **block_headers}) + block + _BLANK_LINE
    return zlib.compress(record, level, _GZIP_WINDOW)


def read(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield an archive's records in order, holding only one in memory at a time.

    Unreadable data yields a record with ``error`` set, and reading resumes at the next gzip
    member.
    """
    reader = _GzipMemberReader(stream)
    while reader.has_more():
        offset = reader.position
        try:
            member = reader.inflate(max_record_bytes)
        except (zlib.error, EOFError) as exc:
            reader.seek_magic(offset + 1)
            yield Record(
                offset, "truncated" if isinstance(exc, EOFError) else "bad_gzip"
            )
        else:
            if member != b"":
                yield _parse_record(offset, member)


class _GzipMemberReader:
    """Streaming reader that decompresses gzip members in small chunks."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self.position = 0

    def has_more(self) -> bool:
        self._pending = self._pending or self._stream.read(_READ_BYTES)
        return bool(self._pending)

    def inflate(self, max_bytes: int) -> bytes | None:
        """Decompress the next member, returning None if its content exceeds ``max_bytes``."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        chunks = []
        size = 0
        while not decompressor.eof:
            if not self.has_more():
                raise EOFError
            chunk = decompressor.decompress(self._pending)
            self.position += len(self._pending) - len(decompressor.unused_data)
            self._pending = decompressor.unused_data
            size += len(chunk)
            if size <= max_bytes:
                chunks.append(chunk)
        return b"".join(chunks) if size <= max_bytes else None

    def seek_magic(self, position: int) -> None:
        """Seek to the first gzip magic bytes at or after ``position``, or to EOF if not found."""
        self._stream.seek(position)
        buffer, self._pending = b"", b""
        while chunk := self._stream.read(_READ_BYTES):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
            if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
                self._pending = buffer[magic_index:]
                break
        self.position = self._stream.tell() - len(self._pending)


def _headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}


def _digest_matches(expected: str | None, data: bytes) -> bool:
    """Verify a base32 or hex digest. Missing digests and unknown algorithms are accepted."""
    label, _, value = (expected or "").lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in _DIGESTS:
        return True
    actual = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def _parse_record(offset: int, member: bytes | None) -> Record:
    if member is None:
        return Record(offset, "too_large")
    raw_headers, separator, rest = member.partition(_BLANK_LINE)
    if not raw_headers.startswith(b"WARC/") or not separator:
        return Record(offset, "bad_header")
    headers, http_headers = _headers(raw_headers), {}
    length = integer(headers.get("content-length"))
    if length is None or length < 0 or rest[length:] != _BLANK_LINE:
        return Record(offset, "bad_length", headers)
    payload = block = rest[:length]
    if not _digest_matches(headers.get("warc-block-digest"), block):
        return Record(offset, "bad_block_digest", headers)
    if headers.get("content-type", "").startswith("application/http"):
        raw_headers, _, payload = block.partition(_BLANK_LINE)
        http_headers = _headers(raw_headers)
    if headers.get("warc-type") == "revisit":
        return Record(offset, None, headers, http_headers)
    if not _digest_matches(headers.get("warc-payload-digest"), payload):
        return Record(offset, "bad_payload_digest", headers)
    return Record(offset, None, headers, http_headers, payload)


def integer(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer; return None if invalid or out of range."""
    try:
        number = int(value)
    except (TypeError, ValueError):
        return None
    return number if -(1 << 63) <= number < 1 << 63 else None
