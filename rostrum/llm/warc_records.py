"""Serialize and parse WARC 1.1 records (ISO 28500), uncompressed or as one gzip member per record."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END_OF_BLOCK = b"\r\n\r\n"
_PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_MAX_MAGIC_BYTES = 10

# Matches the version line and all complete field lines after it. A leading space or tab marks a continuation line.
_HEADER_LINES = re.compile(
    _PLAIN_MAGIC.pattern + rb"(?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)*+"
)
_FIELD = re.compile(
    r"^([!-9;-~]+):[ \t]*([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)", re.MULTILINE
)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")

_FIRST_READ_BYTES = 1024
_INFLATE_BYTES = 16 * 1024


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a complete record, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            _END_OF_BLOCK,
        ]
    )
    return zlib.compress(record, 1, wbits=31) if compress else record


def escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def labelled_digest(hex_sha1: str) -> str:
    """Convert a hex SHA-1 to the ``sha1:<base32>`` format used by web archives."""
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_sha1)).decode()


def hex_digest(digest: str | None) -> str | None:
    """Convert a labelled base32 or hex SHA-1 to unprefixed lowercase hex. Return None for any other input."""
    if match := re.fullmatch(
        r"sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", (digest or "").lower()
    ):
        return match[2] or base64.b32decode(match[1], casefold=True).hex()
    return None


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    return {
        name.lower(): value.rstrip(" \t")
        for name, value in _FIELD.findall(header.decode(errors="replace"))
    }


def parse_integer(value: str | None) -> int | None:
    """Parse a field value as an int64. Return None if it is missing, malformed or out of range."""
    number = int(value) if value and re.fullmatch(r"-?[0-9]{1,19}", value) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


class Archive:
    """Random-access reader for the records of an open WARC file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._compressed = bool(_GZIP_MAGIC.match(self._read(0, _MAX_MAGIC_BYTES)))

    def candidates(self, start: int, stop: int) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for each candidate record that starts in the byte range.

        Payloads may embed complete records, so only candidates reachable from the start of the file are real.
        """
        magic = _GZIP_MAGIC if self._compressed else _PLAIN_MAGIC
        for match in magic.finditer(self._read(start, stop - start + _MAX_MAGIC_BYTES)):
            offset = start + match.start()
            if offset < stop and (
                parsed := (
                    self._member(offset) if self._compressed else self._header(offset)
                )
            ):
                yield offset, parsed[-1]

    def record(self, offset: int) -> tuple[dict[str, str], bytes, int] | None:
        """Return ``(fields, block, next_offset)`` for the record at ``offset``, or None if it is corrupt."""
        if self._compressed:
            content, next_offset = self._member(offset) or (b"", None)
            parsed = Archive(pa.BufferReader(content)).record(0)
            return (
                (*parsed[:2], next_offset)
                if parsed and parsed[2] == len(content)
                else None
            )
        if not (header := self._header(offset)):
            return None
        fields, block_start, next_offset = header
        body = self._read(block_start, next_offset - block_start)
        return (
            (fields, body[: -len(_END_OF_BLOCK)], next_offset)
            if body.endswith(_END_OF_BLOCK)
            else None
        )

    def _read(self, offset: int, n_bytes: int) -> bytes:
        return (
            self._file.read_at(min(n_bytes, self._size - offset), offset)
            if offset < self._size
            else b""
        )

    def _header(self, offset: int) -> tuple[dict[str, str], int, int] | None:
        """Parse an uncompressed record's header into ``(fields, block_start, next_offset)``, or None if invalid."""
        n_bytes = _FIRST_READ_BYTES
        while match := _HEADER_LINES.match(data := self._read(offset, n_bytes)):
            if data.startswith(b"\r\n", match.end()):
                fields = parse_fields(match[0])
                block_start = offset + match.end() + 2
                length = parse_integer(fields.get("content-length"))
                if length is None or not 0 <= length <= self._size - block_start - len(
                    _END_OF_BLOCK
                ):
                    return None
                return fields, block_start, block_start + length + len(_END_OF_BLOCK)
            if len(data) < n_bytes or data.find(b"\n", match.end()) >= 0:
                return None
            n_bytes *= 8
        return None

    def _member(self, offset: int) -> tuple[bytearray, int] | None:
        """Decompress the gzip member at ``offset`` and return its content and end offset, or None if it is invalid.

        Members without a WARC version line, such as a gzip download inside a payload, are rejected early.
        """
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        try:
            while not decompressor.eof and (data := self._read(offset, _INFLATE_BYTES)):
                content += decompressor.decompress(data)
                offset += len(data)
                if len(content) >= _MAX_MAGIC_BYTES and not _PLAIN_MAGIC.match(content):
                    return None
        except zlib.error:
            return None
        return (
            (content, offset - len(decompressor.unused_data))
            if decompressor.eof and _PLAIN_MAGIC.match(content)
            else None
        )
