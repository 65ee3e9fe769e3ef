"""Encode and read WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_MAX_HEADER_BYTES = 16 << 20
_INFLATE_CHUNK_BYTES = 4 << 10
_READ_CHUNK_BYTES = 1 << 20


class ArchiveMember(NamedTuple):
    """A record and its byte range in the file. Field names are lowercase; `fields` is None for a corrupt record."""

    offset: int
    end: int
    fields: dict[str, str] | None = None
    block: bytes = b""

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if any. Transfer and content encodings are not decoded."""
        is_http = (
            (self.fields or {}).get("content-type", "").startswith("application/http")
        )
        return self.block.partition(_HEADER_TERMINATOR)[2] if is_http else self.block


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the format used by web archives."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding the block's length and digest to the header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": str(len(block)),
    }
    header = (
        _VERSIONS[-1]
        + "\r\n".join(f"{name}: {value}" for name, value in fields.items()).encode()
    )
    return zlib.compress(
        header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR, wbits=_GZIP_WBITS
    )


def _parse_fields(header: bytes) -> dict[str, str]:
    _, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not _REQUIRED_FIELDS <= fields.keys():
        raise ValueError("a required field is missing")
    return fields


class ArchiveReader:
    """Reads records from an open archive, starting at any byte offset."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def members(self, start: int, end: int, at_record: bool) -> Iterator[ArchiveMember]:
        """Yield the records that start within a byte range, even if they end beyond it.

        `at_record` means that `start` is a known record boundary. If an expected record cannot be read, a member
        without fields is yielded, and reading resumes at the next gzip magic that starts a valid record.
        """
        while start < end:
            try:
                member = self._member_at(start)
            except (zlib.error, ValueError):
                if at_record:
                    yield ArchiveMember(start, start)
                start, at_record = self._next_magic(start + 1, end), False
            else:
                yield member
                start, at_record = member.end, True

    def _read(self, position: int) -> bytes:
        """Read `_INFLATE_CHUNK_BYTES` bytes at `position`, or fewer at the end of the file."""
        end = min(position + _INFLATE_CHUNK_BYTES, self._size)
        if position < self._buffer_start or end > self._buffer_start + len(
            self._buffer
        ):
            self._buffer_start = position
            self._buffer = self._file.read_at(
                min(_READ_CHUNK_BYTES, self._size - position), position
            )
        return self._buffer[position - self._buffer_start : end - self._buffer_start]

    def _next_magic(self, start: int, end: int) -> int:
        for position in range(start, end, _INFLATE_CHUNK_BYTES - len(_GZIP_MAGIC) + 1):
            if (index := self._read(position).find(_GZIP_MAGIC)) >= 0:
                return position + index
        return end

    def _member_at(self, offset: int) -> ArchiveMember:
        """Decompress the member at `offset` and validate its length and checksum. Fail early if it is not a record."""
        decompressor, content, position = (
            zlib.decompressobj(_GZIP_WBITS),
            bytearray(),
            offset,
        )
        fields = None
        block_start = 0
        expected_size = _MAX_HEADER_BYTES
        while not decompressor.eof:
            chunk = self._read(position)
            content += decompressor.decompress(chunk)
            position += len(chunk) - len(decompressor.unused_data)
            if fields is None:
                if not any(
                    version.startswith(content[: len(version)]) for version in _VERSIONS
                ):
                    raise ValueError("not a record")
                if (header_end := content.find(_HEADER_TERMINATOR)) >= 0:
                    fields = _parse_fields(content[:header_end])
                    block_start = header_end + len(_HEADER_TERMINATOR)
                    expected_size = (
                        block_start
                        + int(fields["content-length"])
                        + len(_HEADER_TERMINATOR)
                    )
            if not chunk or len(content) > expected_size:
                raise ValueError("cut short, or longer than declared")
        if (
            fields is None
            or len(content) != expected_size
            or not content.endswith(_HEADER_TERMINATOR)
        ):
            raise ValueError("shorter than declared")
        return ArchiveMember(
            offset,
            position,
            fields,
            bytes(content[block_start : -len(_HEADER_TERMINATOR)]),
        )
