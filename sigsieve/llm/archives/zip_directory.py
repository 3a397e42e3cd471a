"""List ZIP members from the central directory and read byte ranges without extracting them."""

import io
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from sigsieve.errors import SigsieveError

STORED, DEFLATED = 0, 8

# ZIP record signatures and layouts (APPNOTE 6.3). Unused fields are skipped.
_END = b"PK\x05\x06", struct.Struct("<4s6xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
_ZIP64_END = b"PK\x06\x06", struct.Struct("<4s28xQQQ")
_CENTRAL_ENTRY = b"PK\x01\x02", struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")
_ZIP64_FIELD, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT = 0xFFFF

_READ_BYTES = 1 << 20


class CorruptArchiveError(SigsieveError):
    """Raised when a package or one of its records is truncated or malformed."""


class Member(NamedTuple):
    """A ZIP member's name, compression method and compressed byte range."""

    name: str
    method: int
    start: int
    length: int


class _RangeReader(io.RawIOBase):
    """A stream over a byte range of a file, decompressed if necessary."""

    def __init__(self, file: pa.NativeFile, start: int, length: int, method: int):
        self._file = file
        self._position = start
        self._end = start + length
        self._inflater = (
            zlib.decompressobj(-zlib.MAX_WBITS) if method == DEFLATED else None
        )

    def readable(self) -> bool:
        return True

    def _next_bytes(self, max_bytes: int) -> bytes:
        read_size = min(max_bytes, self._end - self._position)
        data = self._file.read_at(read_size, self._position)
        if len(data) < read_size:
            raise CorruptArchiveError("The file ends within a member")
        self._position += read_size
        return data

    def _next_inflated(self, max_bytes: int) -> bytes:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._next_bytes(_READ_BYTES)
            if data := self._inflater.decompress(compressed, max_bytes):
                return data
            if not compressed:
                raise CorruptArchiveError("A deflated member is cut off")
        return b""

    def readinto(self, buffer) -> int:
        data = (self._next_inflated if self._inflater else self._next_bytes)(
            len(buffer)
        )
        buffer[: len(data)] = data
        return len(data)


def open_range(
    file: pa.NativeFile, start: int, length: int, method: int = STORED
) -> io.BufferedReader:
    if method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"Cannot read members with compression method {method}"
        )
    return io.BufferedReader(
        _RangeReader(file, start, length, method), min(length + 1024, _READ_BYTES)
    )


def _unpack(record_format: tuple[bytes, struct.Struct], data: bytes) -> list[int]:
    signature, layout = record_format
    if len(data) < layout.size or not data.startswith(signature):
        raise CorruptArchiveError(
            f"A ZIP record with the signature {signature!r} is missing"
        )
    return list(layout.unpack_from(data)[1:])


def _read(
    file: pa.NativeFile, record_format: tuple[bytes, struct.Struct], offset: int
) -> list[int]:
    return _unpack(record_format, file.read_at(record_format[1].size, offset))


def _end_record_offset(file: pa.NativeFile) -> int:
    """Locate the end of central directory record, whose comment must end exactly at EOF."""
    signature, layout = _END
    tail_start = max(file.size() - layout.size - _MAX_COMMENT, 0)
    tail = file.read_at(file.size() - tail_start, tail_start)
    offset = -1
    while 0 <= (offset := tail.find(signature, offset + 1)) <= len(tail) - layout.size:
        if offset + layout.size + layout.unpack_from(tail, offset)[-1] == len(tail):
            return tail_start + offset
    raise CorruptArchiveError("The file has no ZIP directory")


def _locate_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    end = _end_record_offset(file)
    signature, layout = _ZIP64_LOCATOR
    if (
        end >= layout.size
        and file.read_at(len(signature), end - layout.size) == signature
    ):
        return _read(file, _ZIP64_END, *_read(file, _ZIP64_LOCATOR, end - layout.size))
    return _read(file, _END, end)[:3]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Return size, compressed size and offset, resolving overflows from the ZIP64 extra field."""
    n_overflows = values.count(_SEE_ZIP64)
    while n_overflows and len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD and min(size, len(extra) - 4) >= 8 * n_overflows:
            zip64_values = iter(struct.unpack_from(f"<{n_overflows}Q", extra, 4))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield members in central directory order without reading their contents."""
    n_entries, directory_size, directory_offset = _locate_directory(file)
    directory = open_range(file, directory_offset, directory_size)
    for _ in range(n_entries):
        entry = _unpack(_CENTRAL_ENTRY, directory.read(_CENTRAL_ENTRY[1].size))
        flags, method, length, size, *field_lengths, offset = entry
        name, extra, _comment = (directory.read(n_bytes) for n_bytes in field_lengths)
        if flags & _ENCRYPTED:
            raise CorruptArchiveError("Cannot read encrypted members")
        _, length, offset = _apply_zip64_extra([size, length, offset], extra)
        start = offset + _LOCAL_HEADER[1].size + sum(_read(file, _LOCAL_HEADER, offset))
        yield Member(
            name.decode("utf-8" if flags & _UTF8_NAME else "cp437"),
            method,
            start,
            length,
        )
