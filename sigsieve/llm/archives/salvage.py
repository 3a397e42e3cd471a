"""Recover intact records from a partially corrupt archive.

Archives usually compress each record as a separate gzip member with its own checksum, so reading
can resume at the next gzip signature after a corrupt member.
"""

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa

from sigsieve.llm.archives.records import Record, parse_records
from sigsieve.llm.archives.zip_directory import CorruptArchiveError, open_range

# The two gzip magic bytes, followed by the ID of its only compression method (DEFLATE).
GZIP_SIGNATURE = b"\x1f\x8b\x08"

CORRUPTION_ERRORS = (
    CorruptArchiveError,
    gzip.BadGzipFile,
    zlib.error,
    EOFError,
    ValueError,
)

_CHUNK_BYTES = 1 << 14


class _GzipMember(io.RawIOBase):
    """Reader that decompresses a stream's next gzip member. ``ahead`` buffers unconsumed input."""

    def __init__(self, stream: io.BufferedReader, read_ahead: bytes):
        self.ahead, self.n_used = read_ahead, 0
        self._stream = stream
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        inflater, data = self._inflater, b""
        while not (data or inflater.eof):
            compressed = self.ahead or self._stream.read(_CHUNK_BYTES)
            data = inflater.decompress(compressed, len(buffer))
            if not (compressed or data):
                raise CorruptArchiveError("A gzip member is cut off")
            self.ahead = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            self.n_used += len(compressed) - len(self.ahead)
        buffer[: len(data)] = data
        return len(data)


def _read_verified_records(member: _GzipMember) -> Iterator[Record]:
    """Yield the member's records, buffering the last one until the checksum has been verified."""
    pending = []
    for record in parse_records(io.BufferedReader(member)):
        yield from pending
        pending = [record]
    yield from pending


def _find_next_signature(file: pa.NativeFile, start: int, stop: int) -> int:
    for chunk_start in range(start, stop, _CHUNK_BYTES):
        chunk = file.read_at(
            min(_CHUNK_BYTES + len(GZIP_SIGNATURE), stop - chunk_start), chunk_start
        )
        if (offset := chunk.find(GZIP_SIGNATURE)) >= 0:
            return chunk_start + offset
    return stop


def salvage_records(
    file: pa.NativeFile, start: int, stop: int
) -> Iterator[Record | str]:
    """Yield records from the gzip members in a range, and one error message per corrupt region."""
    in_corrupt_region = False
    while start < stop:
        stream = open_range(file, start, stop - start)
        read_ahead = b""
        try:
            while start < stop:
                member = _GzipMember(stream, read_ahead)
                yield from _read_verified_records(member)
                start, read_ahead, in_corrupt_region = (
                    start + member.n_used,
                    member.ahead,
                    False,
                )
        except CORRUPTION_ERRORS as error:
            if not in_corrupt_region:
                yield f"At byte {start}: {error}"
            start, in_corrupt_region = _find_next_signature(file, start + 1, stop), True
