"""Parse and serialize WARC 1.1 records (ISO 28500): headers, then Content-Length bytes of data."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from sigsieve.llm.archives.zip_directory import CorruptArchiveError

_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A WARC record with lowercase header field names."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The raw HTTP message body, or the whole content block for non-HTTP records."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        separator = _END_OF_HTTP_HEADERS.search(self.block)
        return self.block[separator.end() :] if separator else b""


def digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, the format used by web archives."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")).strip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Lazily parse WARC records from an uncompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = _read_fields(stream) if line.startswith(b"WARC/") else {}
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise CorruptArchiveError("A WARC record is malformed or cut off")
        yield Record(fields, block)
