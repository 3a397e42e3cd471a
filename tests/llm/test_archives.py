import base64
import gzip
import hashlib
import io
import json
import zipfile
from random import Random

import pyarrow as pa
import pytest

from sigsieve.llm.archives import reader
from sigsieve.llm.archives.records import format_record, parse_records
from sigsieve.llm.archives.salvage import salvage_records
from sigsieve.llm.archives.writer import write_packages
from sigsieve.llm.archives.zip_directory import (
    CorruptArchiveError,
    list_members,
    open_range,
)
from sigsieve.llm.support.shared_files import mounted_path
from sigsieve.operators.frames import create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.frames import fail_first_task_attempt

PAGE_SCHEMA = "page_id bigint, url string, html string"

# The last body deliberately mimics a WARC record boundary.
BODIES = [
    *EDGE_CASE_TEXTS,
    generate_prose(Random(0), 20_000),
    "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
]
URLS = [None, "", "https://a.example/é x\r\nWARC-Type: revisit", "https://b.example/"]
PAGES = [(n - 3, URLS[n % 4], BODIES[n % len(BODIES)]) for n in range(30)]


def _build_zip(members: dict[str, bytes], method: int = zipfile.ZIP_STORED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as package:
        package.comment = b"a comment with PK\x05\x06 in it" * 3
        for name, data in members.items():
            package.writestr(name, data)
    return buffer.getvalue()


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
@pytest.mark.parametrize("zip64", [False, True])
def test_reads_zip_members_by_byte_range(monkeypatch, method, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    members = {
        "a": Random(0).randbytes(9**7),
        "dir/é": b"short",
        "empty": b"",
        "z": bytes(9**7),
    }
    content = _build_zip(members, method)
    assert (b"PK\x06\x06" in content[-300:]) == zip64
    file = pa.BufferReader(content)
    streams = {
        m.name: open_range(file, m.start, m.length, m.method)
        for m in list_members(file)
    }
    assert {name: stream.read() for name, stream in streams.items()} == members


def test_corrupt_zip_or_record_raises_error():
    valid_zip = _build_zip({"a": b"content"})
    record = format_record({}, b"block")
    assert list(list_members(pa.BufferReader(_build_zip({})))) == []
    for corrupted in (
        b"",
        valid_zip[:-1],
        valid_zip[5:],
        valid_zip.replace(b"PK\x01\x02", b"none"),
    ):
        with pytest.raises(CorruptArchiveError):
            list(list_members(pa.BufferReader(corrupted)))
    for corrupted in (record[:-6], record[1:], record.replace(b": 5", b": x")):
        with pytest.raises(CorruptArchiveError):
            list(parse_records(io.BytesIO(corrupted)))


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_pages_round_trip_despite_task_retries(spark, tmp_path, min_bytes):
    rows = [
        *PAGES,
        PAGES[4],
        (None, None, BODIES[4]),
        (None, None, "only without an id"),
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, PAGE_SCHEMA), "payload", "content"
    )
    pages_df = fail_first_task_attempt(pages_df.drop("a.b").coalesce(2))
    packages_df = write_packages(
        pages_df, str(tmp_path / "a b"), min_bytes, package_bytes=2000
    )
    records_df = reader.resolve_revisits(reader.read_packages(packages_df))

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = next(
            other_id for other_id, _, body in rows if (body or "") == (html or "")
        )
        is_revisit = original_id != page_id and len(payload) >= min_bytes
        type_and_ref = ("revisit", original_id) if is_revisit else ("response", None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, *type_and_ref, len(payload), digest, payload))
    columns = (
        "record_type",
        "bigint(refers_to)",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert_same_rows(records_df.selectExpr("bigint(page_id)", *columns), expected)

    assert packages_df.count() > 4
    for path, n_records in packages_df.collect():
        with zipfile.ZipFile(mounted_path(path)) as package:
            assert package.testzip() is None
            assert package.read("indexes/index.cdxj").count(b"\n") == n_records


def test_third_party_packages_split_at_index_offsets_without_losing_records(
    spark, tmp_path
):
    records = [
        format_record({"WARC-Type": "resource"}, b"body %d" % n) for n in range(40)
    ]
    compressed = [gzip.compress(record) for record in records]
    entries = [
        {
            "url": str(n),
            "filename": "a.warc.gz",
            "offset": str(sum(map(len, compressed[:n]))),
        }
        | {"length": str(len(compressed[n]))}
        for n in range(39, 0, -2)
    ]
    index = "".join(f"key 2020 {json.dumps(entry)}\n" for entry in entries).encode()
    members = {
        "archive/a.warc.gz": b"".join(compressed),
        "archive/b.warc": b"".join(records),
    }
    members["indexes/index.cdx.gz"] = gzip.compress(index)
    (tmp_path / "stored 1.wacz").write_bytes(_build_zip(members))
    (tmp_path / "deflated.zip").write_bytes(_build_zip(members, zipfile.ZIP_DEFLATED))

    packages_df = reader.find_packages(spark, str(tmp_path))
    ranges_df = reader.split_packages(packages_df, split_bytes=500)
    assert ranges_df.count() > 8
    payloads_df = reader.read_ranges(ranges_df).select("payload")
    assert_same_rows(payloads_df, [(b"body %d" % n,) for n in range(40)] * 4)
    selected_df = reader.read_ranges(
        reader.read_indexes(packages_df).where("url = '7'")
    )
    assert [row.payload for row in selected_df.collect()] == [b"body 7"]


def test_read_error_includes_corrupt_package_path(spark, tmp_path):
    (tmp_path / "cut.wacz").write_bytes(
        _build_zip({"a.warc": format_record({}, b"block")[:-6]})
    )
    with pytest.raises(Exception, match="Cannot read .*cut.wacz"):
        reader.read_packages(reader.find_packages(spark, str(tmp_path))).collect()


def _gzip_records(blocks: list[bytes]) -> list[bytes]:
    return [gzip.compress(format_record({}, block), mtime=0) for block in blocks]


def test_single_byte_corruption_loses_at_most_the_affected_record():
    blocks = [
        Random(0).randbytes(50_000),
        b"the record that is hit",
        bytes(300_000),
        b"",
    ]
    compressed = _gzip_records(blocks)
    for offset in range(len(compressed[0]), len(compressed[0]) + len(compressed[1])):
        # Inject synthetic corruption.
        content = bytearray(b"".join(compressed))
        content[offset] ^= 0x55
        salvaged = list(
            salvage_records(pa.BufferReader(bytes(content)), 0, len(content))
        )
        recovered_blocks = [
            None if isinstance(record, str) else record.block for record in salvaged
        ]
        assert recovered_blocks in (blocks, [blocks[0], None, *blocks[2:]])


def test_salvage_reports_corruption_and_recovers_intact_records(spark, tmp_path):
    blocks = [b"body %d" % n for n in range(5)]
    compressed = _gzip_records(blocks)
    uncompressed = [format_record({}, block) for block in blocks]
    members = {"a.warc.gz": b"".join(compressed)}
    valid_zip = _build_zip(members)
    corrupt_warc = b"".join(
        [compressed[0][9:], *compressed[1:3], compressed[3][:20], compressed[4]]
    )
    # Synthetic packages: (content, expected recovered blocks, expected error count).
    cases = {
        "whole": (valid_zip, blocks, 0),
        "holes": (
            _build_zip({"a.warc.gz": corrupt_warc}),
            [*blocks[1:3], blocks[4]],
            2,
        ),
        "cut off": (valid_zip[: valid_zip.index(compressed[4]) + 20], blocks[:4], 3),
        "bad index": (
            _build_zip(members | {"index.cdxj": b"key 2020 {no json"}),
            blocks,
            0,
        ),
        "plain": (_build_zip({"a.warc": b"".join(uncompressed)[:-6]}), blocks[:4], 1),
        "no zip": (b"something else", [], 2),
    }
    for name, (content, _, _) in cases.items():
        (tmp_path / f"{name}.wacz").write_bytes(content)
    rows = reader.read_packages(
        reader.find_packages(spark, str(tmp_path)), salvage=True
    ).collect()
    for name, (_, expected_blocks, n_errors) in cases.items():
        package_rows = [row for row in rows if row.package.endswith(f"/{name}.wacz")]
        assert (
            sorted(row.payload for row in package_rows if row.damage is None)
            == expected_blocks
        ), name
        assert sum(row.damage is not None for row in package_rows) == n_errors, name


def test_empty_input_writes_no_packages(spark, tmp_path):
    packages_df = write_packages(
        create_small_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path)
    )
    assert reader.resolve_revisits(reader.read_packages(packages_df)).collect() == []
