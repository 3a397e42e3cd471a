"""Write pages to ZIP packages of WARC records, deduplicating identical payloads."""

import functools
import gzip
import hashlib
import itertools
import json
import re
import string
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from posixpath import basename
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit, sha2, unhex

from sigsieve.llm.archives.records import digest, format_record
from sigsieve.llm.support.execution import (
    MEGABYTE,
    Batches,
    Columns,
    column,
    map_batches,
    text_column,
)
from sigsieve.llm.support.shared_files import create_file
from sigsieve.llm.support.tables import (
    broadcast_if_small,
    reliable_checkpoint,
    scratch_tables,
)
from sigsieve.sources import files

# Paths and revisit profile URI defined by the WACZ and WARC specifications.
_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_MANIFEST = "datapackage.json"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_LEVEL = 4

# Cap the number of records per package because its index is sorted in memory.
_RECORDS_PER_PACKAGE = 200_000


class _Page(NamedTuple):
    page_id: int | None
    url: str
    payload: bytes
    original_id: int | None


def _record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{payload_digest}').urn}>"


def _index_key(url: str) -> str:
    """Return the SURT sort key, e.g. ``org,example)/path`` for ``https://example.org/path``."""
    match = re.search(r"://([^/?#]*)([^#]*)", url.lower())
    return (
        f"{','.join(reversed(match[1].split('.')))}){match[2] or '/'}"
        if match
        else url.lower()
    )


def _serialize_page(page: _Page, captured: datetime) -> tuple[bytes, dict]:
    """Return the page's gzipped WARC record and its CDXJ index entry."""
    url = quote(page.url, safe=string.punctuation) or "about:blank"
    payload_digest = digest(page.payload)
    is_revisit = page.original_id is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page.page_id, payload_digest),
        "WARC-Date": f"{captured:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page.original_id, payload_digest) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEAD % len(page.payload) + (b"" if is_revisit else page.payload)
    mime = "warc/revisit" if is_revisit else "text/html"
    entry = {
        "url": url,
        "mime": mime,
        "status": 200,
        "digest": f"sha1:{payload_digest}",
    }
    return gzip.compress(format_record(headers, block), _GZIP_LEVEL, mtime=0), entry


def _fill_package(
    package: zipfile.ZipFile, pages: Iterator[_Page], captured: datetime, limit: int
) -> int:
    """Write pages until ``limit`` bytes or the record cap is reached; return the record count."""
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
        for page in itertools.islice(pages, _RECORDS_PER_PACKAGE):
            record, entry = _serialize_page(page, captured)
            entry |= {
                "filename": basename(_ARCHIVE),
                "offset": size,
                "length": len(record),
            }
            key = _index_key(entry["url"])
            index_lines.append(f"{key} {captured:%Y%m%d%H%M%S} {json.dumps(entry)}\n")
            checksum.update(record)
            size += archive.write(record)
            if size >= limit:
                break
    index = "".join(sorted(index_lines)).encode()
    package.writestr(_INDEX, index, zipfile.ZIP_DEFLATED)
    members = (_ARCHIVE, size, checksum), (_INDEX, len(index), hashlib.sha256(index))
    resources = [
        {
            "name": basename(path),
            "path": path,
            "bytes": n,
            "hash": f"sha256:{hasher.hexdigest()}",
        }
        for path, n, hasher in members
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr(_MANIFEST, json.dumps(manifest))
    return len(index_lines)


def _write_partition(
    folder: str, captured: datetime, limit: int, batches: Batches
) -> Iterator[Columns]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    pages = (_Page(*(value.as_py() for value in row)) for row in rows)
    for first_page in pages:
        path = files.join(folder, f"{uuid.uuid4().hex}.wacz")
        with create_file(path) as stream, zipfile.ZipFile(stream, "w") as package:
            n_records = _fill_package(
                package, itertools.chain([first_page], pages), captured, limit
            )
        yield [path], [n_records]


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    package_bytes: int = 1024 * MEGABYTE,
    captured: datetime | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Append packages to ``folder``, one record per row; return ``package`` and ``n_records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the minimum ID are
    written as response records and the rest as revisit records. The minimum ignores null IDs. Null
    HTML is treated as empty, and a missing URL becomes ``about:blank``. Other columns are ignored.

    Only the returned packages belong to the archive: failed tasks may leave orphan files behind.
    """
    spark = pages.sparkSession
    payload = coalesce(column(html).cast("binary"), lit(b"")).alias("payload")
    rows = pages.select(
        column(key).cast("bigint").alias("id"), text_column(url).alias("url"), payload
    )
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    by_hash = rows.where(length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = by_hash.agg(
        F.min("id").alias("first_id"), count("*").alias("n")
    ).where("n > 1")
    captured = (captured or datetime.now(UTC)).astimezone(UTC)
    write = functools.partial(
        _write_partition, files.qualify_path(spark, folder), captured, package_bytes
    )

    with scratch_tables(spark, "payloads") as scratch:
        originals = broadcast_if_small(scratch.store(duplicates.drop("n"), "originals"))
        records = rows.join(originals, "content", "left")
        records = records.selectExpr(
            "id", "url", "payload", "nullif(first_id, id) AS original_id"
        )
        return reliable_checkpoint(
            map_batches(records, write, "package string, n_records bigint")
        )
