"""Read WARC records from ZIP packages by byte range, without extracting them.

A planning step computes byte ranges from the ZIP directories and indexes alone. Spark distributes
the ranges across tasks, so a large package is read in parallel and selected pages can be fetched
without a full scan.
"""

import functools
import gzip
import io
import itertools
import json
import posixpath
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from sigsieve.llm.archives.records import Record, digest, parse_records
from sigsieve.llm.archives.salvage import (
    GZIP_SIGNATURE,
    CORRUPTION_ERRORS,
    salvage_records,
)
from sigsieve.llm.archives.zip_directory import (
    STORED,
    CorruptArchiveError,
    Member,
    list_members,
    open_range,
)
from sigsieve.llm.support.execution import MEGABYTE, Batches, Columns, map_batches
from sigsieve.llm.support.shared_files import open_file
from sigsieve.llm.support.tables import reliable_checkpoint

RANGE_SCHEMA = "package string, member string, method int, start bigint, length bigint"
RECORD_SCHEMA = """
    package string, member string, damage string, record_id string, record_type string, url string,
    date string, page_id string, refers_to_id string, payload_bytes bigint, payload_digest string,
    payload binary"""

_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_FIELDS = "record-id", "type", "target-uri", "date", "page-id", "refers-to"
_NO_PAYLOAD = None, None, None

_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 * MEGABYTE


def _decompress_if_gzipped(stream: io.BufferedReader) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek().startswith(GZIP_SIGNATURE)
        else stream
    )


def _filter_archives(members: Iterable[Member]) -> list[Member]:
    return [member for member in members if member.name.endswith(_ARCHIVE_SUFFIXES)]


def _iter_index_entries(
    file: pa.NativeFile, members: list[Member]
) -> Iterator[tuple[Member, int, int, str]]:
    """Yield (member, offset, length, URL) for indexed records in archives that use ZIP STORED."""
    archives = _filter_archives(members)
    names = [posixpath.basename(member.name) for member in archives]
    archives_by_name = {
        name: member for name, member in zip(names, archives) if names.count(name) == 1
    }
    for index in (
        member for member in members if member.name.endswith(_INDEX_SUFFIXES)
    ):
        for line in _decompress_if_gzipped(
            open_range(file, index.start, index.length, index.method)
        ):
            json_block = line.split(b" ", 2)[-1]
            entry = json.loads(json_block) if json_block.startswith(b"{") else {}
            member = archives_by_name.get(posixpath.basename(entry.get("filename", "")))
            if member and member.method == STORED:
                offset = int(entry.get("offset", -1))
                length = int(entry.get("length", -1))
                if not 0 <= offset <= offset + length <= member.length:
                    raise CorruptArchiveError(
                        f"The index points outside of {member.name}"
                    )
                yield member, offset, length, entry.get("url")


def _index_rows(file: pa.NativeFile, _request: dict) -> Iterator[tuple]:
    for member, offset, length, url in _iter_index_entries(
        file, list(list_members(file))
    ):
        yield member.name, member.method, member.start + offset, length, url


def _split_rows(
    split_bytes: int, file: pa.NativeFile, _request: dict
) -> Iterator[tuple]:
    members = list(list_members(file))
    split_offsets = {member: {0: 0} for member in _filter_archives(members)}
    for member, offset, _, _ in _iter_index_entries(file, members):
        split_index = offset // split_bytes
        split_offsets[member][split_index] = min(
            offset, split_offsets[member].get(split_index, offset)
        )
    for member, offsets in split_offsets.items():
        for start, stop in itertools.pairwise(
            [*sorted(offsets.values()), member.length]
        ):
            yield member.name, member.method, member.start + start, stop - start


def _split_rows_with_fallback(
    split_bytes: int, file: pa.NativeFile, request: dict
) -> list[tuple]:
    """Compute splits, falling back to one range per archive if an index is corrupt.

    If the ZIP directory is corrupt, return a single range for the whole file with a null member.
    """
    with suppress(*CORRUPTION_ERRORS):
        return list(_split_rows(split_bytes, file, request))
    with suppress(*CORRUPTION_ERRORS):
        return _filter_archives(list_members(file))
    return [(None, STORED, 0, file.size())]


def _read_records(file: pa.NativeFile, request: dict) -> Iterator[Record]:
    stream = open_range(file, request["start"], request["length"], request["method"])
    return parse_records(_decompress_if_gzipped(stream))


def _read_records_with_salvage(
    file: pa.NativeFile, request: dict
) -> Iterator[Record | str]:
    member_name = request["member"]
    start = request["start"]
    if member_name is None:
        yield "The ZIP directory cannot be read"
    try:
        if member_name is None or (
            member_name.endswith(".gz") and request["method"] == STORED
        ):
            yield from salvage_records(file, start, start + request["length"])
        else:
            yield from _read_records(file, request)
    except CORRUPTION_ERRORS as error:
        yield f"The rest of the range at byte {start} is lost: {error}"


def _record_rows(
    read: Callable, with_payload: bool, file: pa.NativeFile, request: dict
) -> Iterator[tuple]:
    for record in read(file, request):
        if isinstance(record, str):
            yield request["member"], record, *[None] * len(_FIELDS), *_NO_PAYLOAD
            continue
        fields = (record.fields.get(f"warc-{name}") for name in _FIELDS)
        metadata = request["member"], None, *fields
        if record.fields.get("warc-type") == "revisit":
            yield *metadata, *_NO_PAYLOAD
        else:
            payload = record.payload
            yield *metadata, len(payload), digest(payload), (
                payload if with_payload else None
            )


def _read_package_batches(
    read: Callable[[pa.NativeFile, dict], Iterator[tuple]], batches: Batches
):
    """Call ``read`` for each request and yield its rows prefixed with the package path."""
    requests = (request for batch in batches for request in batch.to_pylist())
    for package, group in itertools.groupby(
        requests, lambda request: request["package"]
    ):
        with open_file(package) as file:
            try:
                yield from (
                    (package, *row) for request in group for row in read(file, request)
                )
            except CORRUPTION_ERRORS as error:
                raise CorruptArchiveError(f"Cannot read {package}: {error}") from error


def _map_packages(requests_df: DataFrame, read: Callable, schema: str) -> DataFrame:
    def read_batches(batches: Batches) -> Iterator[Columns]:
        rows, batch_bytes = [], 0
        for row in _read_package_batches(read, batches):
            rows.append(row)
            batch_bytes += len(row[-1]) if isinstance(row[-1], bytes) else 0
            if len(rows) == _ROWS_PER_BATCH or batch_bytes >= _BYTES_PER_BATCH:
                yield list(zip(*rows))
                rows, batch_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    return map_batches(requests_df.where("package IS NOT NULL"), read_batches, schema)


def find_packages(
    spark: SparkSession, input_dir: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list the ``package`` paths under a directory without opening any files."""
    files_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select(col("path").alias("package"))


def read_indexes(packages_df: DataFrame) -> DataFrame:
    """Return each indexed record's range and ``url``, to filter and pass to ``read_ranges``."""
    return _map_packages(
        packages_df.select("package"), _index_rows, f"{RANGE_SCHEMA}, url string"
    )


def split_packages(
    packages_df: DataFrame, split_bytes: int = 32 * MEGABYTE, salvage: bool = False
) -> DataFrame:
    """Return byte ranges that fully cover each archive, aligned to indexed record boundaries.

    An unindexed or ZIP-compressed archive is not splittable and yields a single range. With
    ``salvage``, so does an archive with a corrupt index or a package with a corrupt ZIP directory.
    """
    read = functools.partial(
        _split_rows_with_fallback if salvage else _split_rows, split_bytes
    )
    return _map_packages(packages_df.select("package"), read, RANGE_SCHEMA)


def read_ranges(
    ranges_df: DataFrame, with_payload: bool = True, salvage: bool = False
) -> DataFrame:
    """Read the records in the given byte ranges into a DataFrame with ``RECORD_SCHEMA``.

    Payload size and digest are computed from the bytes read. Revisit records have no payload, size
    or digest; see ``resolve_revisits``. Null paths are skipped, ranges are not deduplicated, and a
    corrupt package raises ``CorruptArchiveError``.

    With ``salvage``, each corrupt region instead yields a row with an error message in ``damage``.
    An archive with no ZIP compression and one gzip member per record then loses only the affected
    records, even if the package is truncated. Any other archive loses the rest of its range.
    """
    n_partitions = int(ranges_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offset_bucket = floor(col("start") / (8 * MEGABYTE))
    requests_df = ranges_df.select("package", "member", "method", "start", "length")
    requests_df = requests_df.repartition(n_partitions, "package", offset_bucket)
    read = functools.partial(
        _record_rows,
        _read_records_with_salvage if salvage else _read_records,
        with_payload,
    )
    return _map_packages(
        requests_df.sortWithinPartitions("package", "start"), read, RECORD_SCHEMA
    )


def read_packages(
    packages_df: DataFrame, with_payload: bool = True, salvage: bool = False
) -> DataFrame:
    """Read all records in the packages, including unindexed ones; see ``read_ranges``."""
    return read_ranges(
        split_packages(packages_df, salvage=salvage), with_payload, salvage
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns and ``refers_to`` page ID from its original record.

    These columns stay null if the original is not in the input. The input is read more than once.
    """
    payload_cols = "payload_bytes", "payload_digest", "payload"
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.where(is_revisit).drop(*payload_cols)
    non_revisits_df = records_df.where(~is_revisit)
    originals_df = non_revisits_df.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", *payload_cols
    )
    referenced_df = originals_df.join(
        revisits_df.select("refers_to_id").distinct(), "refers_to_id"
    )

    # Checkpoint first so AQE can split skewed join partitions when a page has many revisits.
    checkpointed_df = reliable_checkpoint(
        referenced_df.dropDuplicates(["refers_to_id"])
    )
    resolved_df = revisits_df.join(checkpointed_df, "refers_to_id", "left")
    return non_revisits_df.unionByName(resolved_df, allowMissingColumns=True)
