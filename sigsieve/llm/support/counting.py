"""Aggregate n-gram counts across tasks, shuffling compressed blocks rather than individual rows.

A corpus has nearly as many distinct trigrams as words. As Spark rows they would be ten times
the size of the text; as blocks of sorted ids they are smaller than the text.
"""

import itertools
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sigsieve.llm.support.arrays import hash_columns, downcast_unsigned, run_starts
from sigsieve.llm.support.execution import Batches, Columns, map_batches
from sigsieve.llm.support.hash_arrays import HashArrays

BLOCK_SCHEMA = "shard int, block binary"

# Number of entries a task aggregates at a time, using about 150 MB.
ENTRIES_PER_SHARD = 1_000_000

# Entry count, symbols per entry, measures per entry, bytes per measure.
_BLOCK_HEADER = struct.Struct("<IBBB")


def _to_byte_planes(matrix: np.ndarray) -> bytes:
    """Byte-shuffle each row (all first bytes, then second, etc.) so small values compress well."""
    return (
        matrix.view(np.uint8)
        .reshape(*matrix.shape, matrix.itemsize)
        .swapaxes(1, 2)
        .tobytes()
    )


def _from_byte_planes(
    data: np.ndarray, n_rows: int, n_columns: int, size: int
) -> np.ndarray:
    planes = data.reshape(n_rows, size, n_columns)
    return np.stack(list(planes.swapaxes(0, 1)), axis=2).view(f"<u{size}")[:, :, 0]


@dataclass(frozen=True)
class Counts:
    """N-gram counts, one column per n-gram: 32-bit symbols in ``grams``, counts in ``measures``."""

    grams: np.ndarray
    measures: np.ndarray

    @classmethod
    def empty(cls, width: int, n_measures: int) -> Self:
        return cls(np.zeros((width, 0), np.uint32), np.zeros((n_measures, 0), np.uint8))

    def __len__(self) -> int:
        return self.grams.shape[1]

    def take(self, indices: np.ndarray) -> Self:
        return Counts(
            self.grams.take(indices, axis=1), self.measures.take(indices, axis=1)
        )

    def pack(self) -> bytes:
        grams = self.grams.copy()
        measures = np.ascontiguousarray(downcast_unsigned(self.measures))
        grams[0, 1:] = np.diff(grams[0])
        header = _BLOCK_HEADER.pack(
            len(self), len(grams), len(measures), measures.itemsize
        )
        return header + pa.compress(
            _to_byte_planes(grams) + _to_byte_planes(measures), "zstd", True
        )

    @classmethod
    def unpack(cls, block: bytes) -> Self:
        length, width, n_measures, size = _BLOCK_HEADER.unpack_from(block)
        grams_end = 4 * width * length
        n_bytes = grams_end + size * n_measures * length
        data = np.frombuffer(
            pa.decompress(block[_BLOCK_HEADER.size :], n_bytes, "zstd"), np.uint8
        )
        grams = _from_byte_planes(data[:grams_end], width, length, 4)
        grams[0] = np.cumsum(grams[0], dtype=np.uint32)
        return cls(grams, _from_byte_planes(data[grams_end:], n_measures, length, size))


def merge_counts(*parts: Counts) -> Counts:
    """Sum the counts into one entry per distinct n-gram, sorted by hash."""
    grams = np.concatenate([part.grams for part in parts], axis=1)
    measures = np.concatenate(
        [downcast_unsigned(part.measures) for part in parts], axis=1
    )
    hashes = hash_columns(grams)
    order = np.argsort(hashes)
    starts = run_starts(hashes.take(order))
    last_indices = np.append(starts, len(order))[1:] - 1
    cumsums = (
        np.cumsum(row.take(order), dtype=np.int64).take(last_indices)
        for row in measures
    )
    sums = [downcast_unsigned(np.diff(totals, prepend=0)) for totals in cumsums]
    return Counts(grams.take(order.take(starts), axis=1), np.stack(sums))


def merge_count_blocks(blocks: Iterable[bytes | None], total: Counts) -> Counts:
    """Merge packed counts into ``total``. Memory scales with distinct n-grams, not block count."""
    pending, n_pending = [], 0
    for block in filter(None, blocks):
        pending.append(Counts.unpack(block))
        n_pending += len(pending[-1])
        if n_pending > 1.5 * ENTRIES_PER_SHARD:
            total = merge_counts(total, *pending)
            pending = []
            n_pending = 0
    return merge_counts(total, *pending)


def required_shards(n_entries: int) -> int:
    return max(1, -(-n_entries // ENTRIES_PER_SHARD))


def partition_counts(counts: Counts, table: HashArrays) -> Columns:
    """Partition counts by table shard into ``BLOCK_SCHEMA`` rows, one per non-empty shard."""
    shards = table.shard_of(hash_columns(counts.grams))
    order = np.argsort(shards.astype(np.uint64) << 32 | counts.grams[0])
    blocks = np.split(order, run_starts(shards.take(order)))[1:]
    return [int(shards[rows[0]]) for rows in blocks], [
        counts.take(rows).pack() for rows in blocks
    ]


def reduce_shards(
    blocks: DataFrame,
    n_shards: int,
    reducer: Callable[[int, Iterator[bytes | None]], Iterable[Columns]],
) -> DataFrame:
    """Reduce each shard's blocks to new blocks, with one task per shard, including empty shards."""

    def reduce_partition(batches: Batches) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["block"])
        )
        for shard, group in itertools.groupby(rows, itemgetter(0)):
            yield from reducer(shard, (block.as_py() for _, block in group))

    shard_ids = blocks.sparkSession.range(n_shards, numPartitions=1)
    padded = blocks.union(shard_ids.selectExpr("int(id)", "binary(NULL)"))
    partitioned = padded.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard"
    )
    return map_batches(partitioned, reduce_partition, BLOCK_SCHEMA)
