"""Read-only lookup tables from 64-bit hashes to counts, stored as memory-mapped sorted arrays.

A table is hash-partitioned into shard files. Within a shard, the leading bits of a hash select a
small bucket, so only the bits after them are stored. Value rows are deduplicated. Workers on the
same node share the mapped pages they access, and keep none of them on the heap.
"""

import posixpath
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from sigsieve.llm.support.arrays import (
    factorize,
    hash_columns,
    matrix_as_lists,
    downcast_unsigned,
    lengths_to_offsets,
    run_starts,
)
from sigsieve.llm.support.shared_files import create_file, mounted_path

_MAX_MEAN_BUCKET_SIZE = 16


def _split_hashes(
    hashes: np.ndarray, n_buckets: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Split each hash into a bucket index and a fingerprint of the next bits that fit ``dtype``."""
    bucket_bits = n_buckets.bit_length() - 1
    buckets = (hashes >> (64 - bucket_bits)).view(np.int64)
    return buckets, (hashes << bucket_bits >> (64 - 8 * dtype.itemsize)).astype(dtype)


class _Shard(NamedTuple):
    bucket_offsets: np.ndarray
    fingerprints: np.ndarray
    value_codes: np.ndarray
    values: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Binary search each hash's bucket and return the indices and value codes of the hits."""
        buckets, keys = _split_hashes(
            hashes, len(self.bucket_offsets) - 1, self.fingerprints.dtype
        )
        low = self.bucket_offsets.take(buckets).astype(np.int64)
        high = self.bucket_offsets.take(buckets + 1).astype(np.int64) - 1
        non_empty = low <= high
        for power in reversed(range(int((high - low).max()).bit_length())):
            probes = np.minimum(low + (1 << power), high)
            low += (self.fingerprints.take(probes) <= keys) * (probes - low)
        hits = np.flatnonzero(
            non_empty & (self.fingerprints.take(low, mode="clip") == keys)
        )
        return hits, self.value_codes.take(low.take(hits))


@dataclass(frozen=True)
class HashArrays:
    """A sharded lookup table whose directory name must be unique within the application.

    With 32-bit fingerprints, the false positive rate is below four per billion lookups of
    missing hashes. With 64 bits the full hash is compared.
    """

    folder: str
    n_shards: int
    n_values: int
    fingerprint_bits: int = 32
    _mapped: dict[int, _Shard] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return downcast_unsigned(hashes - hashes // self.n_shards * self.n_shards)

    def write_shard(
        self, shard_id: int, hashes: np.ndarray, values: np.ndarray
    ) -> None:
        """Write a shard from ascending hashes and their unsigned values (one row per measure)."""
        n_buckets = max(2, 1 << (len(hashes) // _MAX_MEAN_BUCKET_SIZE).bit_length())
        buckets, fingerprints = _split_hashes(
            hashes, n_buckets, np.dtype(f"uint{self.fingerprint_bits}")
        )
        offsets = lengths_to_offsets(np.bincount(buckets, minlength=n_buckets))
        distinct, codes = factorize(hash_columns(values))
        shard = _Shard(
            downcast_unsigned(offsets),
            fingerprints,
            downcast_unsigned(codes),
            values[:, distinct],
        )
        arrays = [matrix_as_lists(array.reshape(1, array.size)) for array in shard]
        batch = pa.record_batch(arrays, names=_Shard._fields)
        with create_file(f"{self.folder}/{shard_id}.arrow") as stream:
            with pa.ipc.new_file(stream, batch.schema) as writer:
                writer.write(batch)

    def publish(self, spark: SparkSession) -> None:
        """Distribute the shards to every node via Spark, unless the directory is mounted there."""
        if mounted_path(self.folder) is None:
            spark.sparkContext.addFile(self.folder, recursive=True)

    def _shard(self, shard_id: int) -> _Shard:
        if shard_id not in self._mapped:
            local_dir = mounted_path(self.folder) or SparkFiles.get(
                posixpath.basename(self.folder)
            )
            with pa.memory_map(f"{local_dir}/{shard_id}.arrow") as mapped_file:
                batch = pa.ipc.open_file(mapped_file).get_batch(0)
            self._mapped[shard_id] = _Shard(
                *(array.values.to_numpy() for array in batch.columns)
            )
        return self._mapped[shard_id]

    def lookup(self, hashes: np.ndarray, measures: slice = slice(None)) -> np.ndarray:
        """Look up the selected measures by hash, one row per measure. Missing hashes return 0."""
        result = np.zeros((len(range(self.n_values)[measures]), len(hashes)), np.int64)
        shard_ids = self.shard_of(hashes)
        order = np.argsort(shard_ids, kind="stable")
        for indices in np.split(order, run_starts(shard_ids.take(order)))[1:]:
            shard = self._shard(int(shard_ids[indices[0]]))
            if len(shard.fingerprints):
                hits, codes = shard.find(hashes.take(indices))
                output_indices = indices.take(hits)
                for row, values in zip(
                    result, shard.values.reshape(self.n_values, -1)[measures]
                ):
                    row[output_indices] = values.take(codes)
        return result
