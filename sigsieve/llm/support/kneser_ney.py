"""Interpolated Kneser-Ney models with three discounts per order (Chen and Goodman, 1998).

There is one shuffle per order, keyed by the hash of the whole n-gram to avoid skew from frequent
words or contexts. The task that aggregates a shard also writes it, and emits the counts that its
n-grams contribute to the next lower order. Nothing is pruned.

One set of tables can hold several independent models, identified by the high bits of a symbol.
"""

import functools
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sigsieve.llm.support import counting
from sigsieve.llm.support.arrays import hash_columns
from sigsieve.llm.support.counting import Counts
from sigsieve.llm.support.execution import Batches, Columns, map_batches
from sigsieve.llm.support.hash_arrays import HashArrays
from sigsieve.sources import files

# Measures per n-gram. Below the highest order, the count is the continuation count (the number of
# distinct preceding symbols). The context measures are the total count of the n-gram's extensions,
# and the number of extensions with a count of 1, 2 and 3+.
_COUNT = slice(0, 1)
_CONTEXT_MEASURES = slice(1, 5)
_N_MEASURES = 5

# Tallies are summary statistics shuffled with the n-grams. Per order and model, they hold the
# total count, the number of n-grams, and the number of n-grams with a count of 1, 2, 3 and 4.
_TALLY_SHARD = -1
_N_TALLIES = 6

# A small table still receives blocks from every shard of a large one, so it needs a proportional
# number of tasks.
_MAX_FAN_IN = 8

# Discounts for counts of 1, 2 and 3+, used when the counts of counts give no valid estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the counts of counts for 1 to 4."""
    discounts = np.array(FALLBACK_DISCOUNTS)
    if counts_of_counts.all():
        n1, n2 = counts_of_counts[:2]
        ratios = counts_of_counts[1:] / counts_of_counts[:-1]
        estimates = np.arange(1, 4) - np.arange(2, 5) * n1 / (n1 + 2 * n2) * ratios
        discounts = estimates if (estimates > 0).all() else discounts
    return np.append(0.0, discounts)


def _tables(folder: str, run: str, n_shards: list[int]) -> list[HashArrays]:
    return [
        HashArrays(
            f"{folder}/{order}-grams-{run}",
            n,
            _N_MEASURES if order < len(n_shards) else 1,
        )
        for order, n in enumerate(n_shards, 1)
    ]


@dataclass(frozen=True)
class KneserNey:
    """N-gram tables for each order starting at 1, with tallies indexed by order and model."""

    run: str
    tables: list[HashArrays]
    tallies: np.ndarray

    @property
    def order(self) -> int:
        return len(self.tables)

    def describe(self) -> dict:
        """Return the JSON-serialisable metadata ``from_description`` needs to reload the tables."""
        n_shards = [table.n_shards for table in self.tables]
        return {"run": self.run, "n_shards": n_shards, "tallies": self.tallies.tolist()}

    @classmethod
    def from_description(
        cls, folder: str, run: str, n_shards: list[int], tallies: list
    ) -> Self:
        return cls(run, _tables(folder, run, n_shards), np.array(tallies))

    def publish(self, spark: SparkSession) -> None:
        """Make the tables available to the workers on every node."""
        for table in self.tables:
            table.publish(spark)

    def probabilities(
        self, grams: np.ndarray, n_symbols: int, model_id: int = 0
    ) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context.

        The lowest order is interpolated with a uniform distribution over ``n_symbols``.
        """
        probs = np.full(grams.shape[1], 1 / n_symbols)
        total, n_grams, n1, n2 = self.tallies[0, model_id, :4]
        n3_plus = n_grams - n1 - n2
        for order, table in enumerate(self.tables, 1):
            if order > 1:
                contexts = hash_columns(grams[-order:-1])
                total, n1, n2, n3_plus = self.tables[order - 2].lookup(
                    contexts, _CONTEXT_MEASURES
                )
            (count,) = table.lookup(hash_columns(grams[-order:]), _COUNT)
            discounts = estimate_discounts(self.tallies[order - 1, model_id, 2:])
            backoff_mass = (
                discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
            )
            mass = count - discounts.take(count, mode="clip") + backoff_mass * probs
            np.divide(mass, total, out=probs, where=total > 0)
        return probs


def _tally(ngrams: Counts, symbol_bits: int) -> Counts:
    count = ngrams.measures[0]
    model_ids = ngrams.grams[-1].astype(np.int64) >> symbol_bits
    n_models = int(model_ids.max(initial=0)) + 1
    by_count = np.bincount(
        6 * model_ids + np.minimum(count, 5).astype(int), minlength=6 * n_models
    )
    by_count = by_count.reshape(n_models, 6).T
    totals = np.bincount(model_ids, count, n_models).astype(np.int64)
    keys = np.stack([np.full(n_models, len(ngrams.grams)), np.arange(n_models)]).astype(
        np.uint32
    )
    return Counts(keys, np.stack([totals, by_count.sum(axis=0), *by_count[1:5]]))


def _next_lower_order(ngrams: Counts) -> Counts:
    """Compute continuation counts for the n-grams' suffixes and extension counts for contexts."""
    count = ngrams.measures[0]
    suffix_stats, context_stats = np.zeros((2, _N_MEASURES, len(ngrams)), count.dtype)
    suffix_stats[_COUNT] = 1
    context_stats[_CONTEXT_MEASURES] = count, count == 1, count == 2, count > 2
    return counting.merge_counts(
        Counts(ngrams.grams[1:], suffix_stats), Counts(ngrams.grams[:-1], context_stats)
    )


def _store_shard(
    tables: list[HashArrays],
    symbol_bits: int,
    shard: int,
    blocks: Iterator[bytes | None],
) -> Iterator[Columns]:
    """Write one shard of the last table, and yield blocks for the next lower-order table."""
    if shard == _TALLY_SHARD:
        yield [shard], [
            counting.merge_count_blocks(blocks, Counts.empty(2, _N_TALLIES)).pack()
        ]
        return
    *lower_tables, table = tables
    counts = counting.merge_count_blocks(
        blocks, Counts.empty(len(tables), table.n_values)
    )
    table.write_shard(shard, hash_columns(counts.grams), counts.measures)
    observed = counts.take(np.flatnonzero(counts.measures[0]))
    yield [_TALLY_SHARD], [_tally(observed, symbol_bits).pack()]
    if lower_tables:
        yield counting.partition_counts(_next_lower_order(observed), lower_tables[-1])


def estimate_model(
    df: DataFrame,
    count_ngrams: Callable[[Batches], Iterable[Counts]],
    folder: str,
    max_entries: list[int],
    n_models: int = 1,
    symbol_bits: int = 32,
) -> KneserNey:
    """Build a model in ``folder`` from the highest-order counts ``count_ngrams`` finds in ``df``.

    ``max_entries`` bounds the number of distinct n-grams per order, starting at 1. It only affects
    the number of shards per table. A symbol's bits above ``symbol_bits`` hold its model id.
    """
    run = uuid.uuid4().hex
    min_shards = counting.required_shards(max_entries[-1] // _MAX_FAN_IN)
    n_shards = [
        max(counting.required_shards(n_entries), min_shards)
        for n_entries in max_entries
    ]
    tables = _tables(files.qualify_path(df.sparkSession, folder), run, n_shards)

    def build_initial_blocks(batches: Batches) -> Iterator[Columns]:
        for counts in count_ngrams(batches):
            yield counting.partition_counts(counting.merge_counts(counts), tables[-1])

    blocks = map_batches(df, build_initial_blocks, counting.BLOCK_SCHEMA)
    for order in range(len(tables), 0, -1):
        reducer = functools.partial(_store_shard, tables[:order], symbol_bits)
        blocks = counting.reduce_shards(blocks, n_shards[order - 1], reducer)

    # Safe to collect: after the unigram stage, only one small block of tallies per shard remains.
    merged_tallies = counting.merge_count_blocks(
        (row.block for row in blocks.collect()), Counts.empty(2, _N_TALLIES)
    )
    tallies = np.zeros((len(tables), n_models, _N_TALLIES), np.int64)
    tallies[merged_tallies.grams[0] - 1, merged_tallies.grams[1]] = (
        merged_tallies.measures.T
    )
    return KneserNey(run, tables, tallies)
