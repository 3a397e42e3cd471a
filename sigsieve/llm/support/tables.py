"""Store intermediate tables so that they survive executor loss, and join them back."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from sigsieve.llm.support.execution import column, text_column, unique_column_name
from sigsieve.sources.files import join
from sigsieve.sources.workspace import enable_checkpoints, scratch_folder

# With a few numeric columns, this many rows build a hash table of about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

ROW_KEY_TYPE = "struct<id: bigint, text_hash: bigint>"


class ScratchTables:
    """Temporary tables in the shared folder, scoped to a single operator run.

    An operator that knows its data size can set ``max_files`` to avoid writing many small files
    when the session has a high shuffle partition count.
    """

    def __init__(self, folder: str):
        self.max_files: int | None = None
        self._folder = folder
        self._numbers = itertools.count()

    def path(self, name: str) -> str:
        return join(self._folder, f"{next(self._numbers)}-{name}")

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise the DataFrame as Parquet and read it back."""
        path = self.path(name)
        output_df = df.coalesce(self.max_files) if self.max_files else df
        output_df.write.parquet(path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def lookup(self, aggregated_df: DataFrame, name: str) -> DataFrame:
        """Materialise an aggregate as the lookup table for a potentially skewed join.

        If it is too large to broadcast, adaptive query execution splits the skewed partitions.
        That would not be possible if the aggregation ran in the same stage as the join.
        """
        return broadcast_if_small(self.store(aggregated_df, name))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[ScratchTables]:
    """Yield a new ``ScratchTables`` and delete its folder on exit."""
    with scratch_folder(spark, purpose) as folder:
        yield ScratchTables(folder)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, so the source tables can be deleted."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table of fixed-width rows if it is small enough."""
    return (
        broadcast(stored_df) if stored_df.count() <= MAX_BROADCAST_ROWS else stored_df
    )


def row_key(key: str, text: str) -> Column:
    """Build a join key from the id and text hash, which works for null or duplicate ids too."""
    return struct(
        column(key).cast("bigint").alias("id"),
        xxhash64(text_column(text)).alias("text_hash"),
    )


def join_row_keys(
    docs: DataFrame, stored_df: DataFrame, key: str, text: str, how: str
) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join to a stored table on ``row_key``."""
    key_col = unique_column_name(docs, "row_key")
    keys_df = broadcast_if_small(stored_df.select(col("row_key").alias(key_col)))
    return docs.join(keys_df, row_key(key, text) == col(key_col), how)
