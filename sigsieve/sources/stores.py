"""Read and write stores, the Parquet datasets passed between jobs. Every write overwrites."""

from collections.abc import Sequence
from itertools import islice

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sigsieve.defaults import LABEL, VECTOR
from sigsieve.functions.numeric import canonicalize
from sigsieve.functions.sql import quote
from sigsieve.operators.features import from_ml_vectors, to_ml_vectors
from sigsieve.operators.frames import with_expressions
from sigsieve.operators.sampling import SPLITS
from sigsieve.sources import files
from sigsieve.sources.outputs import prepare_output_folder

# Minimum number of rows that justifies the overhead of a separate task.
MIN_ROWS_PER_TASK = 4_000

# Stores with at least this many row groups are never repartitioned, which also caps footer reads.
ROW_GROUP_THRESHOLD = 32


def read_store(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read a store. Set ``spread`` before expensive per-row work; see ``repartition_if_needed``."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return repartition_if_needed(df, path) if spread else df


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition a DataFrame just read from ``path`` if the scan has too little parallelism.

    Each row group is read by one task, so a store with few row groups leaves most cores idle. A
    store with enough row groups is never shuffled. Results must not depend on the partitioning.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    sizes = list(
        islice(files.row_group_sizes(spark, path), min(cores, ROW_GROUP_THRESHOLD))
    )
    n_partitions = min(cores, sum(sizes) // MIN_ROWS_PER_TASK)
    if len(sizes) == ROW_GROUP_THRESHOLD or n_partitions <= 2 * len(sizes):
        return df
    return df.repartition(n_partitions, "_metadata.row_index")


def write_store(df: DataFrame, path: str) -> None:
    """Write one file per task, without a shuffle."""
    prepare_output_folder(df, path, "store")
    df.write.parquet(path, mode="append")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame and read it back, so that downstream steps do not recompute it."""
    write_store(df, path)
    return read_store(df.sparkSession, path, df.schema)


def write_rebalanced(df: DataFrame, path: str) -> None:
    """Write evenly sized files, targeting ``advisoryPartitionSizeInBytes`` per partition."""
    write_store(df.hint("rebalance"), path)


def write_partitioned(
    df: DataFrame, path: str, column: str, expected: Sequence[str] = ()
) -> None:
    """Write partitioned by ``column``, adding empty partitions for missing ``expected`` values.

    Each task writes its own files in each partition, so a skewed value is not a bottleneck. An
    empty store still preserves its schema.
    """
    prepare_output_folder(df, path, "store")
    df.write.parquet(path, mode="append", partitionBy=column)
    written_values = files.find(df.sparkSession, path, f"{column}=")
    for value in set(expected).difference(written_values):
        write_store(df.drop(column).limit(0), files.join(path, f"{column}={value}"))
    if not (written_values or expected):
        write_store(df.limit(0), path)


def normalize_partition_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Normalize equal labels to one bit pattern, so that they are written to the same partition."""
    return with_expressions(df, {label: canonicalize(quote(label))})


def write_by_label(df: DataFrame, path: str, label: str = LABEL) -> None:
    """Write a store partitioned by label, including null and NaN labels."""
    write_partitioned(normalize_partition_label(df, label), path, label)


def read_by_label(
    spark: SparkSession, path: str, schema: StructType | None = None, label: str = LABEL
) -> DataFrame:
    """Read a store partitioned by label. Filters on the label use partition pruning.

    The label is cast to double regardless of the inferred partition column type.
    """
    df = read_store(spark, path, schema)
    return with_expressions(df, {label: f"CAST({quote(label)} AS DOUBLE)"})


def get_split_path(path: str, split: str) -> str:
    """Return the path of a split that ``write_splits`` writes under ``path``."""
    return files.join(path, f"side={split}")


def write_splits(df: DataFrame, path: str) -> dict[str, int]:
    """Write the train and test splits, partitioned by ``side``, and return their row counts.

    Both are written in a single pass, so no row is lost or duplicated even if split assignment is
    nondeterministic. The counts come from the Parquet footers.
    """
    write_partitioned(df, path, "side", SPLITS)
    stored_df = read_store(df.sparkSession, path, df.schema)
    return dict.fromkeys(SPLITS, 0) | dict(stored_df.groupBy("side").count().collect())


def write_vectors(df: DataFrame, path: str, vector_column: str = VECTOR) -> None:
    """Write a store with the array column converted to MLlib vectors."""
    write_store(to_ml_vectors(df, vector_column), path)


def read_vectors(spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
    """Read feature vectors as plain arrays in the ``scaled_features`` column.

    The store must have either a column of that name or exactly one MLlib vector column.
    """
    df = read_store(spark, path, spread=spread)
    match [field.name for field in df.schema if isinstance(field.dataType, VectorUDT)]:
        case [name] if name == VECTOR or VECTOR not in df.columns:
            return from_ml_vectors(df.withColumnRenamed(name, VECTOR))
    return df
