"""DataFrame utilities shared by the other operators."""

import functools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sigsieve.errors import TooLargeError
from sigsieve.functions.sql import array, over, quote, quote_all, string


def aggregate(df: DataFrame, keys: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute one column per named SQL aggregate expression."""
    columns = [F.expr(f"{expr} AS {quote(name)}") for name, expr in agg_exprs.items()]
    return df.groupBy(*quote_all(keys)).agg(*columns)


def sum_expressions(names: Sequence[str]) -> dict[str, str]:
    """Map each column name to a SQL sum expression that returns 0 for empty input."""
    return {name: f"coalesce(sum({quote(name)}), 0)" for name in names}


def with_expressions(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions, in a single projection."""
    projection = {name: quote(name) for name in df.columns} | dict(columns)
    return df.selectExpr(
        *(f"{expr} AS {quote(name)}" for name, expr in projection.items())
    )


def unpivot(df: DataFrame, array_expr: str, keys: Sequence[str] = ()) -> DataFrame:
    """Explode ``array_expr`` into one row per element, with the keys, ``position`` and ``value``."""
    return df.selectExpr(
        *quote_all(keys), f"posexplode({array_expr}) AS (position, value)"
    )


def name_at_position(names: Sequence[str]) -> str:
    """Build a SQL expression that looks up an unpivoted value's name by its ``position``."""
    return f"{array(map(string, names))}[position]"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group in the given order, ranked from 1 as ``place``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task applies the limit
    per group before the shuffle, so a skewed group is never sent to one task in full.
    """
    ranked = df.selectExpr("*", f"row_number() {over(keys, order_by)} AS place")
    return ranked.where(f"place <= {limit}")


def first_row_per_group(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per group in the given order."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def with_rank(summary: DataFrame, order_by: str) -> DataFrame:
    """Add a 1-based rank, ``place``, to a summary (one row per model or feature)."""
    return summary.selectExpr("*", f"row_number() {over([], order_by)} AS place")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table. Raises TooLargeError above ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise TooLargeError(f"Cannot handle more than {limit} {description} at once")
    return table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.union, dfs)


def fill_missing_rows(
    expected: DataFrame, summary: DataFrame, join_key: str, count_columns: Sequence[str]
) -> DataFrame:
    """Left join ``expected`` to ``summary``. Unmatched rows get zero counts and nulls elsewhere."""
    return expected.join(summary, join_key, "left").fillna(0, list(count_columns))


def fill_missing_positions(
    summary: DataFrame,
    names: Sequence[str],
    count_columns: Sequence[str],
    name_column: str,
) -> DataFrame:
    """Return one named row per ``position``. Missing ones get zero counts and nulls elsewhere."""
    schema = f"position int, {quote(name_column)} string"
    positions = create_small_dataframe(
        summary.sparkSession, list(enumerate(names)), schema
    )
    return fill_missing_rows(positions, summary, "position", count_columns)


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist the DataFrame within the block and unpersist it on exit, even after an error.

    Lineage is preserved, so partitions lost with an executor are recomputed. A DataFrame that the
    caller has already cached is left unchanged.
    """
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session configuration within the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
