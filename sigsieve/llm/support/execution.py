"""Run batch functions over texts on the executors, in slices of bounded size."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sigsieve.functions.sql import quote
from sigsieve.llm.support.arrays import lengths_to_offsets
from sigsieve.sources import files
from sigsieve.sources.workspace import new_scratch_path

MEGABYTE = 1 << 20

Columns = Sequence[np.ndarray | pa.Array | list]
Batches = Iterator[pa.RecordBatch]

_contexts_with_package = weakref.WeakSet()
_ship_lock = threading.Lock()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("sigsieve"), "sigsieve"):
            archive.writestr(name, source)
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    with _ship_lock:
        if spark.sparkContext not in _contexts_with_package:
            path = new_scratch_path(spark, "sigsieve") + ".zip"
            files.write_bytes(spark, path, _zip_package())
            spark.sparkContext.addPyFile(files.qualify_path(spark, path))
            _contexts_with_package.add(spark.sparkContext)


def column(name: str) -> Column:
    return col(quote(name))


def text_column(name: str) -> Column:
    """Return the column as valid UTF-8 text, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. An oversized row gets its own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def _sizes(values: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def text_slices(batches: Batches, slice_bytes: int) -> Batches:
    """Split batches so that the ``text`` column of each holds about ``slice_bytes`` bytes."""
    for batch in batches:
        yield from (
            batch[rows] for rows in slice_by_size(_sizes(batch["text"]), slice_bytes)
        )


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in schema order."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield _as_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, spark_schema)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def annotate(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_size: int = 4 * MEGABYTE,
) -> DataFrame:
    """Add the columns that ``func`` computes from slices of texts or lists, without a shuffle.

    Only ``input_col`` is sent to Python. ``slice_size`` is in bytes for text, elements for lists.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for rows in slice_by_size(_sizes(values), slice_size):
                yield _as_batch(func(values[rows]), arrow_schema).to_struct_array()
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or the optimiser duplicates it in every filter on its outputs.
    annotate_udf = arrow_udf(annotate_batches, spark_schema).asNondeterministic()
    temp_col = unique_column_name(df, "annotations")
    output_cols = {name: col(temp_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_col, annotate_udf(input_col))
        .withColumns(output_cols)
        .drop(temp_col)
    )
