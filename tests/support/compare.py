"""Order-insensitive comparison of results against expected rows or DuckDB query output."""

import math
from collections.abc import Iterable, Sequence
from contextlib import closing

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from sigsieve.sources.tables import SCHEMAS, table_path


def _sort_key(value) -> tuple:
    """Return a sort key that handles nulls and NaN and ignores floating-point noise."""
    if value is None:
        return (0,)
    if isinstance(value, list | tuple):
        return (1, [_sort_key(element) for element in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value + math.pi * 1e-8, 6))
    return (1, value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, list | tuple) and isinstance(actual, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert the rows are equal as multisets. NaN equals NaN, and null equals only null."""
    actual = _to_tuples(actual.toArrow()) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def _run_sql(sql: str, data_dir: str) -> pa.Table:
    with closing(duckdb.connect()) as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_tuples(_run_sql(sql, data_dir))


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert column names, types and rows match the DuckDB query on the tables in ``data_dir``."""
    expected = _run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(actual_df, _to_tuples(expected))
