"""Select, clean, assemble and expand features. Each operator works row by row, with no shuffle."""

from collections.abc import Sequence
from typing import Literal

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from sigsieve.defaults import CLIP_LIMIT, FEATURES, LABEL, VECTOR
from sigsieve.errors import InvalidOptionError
from sigsieve.functions.confusion import is_binary
from sigsieve.functions.numeric import are_finite, sanitize, truncate_to_int
from sigsieve.functions.sql import NAN, array, double, quote, quote_all
from sigsieve.functions.vectors import elements, has_width, is_complete
from sigsieve.operators.frames import with_expressions

InvalidPolicy = Literal["error", "skip", "keep"]


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix`` (case-sensitive), in schema order."""
    return [name for name in df.columns if name.startswith(prefix)]


def filter_binary_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep rows whose label is 0 or 1."""
    return df.where(is_binary(quote(label)))


def filter_valid_records(
    records: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Keep records that are valid for training: label 0 or 1, and all features finite."""
    return filter_binary_labels(records, label).where(are_finite(quote_all(features)))


def filter_full_width_vectors(
    df: DataFrame, width: int = len(FEATURES), vector: str = VECTOR
) -> DataFrame:
    """Keep rows whose vector has exactly ``width`` elements, regardless of their values."""
    return df.where(has_width(quote(vector), width))


def filter_complete_vectors(
    df: DataFrame, width: int = len(FEATURES), vector: str = VECTOR
) -> DataFrame:
    """Keep rows whose vector is valid for scoring: exactly ``width`` elements, all finite."""
    return df.where(is_complete(quote(vector), width))


def filter_valid_vectors(
    df: DataFrame, width: int = len(FEATURES), vector: str = VECTOR, label: str = LABEL
) -> DataFrame:
    """Keep rows that are valid for training or testing: a complete vector and label 0 or 1."""
    return filter_complete_vectors(filter_binary_labels(df, label), width, vector)


def assemble(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    on_invalid: InvalidPolicy = "error",
    output: str = "features",
) -> DataFrame:
    """Assemble the feature columns into an array column and add an ``is_valid`` flag.

    A row is invalid if a feature is null or NaN. ``error`` fails the job on such a row, ``skip``
    drops it, and ``keep`` retains it with NaN in place of null.
    """
    vector_expr = array(
        f"coalesce(CAST({name} AS DOUBLE), {NAN})" for name in quote_all(features)
    )
    assembled = with_expressions(df, {output: vector_expr})
    flagged = with_expressions(
        assembled, {"is_valid": f"NOT isnan(array_max({quote(output)}))"}
    )
    match on_invalid:
        case "keep":
            return flagged
        case "skip":
            return flagged.where("is_valid")
        case "error":
            message = (
                "A feature is null or NaN; clean it, or assemble with skip or keep"
            )
            return flagged.where(f"assert_true(is_valid, '{message}') IS NULL")
    raise InvalidOptionError(
        f"on_invalid must be error, skip or keep, not {on_invalid!r}"
    )


def vector_to_columns(
    df: DataFrame, names: Sequence[str] = FEATURES, vector: str = VECTOR
) -> DataFrame:
    """Expand the vector into one column per element, at its position. Missing elements are null."""
    values = elements(quote(vector), len(names))
    expanded = [f"{value} AS {quote(name)}" for name, value in zip(names, values)]
    columns = quote_all(df.columns)
    vector_index = df.columns.index(vector)
    return df.selectExpr(
        *columns[:vector_index], *expanded, *columns[vector_index + 1 :]
    )


def sanitize_columns(
    df: DataFrame, features: Sequence[str] = FEATURES, limit: float = CLIP_LIMIT
) -> DataFrame:
    """Replace NaN and infinities with 0, clip other values, and count changes in ``n_changed``.

    Nulls are preserved.
    """
    sanitized_exprs = {name: sanitize(quote(name), limit) for name in features}
    # The lambda keeps this projection out of whole-stage codegen, so Spark splits it into smaller
    # methods. Fused into the scan loop, it would exceed the JVM's 8,000-byte JIT method limit.
    n_changed = (
        f"size(filter({array(quote_all(features))}, x -> abs(x) > {double(limit)}))"
    )
    return with_expressions(df, sanitized_exprs | {"n_changed": n_changed})


def sanitize_vectors(
    df: DataFrame,
    width: int = len(FEATURES),
    vector: str = VECTOR,
    limit: float = CLIP_LIMIT,
) -> DataFrame:
    """Keep full-width vectors, replace null and non-finite elements with 0, and clip the rest."""
    sanitized_expr = (
        f"transform({quote(vector)}, x -> coalesce({sanitize('x', limit)}, 0D))"
    )
    return with_expressions(
        filter_full_width_vectors(df, width, vector), {vector: sanitized_expr}
    )


def downcast_types(
    df: DataFrame, vector: str = VECTOR, label: str = LABEL
) -> DataFrame:
    """Cast the vector to single precision and the label to an integer, without cast errors.

    A label such as 0.5 becomes 0, so ``label_is_binary`` records whether it was exactly 0 or 1.
    """
    return with_expressions(
        df,
        {
            label: truncate_to_int(quote(label)),
            vector: f"CAST({quote(vector)} AS ARRAY<FLOAT>)",
            "label_is_binary": f"coalesce({is_binary(quote(label))}, false)",
        },
    )


def to_ml_vectors(df: DataFrame, vector: str = VECTOR) -> DataFrame:
    """Convert an array column to MLlib vectors. Null arrays stay null; null elements become NaN."""
    values = expr(
        f"transform({quote(vector)}, x -> coalesce(CAST(x AS DOUBLE), {NAN}))"
    )
    return df.withColumn(
        vector, when(isnotnull(quote(vector)), array_to_vector(values))
    )


def from_ml_vectors(df: DataFrame, vector: str = VECTOR) -> DataFrame:
    """Convert a column of dense or sparse MLlib vectors to arrays, preserving nulls."""
    column = col(quote(vector))
    return df.withColumn(vector, when(isnotnull(column), vector_to_array(column)))
