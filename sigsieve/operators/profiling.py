"""Profile labels and features with counts and summary statistics.

Each profile scans its input once and uses map-side aggregation, so only a few values per task and
group are shuffled, regardless of skew. Features are unpivoted first: one small aggregate keyed by
position compiles quickly, whereas one aggregate per feature and statistic would exceed Spark's
codegen limits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide

from sigsieve.defaults import CLIP_LIMIT, FEATURES, LABEL, VECTOR
from sigsieve.functions.numeric import are_finite, finite_or_null, sanitize
from sigsieve.functions.sql import INFINITY, array, double, quote, quote_all
from sigsieve.functions.vectors import elements
from sigsieve.operators.features import filter_full_width_vectors
from sigsieve.operators.frames import (
    aggregate,
    name_at_position,
    unpivot,
    fill_missing_positions,
)

_COUNTS = ("n_rows", "n_null", "n_nan", "n_infinite", "n_finite")


def summarize(df: DataFrame, array_expr: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute counts by value category and statistics per group and ``position`` of a SQL array.

    Min, max, mean and stddev use only finite values. A constant column has a stddev of exactly 0,
    without the floating-point error from merging partial aggregates. Supports streaming.
    """
    unpivoted = unpivot(df, array_expr, keys).selectExpr(
        "*", f"{finite_or_null('value')} AS finite"
    )
    stats = aggregate(
        unpivoted,
        [*keys, "position"],
        n_rows="count(*)",
        n_null="count(*) - count(value)",
        n_nan="count_if(isnan(value))",
        n_infinite=f"count_if(abs(value) = {INFINITY})",
        n_finite="count(finite)",
        min_value="min(finite)",
        max_value="max(finite)",
        mean="avg(finite)",
        variance="var_pop(finite)",
    )
    variance = "if(min_value = max_value, 0D, variance)"
    return stats.selectExpr(
        *quote_all(keys),
        "position",
        *_COUNTS,
        "min_value",
        "max_value",
        "if(min_value = max_value, min_value, mean) AS mean",
        f"sqrt({variance} * try_divide(n_finite, n_finite - 1)) AS std_sample",
        f"sqrt({variance}) AS std_population",
    )


def _as_doubles(columns: Sequence[str]) -> str:
    return array(f"CAST({name} AS DOUBLE)" for name in quote_all(columns))


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of summary statistics per ``column_name``, even for empty input."""
    summary = summarize(df, _as_doubles(columns))
    return fill_missing_positions(summary, columns, _COUNTS, "column_name").drop(
        "position"
    )


def profile_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return summary statistics per non-empty group and ``column_name``."""
    summary = summarize(df, _as_doubles(columns), keys)
    return summary.selectExpr("*", f"{name_at_position(columns)} AS column_name").drop(
        "position"
    )


def count_labels(
    df: DataFrame, keys: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Count rows per group and label, treating null and NaN as distinct labels."""
    return aggregate(df, [*keys, label], n_rows="count(*)")


def count_nulls(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows and nulls per group and ``column_name``. NaN does not count as null."""
    non_null_counts = array(f"count({name})" for name in quote_all(columns))
    counts = aggregate(df, keys, n_rows="count(*)", filled=non_null_counts)
    return unpivot(counts, "filled", [*keys, "n_rows"]).selectExpr(
        *quote_all(keys),
        f"{name_at_position(columns)} AS column_name",
        "n_rows",
        "n_rows - value AS n_null",
    )


def count_complete(
    df: DataFrame, keys: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count all rows (``n_rows``) and rows with only finite features (``n_complete``) per group."""
    is_complete = are_finite(quote_all(features))
    return aggregate(df, keys, n_rows="count(*)", n_complete=f"count_if({is_complete})")


def check_labels(
    df: DataFrame, keys: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Count positive, negative, null and other labels per group; flag if both classes occur."""
    quoted_label = quote(label)
    counts = aggregate(
        df,
        keys,
        n_rows="count(*)",
        n_positive=f"count_if({quoted_label} = 1)",
        n_negative=f"count_if({quoted_label} = 0)",
        n_null=f"count_if({quoted_label} IS NULL)",
    )
    return counts.selectExpr(
        "*",
        "n_rows - n_positive - n_negative - n_null AS n_other",
        "try_divide(n_positive, n_positive + n_negative) AS positive_share",
        "n_positive > 0 AND n_negative > 0 AS has_both_classes",
    )


def null_patterns(
    df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Count rows per null ``pattern``: a string with 1 for each null feature and 0 otherwise."""
    null_flags = ", ".join(
        f"if({name} IS NULL, '1', '0')" for name in quote_all(features)
    )
    counts = aggregate(
        df.selectExpr(f"concat({null_flags}) AS pattern", quote(label)),
        ["pattern"],
        n_missing="length(replace(pattern, '0'))",
        n_rows="count(*)",
        n_positive=f"count_if({quote(label)} = 1)",
    )
    # There can be millions of patterns, so the total uses a scalar subquery instead of a window.
    total = aggregate(df, [], total="count(*)").scalar()
    return counts.withColumn("row_share", try_divide("n_rows", total))


def clipping_impact(
    df: DataFrame,
    names: Sequence[str] = FEATURES,
    vector: str = VECTOR,
    limit: float = CLIP_LIMIT,
) -> DataFrame:
    """Report zeroed and clipped counts per ``feature``, with stddev before and after sanitising."""
    values = unpivot(
        filter_full_width_vectors(df, len(names), vector), quote(vector)
    ).selectExpr(
        "position",
        f"{finite_or_null('value')} AS before",
        f"coalesce({sanitize('value', limit)}, 0D) AS after",
    )
    count_exprs = {
        "n_rows": "count(*)",
        "n_zeroed": "count(*) - count(before)",
        "n_clipped_low": f"count_if(before < {double(-limit)})",
        "n_clipped_high": f"count_if(before > {double(limit)})",
    }
    stddev_exprs = {
        "std_before": "stddev_pop(before)",
        "std_after": "stddev_pop(after)",
    }
    summary = aggregate(values, ["position"], **count_exprs, **stddev_exprs)
    return fill_missing_positions(summary, names, list(count_exprs), "feature").drop(
        "position"
    )


def compare_splits(
    train: DataFrame,
    test: DataFrame,
    names: Sequence[str] = FEATURES,
    vector: str = VECTOR,
    label: str = LABEL,
) -> DataFrame:
    """Compare row count, mean and sample stddev of the label and each feature between splits.

    ``mean_shift`` is the test mean minus the train mean, in train standard deviations.
    """
    columns = quote_all([label, vector])
    combined = train.selectExpr("true AS trains", *columns).union(
        test.selectExpr("false AS trains", *columns)
    )
    values = array([quote(label), *elements(quote(vector), len(names))])
    comparison = aggregate(
        summarize(combined, values, ["trains"]),
        ["position"],
        n_train="max(n_rows) FILTER (WHERE trains)",
        n_test="max(n_rows) FILTER (WHERE NOT trains)",
        train_mean="max(mean) FILTER (WHERE trains)",
        test_mean="max(mean) FILTER (WHERE NOT trains)",
        train_std="max(std_sample) FILTER (WHERE trains)",
        test_std="max(std_sample) FILTER (WHERE NOT trains)",
    ).selectExpr("*", "try_divide(test_mean - train_mean, train_std) AS mean_shift")
    count_columns = ["n_train", "n_test"]
    return fill_missing_positions(
        comparison, [label, *names], count_columns, "column_name"
    ).drop("position")
