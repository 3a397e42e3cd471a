"""Pairwise Pearson correlations, each computed over the rows where both columns are finite.

Each partition is reduced to one set of moments per pair, and only those are shuffled. Central
moments avoid precision loss when a column has a large offset.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sigsieve.functions.numeric import clip
from sigsieve.functions.sql import over, quote_all
from sigsieve.operators.frames import (
    aggregate,
    fill_missing_rows,
    create_small_dataframe,
)

# Statistics for columns a and b: count, means, ranges, and sums of products of deviations.
_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "min_a",
    "min_b",
    "max_a",
    "max_b",
    "aa",
    "bb",
    "ab",
)


def _compute_partial_moments(df: DataFrame, n_features: int) -> DataFrame:
    """Compute per-partition moments for each ``cell`` (a population and column pair).

    Input rows contain ``n_features`` doubles followed by one boolean flag per population.
    """
    # The helpers are nested so that executors do not need this package installed.
    output_cols = ["cell", *_MOMENTS]

    def compute_pair_moments(values: np.ndarray, index: int) -> np.ndarray:
        pairs = np.stack(np.broadcast_arrays(values[index], values[index + 1 :]))
        both_finite = np.isfinite(pairs).all(axis=0)
        pairs = np.where(both_finite, pairs, np.nan)
        n = both_finite.sum(axis=1)
        means = np.nansum(pairs, axis=2) / np.maximum(n, 1)
        a, b = np.where(both_finite, pairs - means[:, :, None], 0)
        minima = np.fmin.reduce(pairs, axis=2, initial=np.inf)
        maxima = np.fmax.reduce(pairs, axis=2, initial=-np.inf)
        products = [
            np.einsum("ij,ij->i", *factors) for factors in ((a, a), (b, b), (a, b))
        ]
        return np.vstack([n, means, minima, maxima, products])

    def merge_moments(old: np.ndarray, new: np.ndarray) -> np.ndarray:
        n = old[0] + new[0]
        weight = new[0] / np.maximum(n, 1)
        deltas = new[1:3] - old[1:3]
        ranges = np.minimum(old[3:5], new[3:5]), np.maximum(old[5:7], new[5:7])
        products = (
            old[7:] + new[7:] + deltas[[0, 1, 0]] * deltas[[0, 1, 1]] * old[0] * weight
        )
        return np.vstack([n, old[1:3] + deltas * weight, *ranges, products])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            populations = [
                np.compress(flags, columns[:n_features], axis=1)
                for flags in columns[n_features:]
            ]
            cells = product(populations, range(n_features - 1))
            moments = np.hstack(
                [compute_pair_moments(values, index) for values, index in cells]
            )
            total = moments if total is None else merge_moments(total, moments)
        if total is not None:
            yield pa.record_batch([np.arange(total.shape[1]), *total], output_cols)

    schema = ", ".join(["cell bigint", *(f"{name} double" for name in _MOMENTS)])
    return df.mapInArrow(aggregate_partition, schema)


def compute_correlations(
    df: DataFrame, columns: Sequence[str], populations: Mapping[str, str]
) -> DataFrame:
    """Compute ``n_rows`` and ``correlation`` per ``population``, ``feature_a`` and ``feature_b``.

    Each population is defined by a SQL filter and has one row per pair, with ``feature_a`` before
    ``feature_b`` in ``columns``. The correlation is null unless both columns vary over the rows
    where both are finite.
    """
    values = [f"CAST({name} AS DOUBLE)" for name in quote_all(columns)]
    flags = [f"coalesce({condition}, false)" for condition in populations.values()]
    input_df = df.selectExpr(
        *(f"{value} AS c{i}" for i, value in enumerate([*values, *flags]))
    )
    delta_templates = [
        f"mean_{c} - sum(n * mean_{c}) {{0}} / sum(n) {{0}} AS {c}" for c in "ab"
    ]
    partials_df = _compute_partial_moments(input_df, len(columns)).where("n > 0")
    partials_df = partials_df.selectExpr(
        "*", *(template.format(over(["cell"])) for template in delta_templates)
    )
    pearson_sql = "try_divide(sum(ab + n * a * b), sqrt(sum(aa + n * a * a)) * sqrt(sum(bb + n * b * b)))"
    both_vary = "min(min_a) < max(max_a) AND min(min_b) < max(max_b)"
    summary_df = aggregate(
        partials_df,
        ["cell"],
        n_rows="sum(bigint(n))",
        correlation=f"if({both_vary}, {clip(pearson_sql, 1.0)}, NULL)",
    )
    cells = enumerate(product(populations, combinations(columns, 2)))
    schema = "cell bigint, population string, feature_a string, feature_b string"
    expected_df = create_small_dataframe(
        df.sparkSession, [(n, name, *pair) for n, (name, pair) in cells], schema
    )
    return fill_missing_rows(expected_df, summary_df, "cell", ["n_rows"]).drop("cell")
