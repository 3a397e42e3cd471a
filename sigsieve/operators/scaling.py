"""Standardize features using statistics that are fitted once and can be saved for scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from sigsieve.defaults import FEATURES, VECTOR
from sigsieve.functions.numeric import are_finite
from sigsieve.functions.sql import array, double, quote, quote_all
from sigsieve.functions.vectors import elements
from sigsieve.operators.frames import with_expressions
from sigsieve.operators.profiling import summarize


@dataclass(frozen=True)
class Scaling:
    """Per-feature means and standard deviations. A feature with a std of 0 is scaled to 0."""

    means: tuple[float, ...]
    stds: tuple[float, ...]

    def _scaled(self, value_exprs: Sequence[str]) -> str:
        return array(
            f"({expr} - {double(mean)}) / {double(std)}" if std else "0D"
            for expr, mean, std in zip(value_exprs, self.means, self.stds, strict=True)
        )

    def scale_records(
        self,
        df: DataFrame,
        features: Sequence[str] = FEATURES,
        output_col: str = VECTOR,
    ) -> DataFrame:
        """Replace the feature columns with a scaled vector, which is null unless all are finite."""
        feature_cols = quote_all(features)
        vector_expr = (
            f"if({are_finite(feature_cols)}, {self._scaled(feature_cols)}, NULL)"
        )
        return with_expressions(df, {output_col: vector_expr}).drop(*features)

    def scale_vectors(self, df: DataFrame, vector_col: str = VECTOR) -> DataFrame:
        """Replace a column of complete vectors with their scaled values."""
        scaled_expr = self._scaled(elements(quote(vector_col), len(self.means)))
        return with_expressions(df, {vector_col: scaled_expr})


def _collect_moments(df: DataFrame, array_expr: str) -> list[Row]:
    summary_df = summarize(df, array_expr).select(
        "position", "mean", "std_sample", "std_population"
    )
    return sorted(summary_df.collect(), key=lambda row: row.position)


def fit_sample_scaling(df: DataFrame, features: Sequence[str] = FEATURES) -> Scaling:
    """Compute the means and sample standard deviations of the feature columns in one pass.

    A feature that is constant or has fewer than two values gets a std of 0.
    """
    moments = _collect_moments(df, array(quote_all(features)))
    if not moments:
        return Scaling((0.0,) * len(features), (0.0,) * len(features))
    return Scaling(
        means=tuple(row.mean or 0.0 for row in moments),
        stds=tuple(row.std_sample or 0.0 for row in moments),
    )


def fit_population_scaling(df: DataFrame, vector_col: str = VECTOR) -> Scaling | None:
    """Compute the means and population standard deviations of equal-length vectors in one pass.

    Returns None for empty input. A constant element gets a std of 1, so unseen values keep their
    offset from the mean.
    """
    moments = _collect_moments(df, quote(vector_col))
    if not moments:
        return None
    return Scaling(
        means=tuple(row.mean or 0.0 for row in moments),
        stds=tuple(row.std_population or 1.0 for row in moments),
    )
