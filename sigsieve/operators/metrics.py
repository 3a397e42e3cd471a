"""Evaluate predictions against labels. Each operator computes all its metrics in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sigsieve.defaults import LABEL
from sigsieve.functions.confusion import (
    CELLS,
    class_counts,
    confusion_counts,
    is_binary,
    is_probability,
    metric_expressions,
)
from sigsieve.functions.numeric import unit_interval_bin
from sigsieve.functions.sql import sum_terms, array, double, quote, quote_all
from sigsieve.operators.features import filter_binary_labels
from sigsieve.operators.frames import aggregate, with_rank
from sigsieve.operators.roc import exact_auc

# AUCs are compared at this many decimals, so that floating-point noise does not affect rankings.
AUC_DECIMALS = 12

# The columns of ``evaluate`` by which models are usually compared.
SUMMARY_METRICS = (
    "roc_auc",
    "accuracy",
    "weighted_f1",
    "weighted_precision",
    "weighted_recall",
)


def filter_binary_predictions(
    scored: DataFrame, label: str = LABEL, prediction: str = "prediction"
) -> DataFrame:
    """Keep rows whose label and prediction are both 0 or 1."""
    return filter_binary_labels(scored, label).where(is_binary(quote(prediction)))


def count_outcomes(
    scored: DataFrame,
    keys: Sequence[str] = (),
    label: str = LABEL,
    prediction: str = "prediction",
) -> DataFrame:
    """Count rows per group, label and prediction. Each invalid value is counted separately."""
    return aggregate(scored, [*keys, label, prediction], n_rows="count(*)")


def threshold_metrics(
    scored: DataFrame,
    keys: Sequence[str] = (),
    label: str = LABEL,
    prediction: str = "prediction",
) -> DataFrame:
    """Compute the confusion matrix and its derived metrics per group. Supports streaming."""
    confusion_exprs = confusion_counts(label, prediction)
    return aggregate(
        filter_binary_predictions(scored, label, prediction), keys, **confusion_exprs
    ).selectExpr("*", *metric_expressions())


def evaluate(
    scored: DataFrame,
    keys: Sequence[str] = (),
    score: str = "raw_score",
    label: str = LABEL,
    prediction: str = "prediction",
) -> DataFrame:
    """Compute the exact ``roc_auc``, the confusion matrix and its derived metrics per group.

    All metrics use the same rows: those with a score whose label and prediction are 0 or 1.
    """
    confusion_exprs = confusion_counts(label, prediction)
    valid_df = filter_binary_predictions(scored, label, prediction)
    summary = exact_auc(
        valid_df, keys, score, label, fp=confusion_exprs["fp"], tp=confusion_exprs["tp"]
    )
    return summary.selectExpr(
        "*",
        "n_negative - fp AS tn",
        "n_positive - tp AS fn",
        "n_positive + n_negative AS n_rows",
    ).selectExpr("*", *metric_expressions())


def rank_by_auc(summary: DataFrame, name_column: str = "model_name") -> DataFrame:
    """Add each model's rank (``place``) by descending ``roc_auc``, nulls last, then by name."""
    return with_rank(
        summary, f"round(roc_auc, {AUC_DECIMALS}) DESC NULLS LAST, {quote(name_column)}"
    )


def _filter_valid_probabilities(
    scored: DataFrame, label: str, probability: str
) -> DataFrame:
    return filter_binary_labels(scored, label).where(is_probability(quote(probability)))


def bin_probabilities(
    scored: DataFrame,
    keys: Sequence[str] = (),
    n_bins: int = 10,
    probability: str = "probability",
    label: str = LABEL,
) -> DataFrame:
    """Compute class counts, mean probability and positive rate per equal-width ``bin`` of [0, 1].

    Only rows with label 0 or 1 and a probability within [0, 1] are included. Supports streaming.
    """
    binned = _filter_valid_probabilities(scored, label, probability).selectExpr(
        "*", f"{unit_interval_bin(quote(probability), n_bins)} AS bin"
    )
    counts = aggregate(
        binned,
        [*keys, "bin"],
        **class_counts(label),
        mean_probability=f"avg({quote(probability)})",
    )
    return counts.selectExpr(
        "*", "n_positive / (n_positive + n_negative) AS positive_share"
    )


def sweep_thresholds(
    scored: DataFrame,
    keys: Sequence[str] = (),
    percents: Sequence[int] = range(5, 100, 5),
    probability: str = "probability",
    label: str = LABEL,
) -> DataFrame:
    """Compute confusion counts and metrics when predicting 1 above each ``threshold_percent``.

    Rows are pre-aggregated by the number of thresholds they exceed, so only the aggregated counts
    are exploded per threshold.
    """
    percents = sorted(set(percents))
    n_exceeded = sum_terms(
        [f"int({quote(probability)} > {double(p / 100)})" for p in percents]
    )
    bucketed = _filter_valid_probabilities(scored, label, probability).selectExpr(
        "*", f"{n_exceeded} AS _exceeded"
    )
    exploded = aggregate(
        bucketed, [*keys, "_exceeded"], **class_counts(label)
    ).selectExpr(
        "*", f"posexplode({array(map(str, percents))}) AS (_index, threshold_percent)"
    )
    counts = aggregate(
        exploded,
        [*keys, "threshold_percent"],
        tn="sum(if(_exceeded > _index, 0, n_negative))",
        fp="sum(if(_exceeded > _index, n_negative, 0))",
        fn="sum(if(_exceeded > _index, 0, n_positive))",
        tp="sum(if(_exceeded > _index, n_positive, 0))",
    )
    return counts.selectExpr(
        *quote_all(keys), "threshold_percent", *CELLS, *metric_expressions()
    )
