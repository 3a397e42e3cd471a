"""Confusion matrix counts and derived metrics for binary classifiers."""

from sigsieve.defaults import LABEL
from sigsieve.functions.sql import quote

# Maps each confusion matrix cell to its (label, prediction) pair.
CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_N_ROWS = "(tn + fp + fn + tp)"


def is_binary(value: str) -> str:
    return f"({value} IN (0D, 1D))"


def is_probability(value: str) -> str:
    return f"({value} >= 0D AND {value} <= 1D)"


def class_counts(label_col: str = LABEL, among: str = "true") -> dict[str, str]:
    """Build the n_positive and n_negative aggregates over rows matching the ``among`` predicate."""
    return {
        "n_positive": f"count_if({quote(label_col)} = 1 AND ({among}))",
        "n_negative": f"count_if({quote(label_col)} = 0 AND ({among}))",
    }


def confusion_counts(
    label_col: str = LABEL, prediction_col: str = "prediction"
) -> dict[str, str]:
    """Build the tn, fp, fn and tp aggregates from the label and prediction columns."""
    return {
        name: f"count_if({quote(label_col)} = {actual} AND {quote(prediction_col)} = {predicted})"
        for name, (actual, predicted) in CELLS.items()
    }


def _ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _f1(n_correct: str) -> str:
    return _ratio_or_zero(f"2 * {n_correct}", f"2 * {n_correct} + fp + fn")


def _weighted_by_label(negative_metric: str, positive_metric: str) -> str:
    return f"try_divide((tn + fp) * {negative_metric} + (fn + tp) * {positive_metric}, {_N_ROWS})"


_ACCURACY = f"try_divide(tn + tp, {_N_ROWS})"

_METRICS = {
    "accuracy": _ACCURACY,
    "weighted_precision": _weighted_by_label(
        _ratio_or_zero("tn", "tn + fn"), _ratio_or_zero("tp", "tp + fp")
    ),
    # Weighted recall equals accuracy: weighting by support cancels each class's denominator.
    "weighted_recall": _ACCURACY,
    "weighted_f1": _weighted_by_label(_f1("tn"), _f1("tp")),
    "binary_f1": _f1("tp"),
}


def metric_expressions(*names: str) -> list[str]:
    """Return aliased metric expressions over the tn, fp, fn and tp columns; all by default.

    Weighted metrics average both classes by support. ``binary_f1`` is the F1 score of class 1
    only. A per-class metric is 0 when its denominator is 0.
    """
    return [f"{_METRICS[name]} AS {name}" for name in names or _METRICS]
