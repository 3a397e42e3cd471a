"""Expressions on doubles that may be null, NaN or infinite.

Spark orders NaN above infinity, so one comparison of the absolute value covers NaN and both
infinities. Nulls propagate unless stated otherwise.
"""

from collections.abc import Sequence

from sigsieve.defaults import CLIP_LIMIT
from sigsieve.functions.sql import INFINITY, NAN, sum_terms, double


def is_finite(value: str) -> str:
    return f"(abs({value}) < {INFINITY})"


def are_finite(values: Sequence[str]) -> str:
    """True if none of the values is null, NaN or infinite; otherwise false or null.

    Multiplying by zero gives zero only if every factor is finite. A single product generates far
    less code than checking each value.
    """
    chunks = (values[start : start + 32] for start in range(0, len(values), 32))
    return f"({sum_terms([' * '.join(['0D', *chunk]) for chunk in chunks])} = 0D)"


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, {value}, NULL)"


def canonicalize(value: str) -> str:
    """Normalise -0.0 to 0.0 and all NaNs to a single bit pattern."""
    return f"nanvl({value} + 0D, {NAN})"


def zero_non_finite(value: str) -> str:
    """Replace NaN and infinities with 0."""
    return f"if(abs({value}) >= {INFINITY}, 0D, {value})"


def clip(value: str, limit: float = CLIP_LIMIT) -> str:
    """Clip a finite value to [-limit, limit]. The caller must remove NaN and infinities."""
    return f"if(abs({value}) > {double(limit)}, signum({value}) * {double(limit)}, {value})"


def sanitize(value: str, limit: float = CLIP_LIMIT) -> str:
    """Replace NaN and infinities with 0 (not a bound), and clip other values to [-limit, limit]."""
    return f"if(abs({value}) >= {INFINITY}, 0D, {clip(value, limit)})"


def truncate_to_int(value: str) -> str:
    """Truncate toward zero; null if the value is not finite or overflows a 32-bit integer."""
    return f"if({value} > -2147483649D AND {value} < 2147483648D, CAST({value} AS INT), NULL)"


def sigmoid(log_odds: str) -> str:
    return f"(1D / (1D + exp(-({log_odds}))))"


def log_loss(label: str, log_odds: str) -> str:
    """Compute the true label's negative log-likelihood, numerically stable for any log odds."""
    negative_margin = f"((1D - 2D * {label}) * {log_odds})"
    return f"(greatest({negative_margin}, 0D) + log1p(exp(-abs({log_odds}))))"


def unit_interval_bin(value: str, n_bins: int) -> str:
    """Assign the value to one of ``n_bins`` equal-width bins on [0, 1]; 1 falls in the last bin."""
    return f"least(CAST({value} * {n_bins} AS INT), {n_bins - 1})"
