"""Expressions on feature arrays.

These avoid higher-order functions, which Spark interprets per element instead of using codegen.
"""

from collections.abc import Sequence

from sigsieve.functions.sql import INFINITY, sum_terms, double


def elements(vector: str, width: int) -> list[str]:
    """Return expressions for the first ``width`` elements; out-of-bounds elements are null."""
    return [f"get({vector}, {index})" for index in range(width)]


def has_width(vector: str, width: int) -> str:
    return f"(size({vector}) = {width})"


def all_finite(vector: str) -> str:
    """True if no element is null, NaN or infinite; otherwise false or null.

    ``array_max`` detects NaN and positive infinity. ``array_contains`` detects negative infinity,
    and returns null instead of false if the array has a null element.
    """
    return f"(array_max({vector}) < {INFINITY} AND NOT array_contains({vector}, -{INFINITY}))"


def is_complete(vector: str, width: int) -> str:
    """True if the array contains exactly ``width`` finite values; otherwise false or null."""
    return f"({has_width(vector, width)} AND {all_finite(vector)})"


def linear_margin(vector: str, intercept: float, weights: Sequence[float]) -> str:
    """Compute the intercept plus the dot product of the weights and the vector."""
    values = elements(vector, len(weights))
    products = [f"{double(weight)} * {value}" for weight, value in zip(weights, values)]
    return f"({double(intercept)} + {sum_terms(products)})"
