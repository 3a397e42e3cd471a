"""Render identifiers and Python values as Spark SQL strings."""

import math
from collections.abc import Iterable, Mapping, Sequence

INFINITY = "double('inf')"
NAN = "double('nan')"


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def double(value: float) -> str:
    """Render a double literal without loss of precision."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def string(text: str) -> str:
    """Render a string literal. ``$`` is escaped because Spark substitutes ``${...}`` in SQL."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def struct(fields: Mapping[str, str]) -> str:
    return f"struct({', '.join(f'{value} AS {quote(name)}' for name, value in fields.items())})"


def sum_terms(terms: Sequence[str]) -> str:
    """Sum the terms, splitting long sums recursively to keep the expression tree shallow."""
    if len(terms) <= 64:
        return f"({' + '.join(terms)})"
    middle = len(terms) // 2
    return f"({sum_terms(terms[:middle])} + {sum_terms(terms[middle:])})"


def over(
    partition_cols: Sequence[str], order_by: str = "", running: bool = False
) -> str:
    """Build an OVER clause. ``running`` adds a cumulative frame ending at the current row."""
    clauses = (
        [f"PARTITION BY {', '.join(quote_all(partition_cols))}"]
        if partition_cols
        else []
    )
    if order_by:
        clauses.append(f"ORDER BY {order_by}")
    if running:
        clauses.append("ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")
    return f"OVER ({' '.join(clauses)})"
