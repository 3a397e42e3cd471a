"""Parse headerless CSV lines into typed records and report validation errors.

Spark's CSV reader accepts ``1f`` and ``0x1p3`` as numbers, cannot distinguish missing fields from
empty ones, and fails on lines with too many fields. Splitting the lines here avoids all three
problems and still runs in the JVM without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sigsieve.defaults import FEATURES, LABEL
from sigsieve.functions.confusion import is_binary
from sigsieve.functions.sql import quote, quote_all, string
from sigsieve.functions.vectors import all_finite, elements

RECORD_COLUMNS = (LABEL, *FEATURES)

# For fields of only digits, signs, decimal points, exponent letters and spaces, a cast accepts
# exactly decimal and scientific notation. Any other field is numeric only if it is NaN, Inf, -Inf,
# Infinity or -Infinity. The rest are masked before the cast, which would accept some of them.
_NON_NUMERIC_CHAR_PATTERN = r"[^-+.,0-9eE ]"
_MALFORMED_FIELD_PATTERN = rf"(?<![^,])(?! *(NaN|-?Inf|-?Infinity) *(,|\z))[^,]*{_NON_NUMERIC_CHAR_PATTERN}[^,]*"

# True if any non-empty field failed to parse as a number.
_HAS_MALFORMED_FIELD = (
    "(size(array_compact(_values)) < size(array_remove(_fields, '')))"
)


def _is_blank(line: str) -> str:
    return f"(coalesce(trim({line}), '') = '')"


def _with_parsed_fields(lines: DataFrame, width: int, line: str) -> DataFrame:
    """Add up to ``width + 1`` fields as strings (``_fields``) and as doubles (``_values``)."""
    masked = (
        f"if({line} RLIKE {string(_NON_NUMERIC_CHAR_PATTERN)},"
        f" regexp_replace({line}, {string(_MALFORMED_FIELD_PATTERN)}, '?'), {line})"
    )
    values = (
        "transform(_fields, field -> if(field = '', NULL, try_cast(field AS DOUBLE)))"
    )
    # Predicate pushdown inlines a projected expression into every filter that references it. The
    # single-element explode blocks that, so a line is parsed once regardless of downstream filters.
    return lines.selectExpr(
        "*", f"split({masked}, ',', {width + 1}) AS _fields"
    ).selectExpr("*", f"explode(array({values})) AS _values")


def _typed_columns(columns: Sequence[str]) -> list[str]:
    values = elements("_values", len(columns))
    return [f"{value} AS {quote(name)}" for name, value in zip(columns, values)]


def parse_records(
    lines: DataFrame, columns: Sequence[str] = RECORD_COLUMNS, line: str = "line"
) -> DataFrame:
    """Replace each line with its fields parsed as doubles, and add an ``is_corrupt`` flag.

    Null and blank lines are skipped. Missing, empty and non-numeric fields are null, and extra
    fields are dropped. A record is corrupt if it has the wrong number of fields or a field that
    is neither empty nor a number. Supports streaming.
    """
    passthrough_columns = quote_all(name for name in lines.columns if name != line)
    non_blank_lines = lines.where(f"NOT {_is_blank(quote(line))}")
    return _with_parsed_fields(non_blank_lines, len(columns), quote(line)).selectExpr(
        *passthrough_columns,
        *_typed_columns(columns),
        f"size(_fields) <> {len(columns)} OR {_HAS_MALFORMED_FIELD} AS is_corrupt",
    )


def validate_lines(
    lines: DataFrame, columns: Sequence[str] = RECORD_COLUMNS, line: str = "line"
) -> DataFrame:
    """Add each line's fields as doubles and a ``verdict``: its first validation error, or ``ok``.

    The first entry in ``columns`` is the label.
    """
    width = len(columns)
    status_expr = f"""
        CASE WHEN {_is_blank(quote(line))} THEN 'blank'
             WHEN size(_fields) < {width} THEN 'too_few_fields'
             WHEN size(_fields) > {width} THEN 'too_many_fields'
             WHEN {all_finite("_values")} THEN if({is_binary("_values[0]")}, 'ok', 'bad_label')
             WHEN {_HAS_MALFORMED_FIELD} THEN 'not_a_number'
             WHEN array_contains(_fields, '') THEN 'missing_value'
             ELSE 'not_finite' END"""
    return _with_parsed_fields(lines, width, quote(line)).selectExpr(
        *quote_all(lines.columns), *_typed_columns(columns), f"{status_expr} AS verdict"
    )
