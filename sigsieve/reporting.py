"""Log summary DataFrames as text tables."""

import logging

from pyspark.sql import DataFrame, Row

PREVIEW_ROWS = 50


def _format_table(columns: list[str], rows: list[Row]) -> str:
    cells = [columns, *([str(value) for value in row] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*cells)]
    return "\n".join("  ".join(map(str.rjust, line, widths)) for line in cells)


def log_table(logger: logging.Logger, title: str, summary_df: DataFrame) -> None:
    """Log all rows of a summary that has one row per model or candidate."""
    logger.info(
        "%s\n%s", title, _format_table(summary_df.columns, summary_df.collect())
    )


def log_preview(
    logger: logging.Logger, title: str, df: DataFrame, output_location: str
) -> None:
    """Log up to ``PREVIEW_ROWS`` rows, pointing to ``output_location`` if there are more."""
    rows = df.take(PREVIEW_ROWS + 1)
    text = _format_table(df.columns, rows[:PREVIEW_ROWS])
    if len(rows) > PREVIEW_ROWS:
        text += f"\n(only the first {PREVIEW_ROWS} rows are shown; for all, see {output_location})"
    logger.info("%s\n%s", title, text)
