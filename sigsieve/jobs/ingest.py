"""Ingest raw CSV files into typed Parquet datasets and profile the result."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from sigsieve.defaults import FEATURES, LABEL
from sigsieve.operators.frames import aggregate, sum_expressions
from sigsieve.operators.parsing import parse_records
from sigsieve.operators.profiling import count_nulls
from sigsieve.reporting import log_preview
from sigsieve.sources import stores
from sigsieve.sources.csv_files import read_lines
from sigsieve.sources.files import join

logger = logging.getLogger(__name__)

# Datasets written under the job's output directory.
FLAT = "flat"
BY_LABEL = "by_label"
PROFILE = "profile"


@dataclass(frozen=True)
class IngestReport:
    """Total row and null counts, plus a ``profile`` of n_rows and n_null by label and column."""

    n_rows: int
    nulls: dict[str, int]
    profile: DataFrame


def ingest(
    spark: SparkSession,
    source: str,
    output: str,
    features: Sequence[str] = FEATURES,
    with_ids: bool = False,
    flat: bool = True,
) -> IngestReport:
    """Convert headerless CSV files to Parquet partitioned by label, keeping malformed records.

    If ``flat`` is set, also write an unpartitioned dataset with evenly sized files. The CSV is
    parsed only once; all later steps read Parquet. See ``read_lines`` for ``with_ids``.
    """
    columns = [LABEL, *features]
    records_df = parse_records(read_lines(spark, source, with_ids), columns)
    logger.info("Reading records as %s", records_df.schema.simpleString())
    if flat:
        stores.write_rebalanced(records_df, join(output, FLAT))
        records_df = stores.read_store(spark, join(output, FLAT), records_df.schema)
    stores.write_by_label(records_df, join(output, BY_LABEL))

    stored_df = stores.read_by_label(spark, join(output, BY_LABEL), records_df.schema)
    profile_df = stores.materialize(
        count_nulls(stored_df, columns, [LABEL]), join(output, PROFILE)
    )
    totals = aggregate(
        profile_df, ["column_name"], **sum_expressions(["n_rows", "n_null"])
    ).collect()
    null_counts = dict.fromkeys(columns, 0) | {
        row.column_name: row.n_null for row in totals
    }
    report = IngestReport(totals[0].n_rows if totals else 0, null_counts, profile_df)

    logger.info("Stored %d records; nulls per column: %s", report.n_rows, report.nulls)
    label_counts_df = profile_df.where(col("column_name") == LABEL).select(
        LABEL, "n_rows"
    )
    sorted_counts_df = label_counts_df.orderBy(desc("n_rows"))
    log_preview(logger, "Records per label", sorted_counts_df, join(output, PROFILE))
    return report
