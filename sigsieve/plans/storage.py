"""CSV parsing, validation and export, and Parquet round trips."""

from pyspark.sql import DataFrame, SparkSession

from sigsieve.defaults import FEATURES, LABEL, VECTOR
from sigsieve.jobs.export import export_columns
from sigsieve.jobs.validate import validate
from sigsieve.operators.parsing import parse_records
from sigsieve.operators.profiling import profile
from sigsieve.plans import duckdb_sql as sql
from sigsieve.sources import stores
from sigsieve.sources.tables import read_table
from sigsieve.sources.workspace import get_report_folder


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank input line into 29 doubles and flag corrupt records."""
    lines_df = read_table(spark, data_dir, "raw_lines", spread=True)
    return parse_records(lines_df.select("line_id", "line"))


CSV_SCAN_TYPED_SQL = f"""
    SELECT line_id, numbers[1] AS label, {sql.vector_columns_sql("numbers", first=2)},
           len(fields) <> 29 OR has_junk AS is_corrupt
    FROM {sql.SPLIT_LINES} WHERE NOT is_blank"""


def csv_reject_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid records, quarantine rejected lines, and count validation results per file."""
    lines_df = read_table(spark, data_dir, "raw_lines", spread=True)
    return validate(
        lines_df, get_report_folder(spark, data_dir, "csv_reject_report", output)
    )


CSV_REJECT_REPORT_SQL = f"""
    SELECT file_name,
           CASE WHEN is_blank THEN 'blank'
                WHEN len(fields) < 29 THEN 'too_few_fields'
                WHEN len(fields) > 29 THEN 'too_many_fields'
                WHEN has_junk THEN 'not_a_number'
                WHEN list_contains(fields, '') THEN 'missing_value'
                WHEN len(list_filter(numbers, lambda x: isfinite(x))) < 29 THEN 'not_finite'
                WHEN numbers[1] NOT IN (0, 1) THEN 'bad_label'
                ELSE 'ok' END AS verdict,
           count(*) AS n_lines, min(line_id) AS first_line_id
    FROM {sql.SPLIT_LINES} GROUP BY ALL"""


def flat_store_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the events as evenly sized Parquet files, and read them back unchanged."""
    events_df = read_table(spark, data_dir, "collisions")
    output_dir = get_report_folder(spark, data_dir, "flat_store_round_trip", output)
    stores.write_rebalanced(events_df, output_dir)
    return stores.read_store(spark, output_dir, events_df.schema)


FLAT_STORE_ROUND_TRIP_SQL = "SELECT * FROM collisions"


def label_store_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the events partitioned by label, and read them back with schema inference."""
    events_df = read_table(spark, data_dir, "collisions", spread=True)
    output_dir = get_report_folder(spark, data_dir, "label_store_round_trip", output)
    stores.write_by_label(events_df, output_dir)
    return stores.read_by_label(spark, output_dir).select(events_df.columns)


LABEL_STORE_ROUND_TRIP_SQL = "SELECT * FROM collisions"


def partition_pruned_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write events partitioned by label, and profile signal features using partition pruning."""
    events_df = read_table(spark, data_dir, "collisions", spread=True)
    output_dir = get_report_folder(spark, data_dir, "partition_pruned_read", output)
    stores.write_by_label(events_df, output_dir)
    signal_df = stores.read_by_label(spark, output_dir, events_df.schema).where(
        f"{LABEL} = 1"
    )
    return profile(signal_df, FEATURES).selectExpr(
        "column_name AS feature", "n_rows", "n_finite", "mean", "min_value", "max_value"
    )


PARTITION_PRUNED_READ_SQL = f"""
    WITH cells AS (
        SELECT label, unnest({sql.FEATURE_NAMES}) AS feature, unnest({sql.FEATURE_LIST}) AS x
        FROM collisions WHERE label = 1)
    SELECT feature, count(label) AS n_rows, count(finite) AS n_finite, avg(finite) AS mean,
           min(finite) AS min_value, max(finite) AS max_value
    FROM (SELECT unnest({sql.FEATURE_NAMES}) AS feature)
    LEFT JOIN (SELECT *, if(isfinite(x), x, NULL) AS finite FROM cells) USING (feature)
    GROUP BY feature"""


def vector_store_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training arrays as MLlib vectors, and read them back as plain arrays."""
    output_dir = get_report_folder(spark, data_dir, "vector_store_round_trip", output)
    stores.write_vectors(
        read_table(spark, data_dir, "train_vectors", spread=True), output_dir
    )
    return stores.read_vectors(spark, output_dir).selectExpr(
        "row_id",
        LABEL,
        f"{VECTOR} AS features",
        f"array_size({VECTOR}) AS n_values",
        f"get({VECTOR}, 1) AS second_value",
    )


VECTOR_STORE_ROUND_TRIP_SQL = """
    SELECT row_id, label, features, len(features)::INT AS n_values, features[2] AS second_value
    FROM (SELECT *, list_transform(scaled_features, lambda x: coalesce(x, 'NaN')) AS features
          FROM train_vectors)"""


def export_feature_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ID, label and features of every event as CSV, and read the export back."""
    events_df = read_table(spark, data_dir, "collisions", spread=True)
    output_dir = get_report_folder(spark, data_dir, "export_feature_columns", output)
    return export_columns(events_df, output_dir, ["event_id", LABEL], prefix="f")


EXPORT_FEATURE_COLUMNS_SQL = (
    f"SELECT event_id, label, {sql.FEATURE_COLUMNS} FROM collisions"
)
