"""Data profiling of labels and features before model training."""

from pyspark.sql import DataFrame, SparkSession

from sigsieve.defaults import FEATURES, LABEL
from sigsieve.operators import profiling
from sigsieve.operators.features import filter_binary_labels, filter_valid_vectors
from sigsieve.operators.quantiles import quantile_cuts
from sigsieve.plans import duckdb_sql as sql
from sigsieve.sources.tables import read_table


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and non-finite counts and summary statistics for the label and each feature."""
    return profiling.profile(
        read_table(spark, data_dir, "collisions"), [LABEL, *FEATURES]
    )


DATASET_PROFILE_SQL = f"""
    WITH cells AS (
        SELECT event_id, unnest({sql.RECORD_NAMES}) AS column_name, unnest({sql.RECORD_LIST}) AS x
        FROM collisions)
    SELECT column_name, count(event_id) AS n_rows, count(event_id) - count(x) AS n_null,
           count(*) FILTER (isnan(x)) AS n_nan, count(*) FILTER (isinf(x)) AS n_infinite,
           count(finite) AS n_finite, min(finite) AS min_value, max(finite) AS max_value,
           avg(finite) AS mean, stddev_samp(finite) AS std_sample,
           stddev_pop(finite) AS std_population
    FROM (SELECT unnest({sql.RECORD_NAMES}) AS column_name)
    LEFT JOIN (SELECT *, if(isfinite(x), x, NULL) AS finite FROM cells) USING (column_name)
    GROUP BY column_name"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per label, with separate rows for null, NaN and each invalid value."""
    return profiling.count_labels(read_table(spark, data_dir, "collisions"))


LABEL_DISTRIBUTION_SQL = (
    "SELECT label, count(*) AS n_rows FROM collisions GROUP BY label"
)


def label_check_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check label values and class balance per run to find runs unfit for training on their own."""
    return profiling.check_labels(read_table(spark, data_dir, "collisions"), ["run_id"])


LABEL_CHECK_BY_RUN_SQL = f"""
    SELECT run_id, count(*) AS n_rows, {sql.CLASS_COUNTS},
           count(*) FILTER (label IS NULL) AS n_null,
           count(*) FILTER (label NOT IN (0, 1)) AS n_other,
           n_positive / nullif(n_positive + n_negative, 0) AS positive_share,
           n_positive > 0 AND n_negative > 0 AS has_both_classes
    FROM collisions GROUP BY run_id"""


def null_profile_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per run and column to separate run-level feature failures from sporadic nulls."""
    events_df = read_table(spark, data_dir, "collisions")
    return profiling.count_nulls(events_df, [LABEL, *FEATURES], ["run_id"])


NULL_PROFILE_BY_RUN_SQL = f"""
    SELECT run_id, column_name, count(*) AS n_rows, count(*) FILTER (x IS NULL) AS n_null
    FROM (SELECT run_id, unnest({sql.RECORD_NAMES}) AS column_name, unnest({sql.RECORD_LIST}) AS x
          FROM collisions)
    GROUP BY ALL"""


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per combination of null features to show the impact of dropping each pattern."""
    return profiling.null_patterns(read_table(spark, data_dir, "collisions"))


MISSING_VALUE_PATTERNS_SQL = f"""
    SELECT array_to_string(gaps, '') AS pattern, list_sum(gaps)::INT AS n_missing,
           count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
           count(*) / (SELECT count(*) FROM collisions) AS row_share
    FROM (SELECT label, list_transform({sql.FEATURE_LIST}, lambda x: (x IS NULL)::INT) AS gaps
          FROM collisions)
    GROUP BY gaps"""


def feature_moments_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each feature's finite values per class."""
    events_df = filter_binary_labels(read_table(spark, data_dir, "collisions"))
    moment_columns = ("mean", "std_sample", "std_population")
    return profiling.profile_by(events_df, [LABEL], FEATURES).selectExpr(
        LABEL, "column_name AS feature", "n_finite AS n_values", *moment_columns
    )


FEATURE_MOMENTS_BY_LABEL_SQL = f"""
    WITH cells AS (
        SELECT label, unnest({sql.FEATURE_NAMES}) AS feature, unnest({sql.FEATURE_LIST}) AS x
        FROM collisions WHERE label IN (0, 1))
    SELECT label, feature, count(finite) AS n_values, avg(finite) AS mean,
           stddev_samp(finite) AS std_sample, stddev_pop(finite) AS std_population
    FROM (SELECT *, if(isfinite(x), x, NULL) AS finite FROM cells) GROUP BY ALL"""


def feature_quantile_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split points for 32 equal-frequency bins per feature, as used by tree models."""
    return quantile_cuts(read_table(spark, data_dir, "collisions", spread=True))


def clip_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training values the baseline zeroes or clips per feature, with stddev before/after."""
    return profiling.clipping_impact(read_table(spark, data_dir, "train_vectors"))


CLIP_IMPACT_REPORT_SQL = f"""
    WITH cells AS (
        SELECT unnest({sql.FEATURE_NAMES}) AS feature, unnest(scaled_features) AS x
        FROM train_vectors WHERE len(scaled_features) = 28)
    SELECT feature, count(clean) AS n_rows, count(clean) - count(finite) AS n_zeroed,
           count(*) FILTER (finite < -10) AS n_clipped_low,
           count(*) FILTER (finite > 10) AS n_clipped_high,
           stddev_pop(finite) AS std_before, stddev_pop(clean) AS std_after
    FROM (SELECT unnest({sql.FEATURE_NAMES}) AS feature)
    LEFT JOIN (SELECT *, if(isfinite(x), x, NULL) AS finite, {sql.cleaned("x")} AS clean FROM cells)
    USING (feature)
    GROUP BY feature"""


def train_test_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class balance and feature statistics between the valid train and test rows."""
    return profiling.compare_splits(
        filter_valid_vectors(read_table(spark, data_dir, "train_vectors")),
        filter_valid_vectors(read_table(spark, data_dir, "test_vectors")),
    )


TRAIN_TEST_BALANCE_SQL = f"""
    WITH sides AS (
        SELECT true AS trains, * FROM train_vectors UNION ALL SELECT false, * FROM test_vectors),
    cells AS (
        SELECT trains, unnest({sql.RECORD_NAMES}) AS column_name,
               unnest([label] || scaled_features) AS x
        FROM sides WHERE {sql.is_valid_row("scaled_features")})
    SELECT column_name, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
           avg(x) FILTER (trains) AS train_mean, avg(x) FILTER (NOT trains) AS test_mean,
           stddev_samp(x) FILTER (trains) AS train_std,
           stddev_samp(x) FILTER (NOT trains) AS test_std,
           (test_mean - train_mean) / nullif(train_std, 0) AS mean_shift
    FROM (SELECT unnest({sql.RECORD_NAMES}) AS column_name) LEFT JOIN cells USING (column_name)
    GROUP BY column_name"""
