"""Feature preprocessing: assembly, sanitisation, downcasting and scaling."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sigsieve.defaults import FEATURES, LABEL, VECTOR
from sigsieve.operators import features
from sigsieve.operators.sampling import split_by_key
from sigsieve.operators.scaling import fit_population_scaling, fit_sample_scaling
from sigsieve.plans import duckdb_sql as sql
from sigsieve.sources.files import join
from sigsieve.sources.scalings import SCALING_FILE, write_scaling
from sigsieve.sources.tables import read_table
from sigsieve.sources.workspace import get_report_folder

logger = logging.getLogger(__name__)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble features into an array, replacing nulls with NaN and flagging rows with any NaN."""
    assembled_df = features.assemble(
        read_table(spark, data_dir, "collisions"), FEATURES, "keep"
    )
    return assembled_df.select("event_id", LABEL, "features", "is_valid")


ASSEMBLE_FEATURES_SQL = f"""
    SELECT event_id, label, features, NOT list_contains(features, 'NaN'::DOUBLE) AS is_valid
    FROM (SELECT *, list_transform({sql.FEATURE_LIST}, lambda x: coalesce(x, 'NaN')) AS features
          FROM collisions)"""


def expand_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand training vectors into one column per feature, for tools that cannot read arrays."""
    return features.vector_to_columns(read_table(spark, data_dir, "train_vectors"))


EXPAND_VECTOR_SQL = f"SELECT row_id, label, {sql.vector_columns_sql('scaled_features')} FROM train_vectors"


def sanitize_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and infinite feature values with zero and clip the rest to [-10, 10]."""
    sanitized_df = features.sanitize_columns(read_table(spark, data_dir, "collisions"))
    return sanitized_df.select("event_id", LABEL, *FEATURES, "n_changed")


SANITIZE_CLIP_SQL = f"""
    SELECT event_id, label, {sql.vector_columns_sql("clean")},
           len(list_filter({sql.FEATURE_LIST}, lambda x, i: x <> clean[i]))::INT AS n_changed
    FROM (SELECT *, list_transform(
                     {sql.FEATURE_LIST}, lambda x: if(x IS NULL, NULL, {sql.cleaned("x")})) AS clean
          FROM collisions)"""


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast training features to single precision and labels to int, halving their size."""
    downcast_df = features.downcast_types(read_table(spark, data_dir, "train_vectors"))
    return downcast_df.selectExpr(
        "row_id", LABEL, "label_is_binary", f"{VECTOR} AS features"
    )


NARROW_TYPES_SQL = """
    SELECT row_id, try_cast(trunc(t.label) AS INT) AS label,
           coalesce(t.label IN (0, 1), false) AS label_is_binary,
           list_transform(scaled_features, lambda x: coalesce(
               try_cast(x AS FLOAT), sign(x) * 'Infinity'::FLOAT)) AS features
    FROM train_vectors t"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the valid events using their overall mean and sample standard deviation."""
    valid_df = features.filter_valid_records(read_table(spark, data_dir, "collisions"))
    return (
        fit_sample_scaling(valid_df)
        .scale_records(valid_df)
        .select("event_id", LABEL, VECTOR)
    )


def _standardised_vector_sql(among: str) -> str:
    mean, std = (
        f"{agg_func}({{0}}) FILTER ({among}) OVER ()"
        for agg_func in ("avg", "stddev_samp")
    )
    element_template = f"coalesce(({{0}} - {mean}) / nullif({std}, 0), 0)"
    return f"[{', '.join(map(element_template.format, FEATURES))}]"


STANDARD_SCALE_SQL = f"""
    SELECT event_id, label, {_standardised_vector_sql("true")} AS scaled_features
    FROM collisions WHERE {sql.is_valid_row(sql.FEATURE_LIST)}"""


def standard_scale_train_only(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split valid events by key, fit and save a scaler on the train split, and scale both."""
    valid_df = features.filter_valid_records(read_table(spark, data_dir, "collisions"))
    split_df = split_by_key(valid_df, "event_id")
    scaling = fit_sample_scaling(split_df.where("side = 'train'"))
    path = join(
        get_report_folder(spark, data_dir, "standard_scale_train_only", output),
        SCALING_FILE,
    )
    write_scaling(spark, scaling, path)
    logger.info("Kept the fitted means and deviations in %s", path)
    return scaling.scale_records(split_df).select("event_id", LABEL, "side", VECTOR)


STANDARD_SCALE_TRAIN_ONLY_SQL = f"""
    SELECT event_id, label, side, {_standardised_vector_sql("side = 'train'")} AS scaled_features
    FROM (SELECT *, if({sql.hash_bucket_sql("42-", "event_id", 100)} < 80, 'train', 'test') AS side
          FROM collisions WHERE {sql.is_valid_row(sql.FEATURE_LIST)})"""


def sanitize_clip_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitise both splits and scale them with train statistics, as the linear baseline does."""
    train_df = features.sanitize_vectors(read_table(spark, data_dir, "train_vectors"))
    test_df = features.sanitize_vectors(read_table(spark, data_dir, "test_vectors"))
    combined_df = train_df.withColumn("side", lit("train")).union(
        test_df.withColumn("side", lit("test"))
    )
    scaling = fit_population_scaling(train_df)
    scaled_df = (
        scaling.scale_vectors(combined_df) if scaling else combined_df.where("false")
    )
    return scaled_df.selectExpr("side", "row_id", LABEL, f"{VECTOR} AS features")


SANITIZE_CLIP_SCALE_SQL = f"""
    WITH sides AS (
        SELECT 'train' AS side, * FROM train_vectors UNION ALL SELECT 'test', * FROM test_vectors),
    cells AS (
        SELECT side, row_id, label, generate_subscripts(scaled_features, 1) AS i,
               unnest(list_transform(scaled_features, lambda x: {sql.cleaned("x")})) AS x
        FROM sides WHERE len(scaled_features) = 28),
    moments AS (
        SELECT i, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS std
        FROM cells WHERE side = 'train' GROUP BY i)
    SELECT side, row_id, label, list((x - mean) / std ORDER BY i) AS features
    FROM cells JOIN moments USING (i) GROUP BY ALL"""
