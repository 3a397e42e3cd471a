"""Train/test splitting, sampling and k-fold assignment for events and training rows."""

import logging

from pyspark.sql import DataFrame, SparkSession

from sigsieve.defaults import FEATURES, LABEL
from sigsieve.jobs.split import split
from sigsieve.operators import sampling
from sigsieve.operators.profiling import count_labels
from sigsieve.plans import duckdb_sql as sql
from sigsieve.reporting import log_preview
from sigsieve.sources.stores import materialize
from sigsieve.sources.tables import read_table, table_path
from sigsieve.sources.workspace import get_report_folder

logger = logging.getLogger(__name__)


def random_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a random 80/20 train/test split of the events and return the split assignments."""
    output_dir = get_report_folder(spark, data_dir, "random_split", output)
    split_df = split(spark, table_path(data_dir, "collisions"), output_dir)
    return split_df.select("event_id", "run_id", LABEL, "side")


def hash_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an 80/20 train/test split by event ID hash and return the split assignments."""
    output_dir = get_report_folder(spark, data_dir, "hash_split", output)
    split_df = split(spark, table_path(data_dir, "collisions"), output_dir, "event_id")
    return split_df.select("event_id", LABEL, "bucket", "side")


HASH_SPLIT_SQL = f"""
    SELECT event_id, label, {sql.hash_bucket_sql("42-", "event_id", 100)} AS bucket,
           if(bucket < 80, 'train', 'test') AS side
    FROM collisions"""


def bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 5% random sample of the training rows, without replacement."""
    return sampling.sample_at_random(read_table(spark, data_dir, "train_vectors"), 0.05)


def hash_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5% of the events by ID hash and flag the rows in the nested 2% sample."""
    sample_df = sampling.sample_by_key(
        read_table(spark, data_dir, "collisions"), "event_id", 5
    )
    subsample_flag_expr = f"{sampling.sample_bucket('event_id')} < 2 AS in_two_percent"
    return sample_df.selectExpr("event_id", LABEL, *FEATURES, subsample_flag_expr)


HASH_SAMPLE_SQL = f"""
    SELECT event_id, label, {sql.FEATURE_COLUMNS}, bucket < 2 AS in_two_percent
    FROM (SELECT *, {sql.hash_bucket_sql("42-sample-", "event_id", 100)} AS bucket FROM collisions)
    WHERE bucket < 5"""


def kfold_assign(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return 3-fold and 2-fold assignments for each training row and write the fold sizes."""
    train_df = read_table(spark, data_dir, "train_vectors").select("row_id", LABEL)
    for n_folds in (3, 2):
        train_df = sampling.assign_folds(
            train_df, "row_id", n_folds, f"fold_of_{n_folds}"
        )
    folds_df = train_df.selectExpr(
        "stack(2, 3, fold_of_3, 2, fold_of_2) AS (n_folds, fold)", LABEL
    )
    output_dir = get_report_folder(spark, data_dir, "kfold_assign", output)
    fold_sizes_df = materialize(count_labels(folds_df, ["n_folds", "fold"]), output_dir)
    log_preview(
        logger,
        "Rows per fold and label",
        fold_sizes_df.orderBy("n_folds", "fold", LABEL),
        output_dir,
    )
    return train_df


KFOLD_ASSIGN_SQL = f"""
    SELECT row_id, label, {sql.hash_bucket_sql("42-fold-", "row_id", 3)} AS fold_of_3,
           {sql.hash_bucket_sql("42-fold-", "row_id", 2)} AS fold_of_2
    FROM train_vectors"""
