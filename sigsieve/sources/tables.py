"""Readers for the tables in a data folder. Explicit schemas avoid a schema inference job."""

from pyspark.sql import DataFrame, SparkSession

from sigsieve.defaults import FEATURES, LABEL, VECTOR
from sigsieve.sources.files import join
from sigsieve.sources.stores import read_store

_RECORD_SCHEMA = ", ".join(f"{name} double" for name in (LABEL, *FEATURES))
_VECTOR_SCHEMA = f"row_id bigint, {LABEL} double, {VECTOR} array<double>"

SCHEMAS = {
    "raw_lines": "line_id bigint, file_name string, written_at timestamp_ntz, line string",
    "collisions": f"""
        event_id bigint, run_id bigint, recorded_at timestamp_ntz, loaded_at timestamp_ntz,
        {_RECORD_SCHEMA}""",
    "train_vectors": _VECTOR_SCHEMA,
    "test_vectors": _VECTOR_SCHEMA,
    "model_scores": """
        score_id bigint, model_name string, event_id bigint, run_id bigint, scored_at timestamp_ntz,
        label double, raw_score double, probability double, prediction double""",
    "fold_scores": """
        row_id bigint, family string, num_trees int, max_depth int, fold int,
        label double, raw_score double""",
    "saved_models": """
        model_name string, family string, metadata string,
        feature_means array<double>, feature_stds array<double>,
        intercept double, coefficients array<double>""",
    "model_trees": """
        model_name string, tree_no int, weight double,
        nodes array<struct<
            feature: int, threshold: double, left_child: int, right_child: int, value: double>>""",
}


def table_path(data_dir: str, name: str) -> str:
    return join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``. See ``read_store`` for ``spread``."""
    return read_store(spark, table_path(data_dir, name), SCHEMAS[name], spread)


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the named table from Parquet files arriving in ``input_dir`` or its subfolders."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)
