"""Helpers for generating synthetic test data and inspecting Spark query execution."""

import io
import re
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from sigsieve.operators.frames import create_small_dataframe

THREE_FEATURES = ("f1", "f2", "f3")
VECTOR_SCHEMA = "row_id bigint, label double, scaled_features array<double>"


def generate_training_rows(
    n_rows: int, seed: int = 0
) -> list[tuple[int, float, list[float]]]:
    """Generate rows of ID, label and three features, the first two shifted for the signal class."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 2, n_rows).astype(float)
    features = (rng.normal(size=(n_rows, 3)) + np.outer(labels, [2, -1, 0])).round(3)
    return list(zip(range(n_rows), labels.tolist(), features.tolist()))


def create_training_df(spark: SparkSession, n_rows: int, seed: int = 0) -> DataFrame:
    return create_small_dataframe(
        spark, generate_training_rows(n_rows, seed), VECTOR_SCHEMA
    )


def to_csv_line(*values) -> str:
    return ",".join(map(str, values)) + "\n"


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the query plan, in execution order."""
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput .*", get_query_plan(df), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", exchange)) for exchange in exchanges]


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition, largest first."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return sorted(
        partition_ids.value_counts().field("counts").to_pylist(), reverse=True
    )


def get_max_tasks_per_stage(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the highest task count among the stages it triggers."""
    spark_context = spark.sparkContext
    job_group = uuid.uuid4().hex
    spark_context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark_context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)
