"""Partition training data for iterative fitting, and run fits concurrently.

MLlib's trees sample per partition for binning and bagging, so partitioning affects the model. Here
it depends only on row content, never on the input files, row order or number of cores.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Self, TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from sigsieve.defaults import LABEL, VECTOR
from sigsieve.errors import MissingClassError
from sigsieve.functions.sql import array
from sigsieve.operators.frames import aggregate, cached, unpivot
from sigsieve.sources.workspace import enable_checkpoints

Item = TypeVar("Item")
Result = TypeVar("Result")

# A fit runs hundreds of stages over the same partitions, so small inputs should use few tasks.
# With n tasks, each gets at least n times this many rows, capped to fit in executor memory.
ROWS_PER_TASK_FACTOR = 1_250
MAX_ROWS_PER_TASK = 2_000_000

# Number of concurrent fits. A single fit leaves the cluster idle between passes.
PARALLEL_FITS = 4

# Declaring the two classes saves MLlib a pass to infer them.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

_CONTENT_HASH_SQL = f"xxhash64({LABEL}, {VECTOR})"


def grows_trees(estimator: Estimator) -> bool:
    return estimator.hasParam("maxDepth")


def _to_ml_instances(df: DataFrame) -> DataFrame:
    return df.select(LABEL, array_to_vector(VECTOR).alias(VECTOR))


@dataclass(frozen=True)
class TrainingSet:
    """Rows with label 0 or 1 and a complete vector, plus their class and duplicate counts."""

    rows: DataFrame
    n_positive: int = 0
    n_negative: int = 0
    most_copies: int = 0

    @property
    def n_rows(self) -> int:
        return self.n_positive + self.n_negative

    @property
    def has_both_classes(self) -> bool:
        return self.n_positive > 0 and self.n_negative > 0

    @property
    def n_tasks(self) -> int:
        target_tasks = math.isqrt(self.n_rows // ROWS_PER_TASK_FACTOR)
        return max(1, target_tasks, math.ceil(self.n_rows / MAX_ROWS_PER_TASK))

    @cached_property
    def layout(self) -> DataFrame:
        """The rows, deterministically partitioned and sorted by content hash.

        To limit skew, duplicates are spread over consecutive partitions in chunks of 5% of the
        average partition size. The extra aggregation runs only if a row's count exceeds one chunk.
        """
        df = self.rows.select(LABEL, VECTOR)
        partition_sql = f"pmod({_CONTENT_HASH_SQL}, {self.n_tasks})"
        chunk_size = math.ceil(self.n_rows / self.n_tasks / 20)
        if self.most_copies <= chunk_size:
            partitioned_df = df.repartitionById(
                self.n_tasks, expr(f"int({partition_sql})")
            )
            return partitioned_df.sortWithinPartitions(expr(_CONTENT_HASH_SQL))
        counts_df = aggregate(df, [LABEL, VECTOR], n="count(*)")
        chunks_df = counts_df.selectExpr(
            "*", f"explode(sequence(0, (n - 1) DIV {chunk_size})) AS step"
        )
        partitioned_df = chunks_df.repartitionById(
            self.n_tasks, expr(f"int({partition_sql} + step)")
        )
        replicate_sql = (
            f"explode(sequence(1, least({chunk_size}, n - step * {chunk_size})))"
        )
        sorted_df = partitioned_df.sortWithinPartitions(expr(_CONTENT_HASH_SQL))
        return sorted_df.selectExpr(LABEL, VECTOR, replicate_sql).select(LABEL, VECTOR)

    @cached_property
    def _tree_instances(self) -> DataFrame:
        return _to_ml_instances(self.layout)

    @contextmanager
    def shared(self) -> Iterator[Self]:
        """Persist the partitioned, converted rows for reuse by all tree fits in the block.

        Disk-only storage leaves memory free for MLlib's own copy.
        """
        with cached(self._tree_instances, StorageLevel.DISK_ONLY):
            yield self

    def fits_at_once(self, max_parallelism: int = PARALLEL_FITS) -> int:
        """Return how many fits may run concurrently, up to ``max_parallelism``.

        Each fit caches a copy of the rows, and anything that spills to disk is reread on every
        pass, so the copies are limited to ``MAX_ROWS_PER_TASK`` rows per core in total.
        Concurrency does not affect the fitted models.
        """
        row_budget = (
            self.rows.sparkSession.sparkContext.defaultParallelism * MAX_ROWS_PER_TASK
        )
        return min(max_parallelism, max(1, row_budget // max(1, self.n_rows)))

    def instances_for(self, estimator: Estimator) -> DataFrame:
        """Return the rows with the estimator's label and features column names.

        Linear fits only compute sums, so they do not need deterministic partitioning.
        Raises MissingClassError rather than train a model that could predict only one class.
        """
        if not self.has_both_classes:
            raise MissingClassError(
                "Training needs usable rows of both classes, but there are"
                f" {self.n_positive} with label 1 and {self.n_negative} with label 0"
            )
        if grows_trees(estimator):
            df = self._tree_instances
        else:
            df = _to_ml_instances(self.rows.coalesce(self.n_tasks))
        return df.select(
            col(LABEL).alias(estimator.getLabelCol(), metadata=_BINARY_LABEL_METADATA),
            col(VECTOR).alias(estimator.getFeaturesCol()),
        )

    def fit(self, estimator: Estimator) -> Model:
        enable_checkpoints(self.rows.sparkSession)
        return estimator.fit(self.instances_for(estimator))


def build_training_sets(
    valid_df: DataFrame, conditions: Sequence[str]
) -> list[TrainingSet]:
    """Build a training set for each SQL condition, computing all counts in one pass."""
    counts_sql = array(f"count_if({condition})" for condition in conditions)
    hashed_df = valid_df.selectExpr("*", f"{_CONTENT_HASH_SQL} AS _content")
    totals_df = aggregate(
        unpivot(
            aggregate(hashed_df, ["_content", LABEL], counts=counts_sql),
            "counts",
            [LABEL],
        ),
        ["position"],
        n_positive=f"sum(if({LABEL} = 1, value, 0))",
        n_negative=f"sum(if({LABEL} = 0, value, 0))",
        most_copies="max(value)",
    )
    counts_by_position = {position: counts for position, *counts in totals_df.collect()}
    return [
        TrainingSet(valid_df.where(condition), *counts_by_position.get(position, ()))
        for position, condition in enumerate(conditions)
    ]


def build_training_set(valid_df: DataFrame) -> TrainingSet:
    return build_training_sets(valid_df, ["true"])[0]


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = PARALLEL_FITS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Spark jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
