"""Split any dataset into train and test sets, preserving all columns."""

import logging

from pyspark.sql import DataFrame, SparkSession

from sigsieve.defaults import TRAIN_PERCENT
from sigsieve.operators.sampling import assign_splits
from sigsieve.sources.stores import read_store, repartition_if_needed, write_splits

logger = logging.getLogger(__name__)


def split(
    spark: SparkSession,
    store: str,
    output: str,
    key: str | None = None,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Write both splits under ``output`` and return the written rows with their ``side`` column.

    Rows are assigned to a split by ``key``, or randomly if no key is given.
    """
    split_df = assign_splits(read_store(spark, store), key, train_percent)
    row_counts = write_splits(repartition_if_needed(split_df, store), output)
    logger.info(
        "Stored %d train rows and %d test rows in %s", *row_counts.values(), output
    )
    return read_store(spark, output, split_df.schema)
