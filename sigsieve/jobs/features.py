"""Build standardised train and test feature vectors from the label-partitioned store."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from sigsieve.defaults import FEATURES, LABEL, SEED, TRAIN_PERCENT, VECTOR
from sigsieve.operators.features import to_ml_vectors, filter_valid_records
from sigsieve.operators.sampling import assign_splits
from sigsieve.operators.scaling import Scaling, fit_sample_scaling
from sigsieve.sources import stores
from sigsieve.sources.files import join
from sigsieve.sources.scalings import SCALING_FILE, write_scaling

logger = logging.getLogger(__name__)

# Output paths, relative to the job's output directory.
FULL = "full"
SIDES = "sides"
SCALING = SCALING_FILE
TRAIN = stores.get_split_path(SIDES, "train")
TEST = stores.get_split_path(SIDES, "test")


@dataclass(frozen=True)
class FeatureReport:
    n_train: int
    n_test: int
    n_unusable: int
    scaling: Scaling


def build_features(
    spark: SparkSession,
    label_store: str,
    output: str,
    key: str | None = "line_id",
    features: Sequence[str] = FEATURES,
    train_percent: int = TRAIN_PERCENT,
    random_split: bool = False,
    scale_on_all: bool = False,
    full: bool = True,
    mllib_column: str | None = None,
    seed: int = SEED,
) -> FeatureReport:
    """Write the key, label and scaled vector of every valid record, and the scaling parameters.

    Rows are split by key, or randomly if there is no key or ``random_split`` is set. The scaling is
    fitted on the train split to avoid data leakage, unless ``scale_on_all`` is set. With ``full``,
    the full dataset is written first and both splits are derived from it.

    Vectors are written as plain arrays. If ``mllib_column`` is set, they are written to that column
    as MLlib vectors, which a loaded MLlib model can score directly.
    """
    records_df = stores.read_by_label(spark, label_store)
    valid_df = filter_valid_records(records_df, features)
    split_df = assign_splits(
        valid_df, None if random_split else key, train_percent, seed
    )

    fit_df = valid_df if scale_on_all else split_df.where("side = 'train'")
    scaling = fit_sample_scaling(fit_df, features)
    key_cols = [key] if key else []
    vectors_df = scaling.scale_records(split_df, features).select(
        *key_cols, LABEL, VECTOR, "side"
    )
    if mllib_column:
        vectors_df = to_ml_vectors(vectors_df).withColumnRenamed(VECTOR, mllib_column)
    if full:
        vectors_df = stores.materialize(vectors_df, join(output, FULL))
    split_counts = stores.write_splits(vectors_df, join(output, SIDES))
    write_scaling(spark, scaling, join(output, SCALING))

    n_unusable = records_df.count() - sum(split_counts.values())
    logger.info("Stored %(train)d train rows and %(test)d test rows", split_counts)
    logger.info(
        "Left out %d rows that lack a label of 0 or 1, or a finite feature", n_unusable
    )
    return FeatureReport(
        split_counts["train"], split_counts["test"], n_unusable, scaling
    )
