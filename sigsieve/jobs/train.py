"""Fit multiple models on the training set, save them, and rank them on the test set."""

import logging
from collections.abc import Mapping
from contextlib import nullcontext

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from sigsieve.defaults import FEATURES
from sigsieve.functions.confusion import CELLS
from sigsieve.models.estimators import build_estimators
from sigsieve.models.evaluation import rank_models
from sigsieve.models.saving import save_model
from sigsieve.models.scoring import Classifier, from_mllib
from sigsieve.models.training import (
    PARALLEL_FITS,
    TrainingSet,
    grows_trees,
    map_concurrently,
    build_training_set,
)
from sigsieve.operators.features import filter_valid_vectors
from sigsieve.operators.frames import create_small_dataframe
from sigsieve.operators.metrics import SUMMARY_METRICS
from sigsieve.operators.scaling import Scaling
from sigsieve.reporting import log_table
from sigsieve.sources.files import join
from sigsieve.sources.stores import read_vectors

logger = logging.getLogger(__name__)


def fit_and_save(
    training_set: TrainingSet,
    estimators: Mapping[str, Estimator],
    model_folder: str,
    scaling: Scaling | None = None,
    parallelism: int = PARALLEL_FITS,
) -> dict[str, Classifier]:
    """Fit the estimators concurrently and save each model under its name in ``model_folder``."""

    def fit_model(name: str) -> Classifier:
        model = training_set.fit(estimators[name])
        save_model(model, join(model_folder, name), scaling)
        logger.info("Saved %s", join(model_folder, name))
        return from_mllib(model)

    max_concurrent_fits = training_set.fits_at_once(parallelism)
    with (
        training_set.shared()
        if sum(map(grows_trees, estimators.values())) > 1
        else nullcontext()
    ):
        models = map_concurrently(
            training_set.rows.sparkSession, fit_model, estimators, max_concurrent_fits
        )
    return dict(zip(estimators, models))


def train(
    spark: SparkSession,
    train_store: str,
    test_store: str,
    model_folder: str,
    estimators: Mapping[str, Estimator] | None = None,
    width: int = len(FEATURES),
    scaling: Scaling | None = None,
    parallelism: int = PARALLEL_FITS,
) -> DataFrame:
    """Train and evaluate the models, returning one row per model, best first.

    Each row holds the dataset sizes, confusion matrix counts, metrics and rank (``place``). The
    default models are logistic regression (lr_model) and gradient-boosted trees (gbt_model). Pass
    the datasets' ``scaling`` to save it with the models so they can score raw records later.
    """
    training_set = build_training_set(
        filter_valid_vectors(read_vectors(spark, train_store), width)
    )
    estimators = estimators or build_estimators()
    models = fit_and_save(training_set, estimators, model_folder, scaling, parallelism)

    test_df = filter_valid_vectors(read_vectors(spark, test_store, spread=True), width)
    count_exprs = (f"{training_set.n_rows}L AS n_train", "n_rows AS n_test")
    ranked_df = rank_models(test_df, models).selectExpr(
        "model_name", *count_exprs, *CELLS, *SUMMARY_METRICS, "place"
    )
    summary_df = create_small_dataframe(
        spark, sorted(ranked_df.collect(), key=lambda row: row.place), ranked_df.schema
    )
    log_table(logger, "Confusion matrices", summary_df.select("model_name", *CELLS))
    log_table(
        logger,
        "Models by test AUC",
        summary_df.select("place", "model_name", *SUMMARY_METRICS),
    )
    return summary_df
