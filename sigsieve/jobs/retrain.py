"""Retrain a catalog's models on new events using only their saved hyperparameters."""

import logging
import math
from collections.abc import Mapping, Sequence
from typing import Any
from urllib.parse import quote

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from sigsieve.defaults import FEATURES, LABEL, VECTOR
from sigsieve.jobs.features import TEST, TRAIN, build_features
from sigsieve.models.catalog import Catalog
from sigsieve.models.estimators import (
    ESTIMATORS,
    configure_estimator,
    get_family_settings,
)
from sigsieve.models.saving import (
    load_model,
    read_metadata,
    get_saved_params,
    save_model,
)
from sigsieve.models.training import PARALLEL_FITS, map_concurrently, build_training_set
from sigsieve.operators.frames import create_small_dataframe
from sigsieve.operators.roc import exact_auc
from sigsieve.reporting import log_table
from sigsieve.sources.files import join
from sigsieve.sources.stores import read_store, read_vectors

logger = logging.getLogger(__name__)

_REPORTED_SETTINGS = ("maxIter", "numTrees", "maxDepth", "regParam")
_SCHEMA = """
    model_name string, n_train bigint, n_test bigint,
    max_iter int, num_trees int, max_depth int, reg_param double, roc_auc double"""

# Use the new datasets' column names, regardless of those the model was originally trained with.
_STORE_COLUMNS = {"featuresCol": VECTOR, "labelCol": LABEL}
_ABSENT_COLUMNS = ("weightCol", "validationIndicatorCol")


def _build_estimator(
    name: str, family: str, original_params: Mapping, overrides: Mapping
) -> Estimator:
    """Build the family's MLlib estimator from the original params, then apply the overrides."""
    estimator = type(ESTIMATORS[family]())()
    params = {
        param: value
        for param, value in original_params.items()
        if estimator.hasParam(param)
        and value is not None
        and param not in _ABSENT_COLUMNS
    }
    if ignored := sorted(original_params.keys() - params.keys()):
        logger.warning(
            "Ignored settings of %s that do not apply: %s", name, ", ".join(ignored)
        )
    return configure_estimator(
        estimator, params | get_family_settings(family, overrides) | _STORE_COLUMNS
    )


def _estimate_passes(estimator: Estimator) -> int:
    """Estimate the number of sequential passes in a fit: one per iteration and tree level."""
    limit_params = filter(estimator.hasParam, ("maxIter", "maxDepth"))
    return math.prod(map(estimator.getOrDefault, limit_params))


def _folder_name(model_name: str) -> str:
    """Escape the model name to prevent path traversal and glob expansion."""
    escaped = quote(model_name, safe="")
    return escaped if escaped.strip(".") else f"%{escaped}"


def retrain(
    spark: SparkSession,
    store: str,
    data_dir: str,
    output: str,
    model_folder: str,
    overrides: Mapping[str, Any] | None = None,
    key: str | None = "event_id",
    features: Sequence[str] = FEATURES,
    parallelism: int = PARALLEL_FITS,
) -> DataFrame:
    """Retrain the models and return one row each with its main hyperparameters and test AUC.

    The raw events in ``store`` are split, scaled with training set statistics, and written under
    ``output`` as MLlib vectors. Every model in ``data_dir`` with readable metadata is refit, even
    if its weights are missing, and saved to ``model_folder`` with its scaling. AUC is computed with
    the reloaded model on the unfiltered test set. The result is empty if the training set is
    missing a class. See ``get_family_settings`` for ``overrides``.
    """
    catalog = Catalog.open(spark, data_dir)
    catalog.report_unreadable()
    model_specs = []
    for name, family, metadata in catalog.readable().toLocalIterator():
        if family in ESTIMATORS:
            original_params = get_saved_params(metadata)
            model_specs.append(
                (
                    name,
                    original_params,
                    _build_estimator(name, family, original_params, overrides or {}),
                )
            )
        else:
            logger.warning(
                "Cannot rebuild %s, whose family %s is unknown", name, family
            )

    datasets = build_features(
        spark, store, output, key, features, full=False, mllib_column=VECTOR
    )
    training_set = build_training_set(read_vectors(spark, join(output, TRAIN)))
    test_df = read_store(spark, join(output, TEST))

    def retrain_model(spec: tuple[str, dict, Estimator]) -> tuple:
        name, original_params, estimator = spec
        path = join(model_folder, _folder_name(name))
        save_model(training_set.fit(estimator), path, datasets.scaling)
        model = load_model(spark, path)
        saved_params = get_saved_params(read_metadata(spark, path))
        score_col = vector_to_array(model.getRawPredictionCol())[1].alias("raw_score")
        auc = (
            exact_auc(model.transform(test_df).select(LABEL, score_col)).first().roc_auc
        )
        param_values = (
            saved_params.get(param) if param in original_params else None
            for param in _REPORTED_SETTINGS
        )
        return name, datasets.n_train, datasets.n_test, *param_values, auc

    if not training_set.has_both_classes:
        logger.warning("No model was rebuilt, since the train side lacks a class")
        return create_small_dataframe(spark, [], _SCHEMA)
    # Schedule the longest fit first so the others can use the idle time between its passes.
    model_specs.sort(key=lambda spec: _estimate_passes(spec[-1]), reverse=True)
    with training_set.shared():
        rows = map_concurrently(
            spark, retrain_model, model_specs, training_set.fits_at_once(parallelism)
        )
    summary_df = create_small_dataframe(spark, sorted(rows), _SCHEMA)
    log_table(logger, "Rebuilt models", summary_df)
    return summary_df
