"""Grid search tree hyperparameters on random samples to limit cost, then train the best models."""

import json
import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from sigsieve.defaults import FEATURES, SEED
from sigsieve.functions.sql import double
from sigsieve.models.evaluation import rank_models
from sigsieve.models.saving import (
    load_classifier,
    get_model_params,
    read_metadata,
    get_saved_params,
    save_model,
)
from sigsieve.models.training import PARALLEL_FITS, map_concurrently, build_training_set
from sigsieve.models.tuning import BOOSTING_GRID, FOREST_GRID, Grid, Search, grid_search
from sigsieve.operators.features import filter_valid_vectors
from sigsieve.operators.frames import cached, create_small_dataframe
from sigsieve.operators.sampling import ensure_key, row_random_sql
from sigsieve.reporting import log_table
from sigsieve.sources.files import join
from sigsieve.sources.stores import read_vectors

logger = logging.getLogger(__name__)

# Fraction of the train and test sets sampled for each grid's search and evaluation.
SAMPLE_FRACTIONS = {FOREST_GRID: 0.05, BOOSTING_GRID: 0.02}

# MLlib names of the hyperparameters tuned for each family.
_SEARCHED = {"rf": ("numTrees", "maxDepth"), "gbt": ("maxIter", "maxDepth")}

_CANDIDATE_SCHEMA = """
    family string, num_trees int, max_depth int, n_train bigint, n_test bigint,
    cv_auc double, is_best boolean, test_auc double"""
_PARAMETER_SCHEMA = """
    family string, param string, number_value double, text_value string, in_grid boolean"""


@dataclass(frozen=True)
class TuningReport:
    """One row per candidate with its ``cv_auc``, and one per param of each family's best model."""

    candidates: DataFrame
    parameters: DataFrame


@dataclass(frozen=True)
class TunedModels:
    """One row per param of each saved best model, and training time in seconds by family."""

    parameters: DataFrame
    training_seconds: dict[str, float]


@contextmanager
def _grid_samples(
    spark: SparkSession, store: str, fractions: Mapping[Grid, float], width: int
) -> Iterator[dict[Grid, DataFrame]]:
    """Yield a sample of valid rows for each grid, using one scan and one random value per row."""
    valid_df = filter_valid_vectors(read_vectors(spark, store), width)
    random_expr = row_random_sql(
        valid_df.columns[:1], min((grid.seed for grid in fractions), default=SEED)
    )
    with_random_df = valid_df.selectExpr("*", f"{random_expr} AS _draw")
    with cached(
        with_random_df.where(f"_draw < {double(max(fractions.values(), default=0))}")
    ) as largest_sample_df:
        yield {
            grid: largest_sample_df.where(f"_draw < {double(fraction)}").drop("_draw")
            for grid, fraction in fractions.items()
        }


def search_samples(
    spark: SparkSession,
    train_store: str,
    fractions: Mapping[Grid, float] = SAMPLE_FRACTIONS,
    key: str | None = None,
    width: int = len(FEATURES),
    parallelism: int = PARALLEL_FITS,
) -> dict[Grid, Search]:
    """Search each grid on its random sample of the training set, ``parallelism`` fits at a time.

    Folds are assigned by hashing ``key``, or the row contents if no key is given.
    """
    with _grid_samples(spark, train_store, fractions, width) as samples:

        def run_search(grid: Grid) -> Search:
            keyed_df, fold_key = ensure_key(samples[grid], key)
            return grid_search(keyed_df, grid, fold_key, parallelism)

        return dict(
            zip(fractions, map_concurrently(spark, run_search, fractions, parallelism))
        )


def _tuned_model_name(grid: Grid) -> str:
    return f"{grid.family}_tuned"


def tuned_models(searches: Mapping[Grid, Search]) -> dict[str, Model]:
    """Return each search's refitted best model, if any, keyed by a name such as ``rf_tuned``."""
    return {
        _tuned_model_name(grid): search.model
        for grid, search in searches.items()
        if search.model
    }


def _candidate_rows(grid: Grid, search: Search, test: DataFrame) -> list[tuple]:
    row_counts = (sum(search.fold_sizes), test.count())
    test_auc = search.test_auc(test)
    logger.info(
        "Tuned %s on %d train rows and tested it on %d rows", grid.family, *row_counts
    )
    rows = []
    for trial in search.trials:
        outcome = (True, test_auc) if trial.candidate == search.best else (False, None)
        rows.append(
            (grid.family, *trial.candidate, *row_counts, trial.mean_auc, *outcome)
        )
    return rows


def _parameter_rows(family: str, params: Mapping[str, Any]) -> Iterator[tuple]:
    for name, value in sorted(params.items()):
        if isinstance(value, int | float) and not isinstance(value, bool):
            typed_values = float(value), None
        else:
            typed_values = None, value if isinstance(value, str) else json.dumps(value)
        yield family, name, *typed_values, name in _SEARCHED[family]


def tune(
    spark: SparkSession,
    train_store: str,
    test_store: str,
    fractions: Mapping[Grid, float] = SAMPLE_FRACTIONS,
    key: str | None = None,
    width: int = len(FEATURES),
    model_folder: str | None = None,
    parallelism: int = PARALLEL_FITS,
) -> TuningReport:
    """Run the grid searches and evaluate each family's best model on a sample of the test set.

    Each grid uses the same sampling fraction for the train and test sets. If ``model_folder`` is
    given, save the best models as refitted on their samples.
    """
    searches = search_samples(spark, train_store, fractions, key, width, parallelism)
    if model_folder:
        for name, model in tuned_models(searches).items():
            save_model(model, join(model_folder, name))

    with _grid_samples(spark, test_store, fractions, width) as test_samples:
        rows_per_family = map_concurrently(
            spark,
            lambda grid: _candidate_rows(grid, searches[grid], test_samples[grid]),
            searches,
        )
    candidates_df = create_small_dataframe(
        spark, [row for rows in rows_per_family for row in rows], _CANDIDATE_SCHEMA
    )
    log_table(logger, "Candidates", candidates_df)
    param_rows = [
        row
        for grid, search in searches.items()
        if search.model
        for row in _parameter_rows(grid.family, get_model_params(search.model))
    ]
    return TuningReport(
        candidates_df, create_small_dataframe(spark, param_rows, _PARAMETER_SCHEMA)
    )


def train_tuned(
    spark: SparkSession,
    train_store: str,
    test_store: str,
    model_folder: str,
    fractions: Mapping[Grid, float] = SAMPLE_FRACTIONS,
    key: str | None = None,
    width: int = len(FEATURES),
    parallelism: int = PARALLEL_FITS,
) -> TunedModels:
    """Search as ``tune`` does, then fit each best candidate on the full training set and save it.

    Reports each model's params, ``n_train`` and ``test_auc`` on the full test set. Params and AUC
    come from reloading the saved models. Families with no best candidate are omitted.
    """
    searches = search_samples(spark, train_store, fractions, key, width, parallelism)
    paths = {
        grid: join(model_folder, _tuned_model_name(grid))
        for grid in searches
        if searches[grid].best
    }
    training_set = build_training_set(
        filter_valid_vectors(read_vectors(spark, train_store), width)
    )

    def fit_best_model(grid: Grid) -> tuple[str, float]:
        start_time = time.perf_counter()
        model = training_set.fit(grid.estimator_for(searches[grid].best))
        elapsed = time.perf_counter() - start_time
        save_model(model, paths[grid])
        logger.info(
            "Trained %s on %d rows in %.2f seconds",
            paths[grid],
            training_set.n_rows,
            elapsed,
        )
        return grid.family, elapsed

    with training_set.shared():
        training_seconds = dict(
            map_concurrently(
                spark, fit_best_model, paths, training_set.fits_at_once(parallelism)
            )
        )

    test_df = filter_valid_vectors(read_vectors(spark, test_store, spread=True), width)
    reloaded_models = {
        grid.family: load_classifier(spark, model_folder, _tuned_model_name(grid))
        for grid in paths
    }
    auc_by_family = dict(
        rank_models(test_df, reloaded_models).select("model_name", "roc_auc").collect()
    )
    rows = [
        (*row, training_set.n_rows, auc_by_family[grid.family])
        for grid, path in paths.items()
        for row in _parameter_rows(
            grid.family, get_saved_params(read_metadata(spark, path))
        )
    ]
    schema = f"{_PARAMETER_SCHEMA}, n_train bigint, test_auc double"
    return TunedModels(create_small_dataframe(spark, rows, schema), training_seconds)
