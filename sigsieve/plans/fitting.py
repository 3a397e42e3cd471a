"""Reports that fit models on the training set and evaluate them on the test set."""

import math

from pyspark.sql import DataFrame, SparkSession

from sigsieve.defaults import FEATURES, LABEL
from sigsieve.jobs.baseline import baseline, compare_sample_sizes
from sigsieve.jobs.retrain import retrain
from sigsieve.jobs.train import fit_and_save, train
from sigsieve.jobs.tune import search_samples, train_tuned, tune, tuned_models
from sigsieve.models import estimators
from sigsieve.models.baseline import prepare_baseline_rows, fit_baseline
from sigsieve.models.bundles import add_probability, fit_pipeline
from sigsieve.models.evaluation import rank_models
from sigsieve.models.saving import load_model, save_model
from sigsieve.models.scoring import from_mllib
from sigsieve.models.training import build_training_set
from sigsieve.models.tuning import BOOSTING_GRID, FOREST_GRID, Grid, grid_search
from sigsieve.operators.features import filter_valid_records, filter_valid_vectors
from sigsieve.operators.frames import create_small_dataframe
from sigsieve.operators.metrics import SUMMARY_METRICS
from sigsieve.operators.sampling import split_by_key
from sigsieve.sources.files import join
from sigsieve.sources.tables import read_table, table_path
from sigsieve.sources.workspace import get_report_folder


def _train_test_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "train_vectors"), table_path(data_dir, "test_vectors")


def _read_valid_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(read_table(spark, data_dir, "train_vectors"))


def _read_valid_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(
        read_table(spark, data_dir, "test_vectors", spread=True)
    )


def _fit_and_predict(
    spark: SparkSession, data_dir: str, family: str, output: str | None
) -> DataFrame:
    training_set = build_training_set(_read_valid_train(spark, data_dir))
    output_dir = get_report_folder(spark, data_dir, f"fit_{family}", output)
    (model,) = fit_and_save(
        training_set, estimators.build_estimators([family]), output_dir
    ).values()
    return model.score(_read_valid_test(spark, data_dir))


def fit_logistic_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save unregularized logistic regression, then score all valid test rows."""
    scored_df = _fit_and_predict(spark, data_dir, "lr", output)
    return scored_df.select("row_id", LABEL, "margin", "prob_class1", "prediction")


def fit_gbt(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fit and save 30 gradient-boosted trees of depth 5, then score all valid test rows."""
    scored_df = _fit_and_predict(spark, data_dir, "gbt", output)
    return scored_df.select("row_id", LABEL, "margin", "prob_class1", "prediction")


def fit_random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a random forest of 40 trees of depth 10, then score all valid test rows."""
    scored_df = _fit_and_predict(spark, data_dir, "rf", output)
    return scored_df.select("row_id", LABEL, "prob_class1", "prediction")


def fit_linear_svc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a linear support vector classifier, then score all valid test rows."""
    scored_df = _fit_and_predict(spark, data_dir, "svc", output)
    return scored_df.select("row_id", LABEL, "margin", "prediction")


def l2_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline on all training rows and return its standardized weights and odds ratios."""
    model = fit_baseline(
        prepare_baseline_rows(read_table(spark, data_dir, "train_vectors"))
    )
    terms = model.standardised.terms(FEATURES) if model.standardised else []
    rows = [(term, model.n_train, weight, math.exp(weight)) for term, weight in terms]
    return create_small_dataframe(
        spark, rows, "term string, n_train bigint, weight double, odds_ratio double"
    )


def logistic_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression training loss history to check if 20 iterations suffice."""
    training_set, losses = build_training_set(_read_valid_train(spark, data_dir)), []
    if training_set.has_both_classes:
        losses = training_set.fit(
            estimators.logistic_regression()
        ).summary.objectiveHistory
    rows = [
        (iteration, training_set.n_rows, loss, iteration == len(losses) - 1)
        for iteration, loss in enumerate(losses)
    ]
    schema = "iteration int, n_train bigint, log_loss double, is_last boolean"
    return create_small_dataframe(spark, rows, schema)


def _run_cross_validation(spark: SparkSession, data_dir: str, grid: Grid) -> DataFrame:
    search = grid_search(_read_valid_train(spark, data_dir), grid, "row_id")
    test_auc = search.test_auc(_read_valid_test(spark, data_dir))
    rows = []
    for trial in search.trials:
        outcome = (True, test_auc) if trial.candidate == search.best else (False, None)
        for fold, (fold_size, fold_auc) in enumerate(
            zip(search.fold_sizes, trial.fold_aucs)
        ):
            rows.append(
                (*trial.candidate, fold, fold_size, fold_auc, trial.mean_auc, *outcome)
            )
    schema = """
        num_trees int, max_depth int, fold int, n_held bigint,
        fold_auc double, mean_auc double, is_best boolean, test_auc double"""
    return create_small_dataframe(spark, rows, schema)


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a 3-fold forest grid search on all training rows; refit and test the best model."""
    return _run_cross_validation(spark, data_dir, FOREST_GRID)


def cross_validate_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a 2-fold GBT grid search on all training rows; refit and test the best model."""
    return _run_cross_validation(spark, data_dir, BOOSTING_GRID)


def baseline_against_full_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baselines fitted on 2%, 5% and 100% of the training rows, using the same test set."""
    splits = (
        read_table(spark, data_dir, name) for name in ("train_vectors", "test_vectors")
    )
    comparison_df = compare_sample_sizes(*splits, "row_id", percents=[2, 5, 100])
    metric_cols = "n_train", "n_test", "roc_auc", "accuracy", "binary_f1"
    return comparison_df.selectExpr(
        "int(sample_percent) AS sample_percent", *metric_cols
    )


def model_reload_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a scaling and GBT pipeline; score raw test events before and after a save and reload."""
    split_df = split_by_key(
        filter_valid_records(read_table(spark, data_dir, "collisions")), "event_id"
    )
    pipeline_model = fit_pipeline(
        split_df.where("side = 'train'"), estimators.boosted_trees()
    )
    path = get_report_folder(spark, data_dir, "model_reload_check", output)
    save_model(pipeline_model, path)
    scored_df = add_probability(
        split_df.where("side = 'test'"), pipeline_model, "prob_before"
    )
    rescored_df = add_probability(scored_df, load_model(spark, path), "prob_after")
    return rescored_df.select("event_id", LABEL, "prob_before", "prob_after")


def job_train(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save logistic regression and boosted trees, and rank them on the test set."""
    return train(
        spark,
        *_train_test_paths(data_dir),
        get_report_folder(spark, data_dir, "job_train", output),
    )


def train_and_compare(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model from each of the four families, and rank them on the test set."""
    all_estimators = estimators.build_estimators(estimators.ESTIMATORS)
    output_dir = get_report_folder(spark, data_dir, "train_and_compare", output)
    return train(spark, *_train_test_paths(data_dir), output_dir, all_estimators)


def job_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the random forest grid search on a 5% sample and the GBT grid search on a 2% sample."""
    return tune(spark, *_train_test_paths(data_dir), key="row_id").candidates


def job_train_tuned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the best ``job_tune`` models on all training rows; return their parameters."""
    output_dir = get_report_folder(spark, data_dir, "job_train_tuned", output)
    return train_tuned(
        spark, *_train_test_paths(data_dir), output_dir, key="row_id"
    ).parameters


def job_retrain_saved(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain each saved model on the raw events using its recorded settings, and evaluate it."""
    output_dir = get_report_folder(spark, data_dir, "job_retrain_saved", output)
    events_path = table_path(data_dir, "collisions")
    return retrain(
        spark,
        events_path,
        data_dir,
        join(output_dir, "vectors"),
        join(output_dir, "models"),
    )


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each sampled grid search's best model on the full test set for a fair comparison."""
    searches = search_samples(
        spark, table_path(data_dir, "train_vectors"), key="row_id"
    )
    best_models = {
        name: from_mllib(model) for name, model in tuned_models(searches).items()
    }
    ranked_df = rank_models(_read_valid_test(spark, data_dir), best_models)
    return ranked_df.selectExpr(
        "model_name", "place", "n_rows AS n_test", *SUMMARY_METRICS
    )


def job_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate the linear baseline on 2% samples."""
    return baseline(spark, *_train_test_paths(data_dir), key="row_id").drop(
        "training_seconds"
    )
