"""Validate fitted models against exact reference solvers and on held-out data."""

import inspect
from itertools import groupby, pairwise
from statistics import fmean

import numpy as np
import pytest
from pytest import approx

from sigsieve.errors import MissingClassError
from sigsieve.jobs import tune
from sigsieve.models.training import map_concurrently
from sigsieve.plans import fitting, preparation, saved_models
from sigsieve.plans.index import REPORTS
from sigsieve.sources.stores import read_vectors
from tests.support import brute_force
from tests.support.brute_force import (
    Vectors,
    is_within_binomial_tolerance,
    md5_bucket,
    pairwise_auc,
)
from tests.support.compare import assert_same_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def result(spark, small_dir):
    """Return a report-to-pandas-DataFrame lookup. Reports run once, concurrently, as fits mostly wait."""
    reports = [
        report for report in REPORTS.values() if inspect.getmodule(report) is fitting
    ]
    outputs = map_concurrently(
        spark, lambda report: report(spark, small_dir).toPandas(), reports
    )
    return dict(zip(reports, outputs)).get


@pytest.fixture(scope="module")
def train(small_dir):
    return Vectors.read(small_dir, "train_vectors")


@pytest.fixture(scope="module")
def held_out(small_dir):
    return Vectors.read(small_dir, "test_vectors")


@pytest.mark.parametrize(
    ("report", "score", "boundary", "floor"),
    [
        (fitting.fit_logistic_regression, "margin", 0.0, 0.68),
        (fitting.fit_linear_svc, "margin", 0.0, 0.68),
        (fitting.fit_gbt, "margin", 0.0, 0.75),
        (fitting.fit_random_forest, "prob_class1", 0.5, 0.75),
    ],
)
def test_model_scores_all_valid_rows_and_meets_minimum_metrics(
    result, held_out, report, score, boundary, floor
):
    scored = result(report)
    valid_test = held_out.finite()
    assert sorted(zip(scored.row_id, scored.label)) == list(
        zip(valid_test.ids, valid_test.y)
    )
    assert (scored.prediction == (scored[score] > boundary)).all()
    assert pairwise_auc(scored.label, scored[score]) >= floor
    assert (scored.prediction == scored.label).mean() >= 0.6


def test_logistic_regression_is_close_to_maximum_likelihood(result, train, held_out):
    scored = result(fitting.fit_logistic_regression).sort_values("row_id")
    valid_train = train.finite()
    weights = brute_force.fit_logistic_regression(valid_train.x, valid_train.y)
    expected = brute_force.sigmoid(brute_force.margins(held_out.finite().x, weights))
    assert np.abs(scored.prob_class1 - expected).mean() <= 0.005
    assert list(scored.prob_class1) == approx(list(brute_force.sigmoid(scored.margin)))


def test_gbt_probability_is_sigmoid_of_twice_the_margin(result):
    scored = result(fitting.fit_gbt)
    assert list(scored.prob_class1) == approx(
        list(brute_force.sigmoid(2 * scored.margin))
    )


def test_train_and_compare_matches_individual_fits(result):
    ranked = result(fitting.train_and_compare).set_index("model_name")
    assert set(ranked.index[:2]) == {"gbt_model", "rf_model"}
    assert list(ranked.place) == [1, 2, 3, 4]
    for name, report, score_col in [
        ("lr_model", fitting.fit_logistic_regression, "margin"),
        ("svc_model", fitting.fit_linear_svc, "margin"),
        ("gbt_model", fitting.fit_gbt, "margin"),
        ("rf_model", fitting.fit_random_forest, "prob_class1"),
    ]:
        scored, row = result(report), ranked.loc[name]
        assert row.roc_auc == approx(pairwise_auc(scored.label, scored[score_col]))
        confusion_counts = scored.groupby(["label", "prediction"]).size()
        assert [row.tn, row.fp, row.fn, row.tp] == list(confusion_counts)


def test_training_job_ranks_gbt_above_logistic_regression(result, train, held_out):
    summary = result(fitting.job_train)
    assert list(summary.model_name) == ["gbt_model", "lr_model"]
    assert list(summary.place) == [1, 2]
    assert set(summary.n_train) == {len(train.finite().y)}
    assert set(summary.n_test) == {len(held_out.finite().y)}
    assert set(summary.fn + summary.tp) == {held_out.finite().y.sum()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_l2_regularized_weights_match_reference_solver(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cleaned = Vectors.read(data_dir, "train_vectors").cleaned()
    expected = brute_force.fit_logistic_regression(
        cleaned.standardised_by(cleaned).x, cleaned.y, 1e-4
    )
    terms = fitting.l2_logistic_weights(spark, data_dir).toPandas()
    assert list(terms.term) == ["intercept", *(f"f{i}" for i in range(1, 29))]
    assert set(terms.n_train) == {len(cleaned.y)}
    assert list(terms.weight) == approx(list(expected), abs=0.005)
    assert list(terms.odds_ratio) == approx(list(np.exp(terms.weight)))


def test_loss_history_converges_to_minimum(result, train):
    history = result(fitting.logistic_loss_history)
    valid_train = train.finite()
    weights = brute_force.fit_logistic_regression(valid_train.x, valid_train.y)
    min_loss = brute_force.logistic_objective(valid_train.x, valid_train.y, weights)
    assert list(history.iteration) == list(range(len(history))) and len(history) <= 21
    assert all(
        before >= after
        for before, after in pairwise([0.6932, *history.log_loss, min_loss])
    )
    assert history.log_loss.iloc[-1] == approx(min_loss, rel=1e-3)
    assert list(history.is_last) == [False] * (len(history) - 1) + [True]


def _reference_baseline_metrics(sample: Vectors, test: Vectors) -> dict[str, float]:
    weights = brute_force.fit_logistic_regression(
        sample.standardised_by(sample).x, sample.y, 1e-4
    )
    margins = brute_force.margins(test.standardised_by(sample).x, weights)
    predicted = margins > 0
    return {
        "n_train": len(sample.y),
        "n_test": len(test.y),
        "roc_auc": pairwise_auc(test.y, margins),
        "accuracy": (predicted == test.y).mean(),
        "binary_f1": 2 * (predicted * test.y).sum() / (predicted.sum() + test.y.sum()),
    }


def test_baselines_match_reference_solver_at_all_sample_sizes(result, train, held_out):
    rows = (
        result(fitting.baseline_against_full_fit)
        .set_index("sample_percent")
        .to_dict("index")
    )
    assert list(rows) == [2, 5, 100]
    for percent, row in rows.items():
        expected = _reference_baseline_metrics(
            train.sampled(percent).cleaned(), held_out.cleaned()
        )
        assert row == approx(expected, abs=0.01)


def test_baseline_job_samples_train_and_test_sets(result, train, held_out):
    (row,) = result(fitting.job_baseline).to_dict("records")
    expected = _reference_baseline_metrics(
        train.sampled(2).cleaned(), held_out.sampled(2).cleaned()
    )
    assert {name: row[name] for name in expected} == approx(expected, abs=0.02)
    assert row["tn"] + row["fp"] + row["fn"] + row["tp"] == row["n_test"]


@pytest.mark.parametrize(
    ("report", "candidates", "n_folds"),
    [
        (fitting.cross_validate_forest, [(20, 6), (20, 10), (40, 6), (40, 10)], 3),
        (fitting.cross_validate_gbt, [(15, 3), (15, 5)], 2),
    ],
)
def test_cross_validation_selects_highest_mean_auc(
    result, train, report, candidates, n_folds
):
    fold_sizes = np.bincount(
        [md5_bucket(f"42-fold-{key}", n_folds) for key in train.finite().ids]
    )
    trials = result(report)
    by_candidate = trials.groupby(["num_trees", "max_depth"])
    assert list(by_candidate.groups) == candidates
    for _, folds in by_candidate:
        assert list(zip(folds.fold, folds.n_held)) == list(enumerate(fold_sizes))
        assert list(folds.mean_auc) == approx([fmean(folds.fold_auc)] * n_folds)
    assert trials.fold_auc.is_unique and trials.mean_auc.min() >= 0.73
    assert (trials.is_best == (trials.mean_auc == trials.mean_auc.max())).all()
    assert (
        trials.test_auc.notna() == trials.is_best
    ).all() and trials.test_auc.min() >= 0.75


def test_tuning_job_selects_one_best_model_per_family_on_sampled_data(
    result, train, held_out
):
    rows = result(fitting.job_tune).itertuples()
    by_family = {
        family: list(rows) for family, rows in groupby(rows, lambda row: row.family)
    }
    assert {family: len(rows) for family, rows in by_family.items()} == {
        "rf": 4,
        "gbt": 2,
    }
    for family, fraction in [("rf", 0.05), ("gbt", 0.02)]:
        (best,) = [row for row in by_family[family] if row.is_best]
        assert best == max(by_family[family], key=lambda row: row.cv_auc)
        assert [row for row in by_family[family] if row.test_auc >= 0] == [best]
        assert is_within_binomial_tolerance(
            best.n_train, len(train.finite().y), fraction
        )
        assert is_within_binomial_tolerance(
            best.n_test, len(held_out.finite().y), fraction
        )


def test_tuning_meets_minimum_auc_on_large_dataset(spark, large_dir):
    best_trials = fitting.job_tune(spark, large_dir).where("is_best").collect()
    assert len(best_trials) == 2 and all(
        row.n_test >= 200 and row.test_auc > 0.6 for row in best_trials
    )


def test_tuning_is_deterministic_and_reads_each_dataset_once(
    spark, small_dir, result, monkeypatch
):
    read_calls = []
    monkeypatch.setattr(
        tune,
        "read_vectors",
        lambda *args: read_calls.append(args) or read_vectors(*args),
    )
    assert (
        fitting.job_tune(spark, small_dir).toPandas().equals(result(fitting.job_tune))
    )
    assert len(read_calls) == 2


def test_best_models_are_refit_on_full_training_set_and_report_all_params(
    result, train
):
    params = result(fitting.job_train_tuned).set_index(["family", "param"])
    for best in result(fitting.job_tune).query("is_best").itertuples():
        family_params = params.loc[best.family]
        num_trees_param = {"rf": "numTrees", "gbt": "maxIter"}[best.family]
        grid_params = family_params[family_params.in_grid].number_value.to_dict()
        assert grid_params == {
            num_trees_param: best.num_trees,
            "maxDepth": best.max_depth,
        }
        assert (
            family_params.number_value["seed"],
            family_params.number_value["maxBins"],
        ) == (42, 32)
    assert params.text_value["gbt", "lossType"] == "logistic"
    assert params.text_value["rf", "bootstrap"] == "true"
    assert (params.number_value.isna() != params.text_value.isna()).all()
    assert (
        set(params.n_train) == {len(train.finite().y)} and params.test_auc.min() >= 0.74
    )


def test_saved_models_are_retrained_with_saved_params(result, small_dir):
    retrained = result(fitting.job_retrain_saved).set_index("model_name")
    saved_params = fetch_sql_rows(saved_models.SAVED_MODEL_PARAMS_SQL, small_dir)
    assert set(retrained.index) == {name for name, *_ in saved_params}
    columns = ["max_iter", "num_trees", "max_depth", "reg_param"]
    for column, mllib_param in zip(
        columns, ["maxIter", "numTrees", "maxDepth", "regParam"]
    ):
        expected = {
            name: value
            for name, param, _, value, *_ in saved_params
            if param == mllib_param
        }
        assert retrained[column].dropna().to_dict() == expected
    split_sql = preparation.STANDARD_SCALE_TRAIN_ONLY_SQL
    split_sizes = dict(
        fetch_sql_rows(
            f"SELECT side, count(*) FROM ({split_sql}) GROUP BY side", small_dir
        )
    )
    assert set(zip(retrained.n_train, retrained.n_test)) == {
        (split_sizes["train"], split_sizes["test"])
    }
    assert (retrained.roc_auc >= np.where(retrained.max_depth.isna(), 0.68, 0.74)).all()


def test_tuned_models_are_ranked_on_full_test_set(result, held_out):
    ranked = result(fitting.evaluate_holdout).sort_values("place")
    assert set(ranked.model_name) == {"rf_tuned", "gbt_tuned"}
    assert set(ranked.n_test) == {len(held_out.finite().y)}
    assert ranked.roc_auc.is_monotonic_decreasing and ranked.roc_auc.min() > 0.5


def test_reloaded_bundle_reproduces_scores_on_raw_events(result, small_dir):
    scored = result(fitting.model_reload_check)
    split_sql = preparation.STANDARD_SCALE_TRAIN_ONLY_SQL
    expected = fetch_sql_rows(
        f"SELECT event_id, label FROM ({split_sql}) WHERE side = 'test'", small_dir
    )
    assert_same_rows(zip(scored.event_id, scored.label), expected)
    assert list(scored.prob_after) == approx(list(scored.prob_before), abs=1e-12)
    assert pairwise_auc(scored.label, scored.prob_after) >= 0.75


@pytest.mark.parametrize(
    "report",
    [
        fitting.fit_logistic_regression,
        fitting.fit_gbt,
        fitting.fit_random_forest,
        fitting.fit_linear_svc,
        fitting.model_reload_check,
        fitting.job_train,
    ],
)
def test_fit_requires_both_classes(spark, empty_dir, report):
    with pytest.raises(MissingClassError, match="both classes"):
        report(spark, empty_dir)


@pytest.mark.parametrize(
    ("report", "n_rows", "undefined"),
    [
        (fitting.l2_logistic_weights, 0, "weight"),
        (fitting.logistic_loss_history, 0, "log_loss"),
        (fitting.evaluate_holdout, 0, "roc_auc"),
        (fitting.job_train_tuned, 0, "test_auc"),
        (fitting.job_retrain_saved, 0, "roc_auc"),
        (fitting.baseline_against_full_fit, 3, "roc_auc"),
        (fitting.job_baseline, 1, "tp"),
        (fitting.cross_validate_forest, 12, "mean_auc"),
        (fitting.cross_validate_gbt, 4, "fold_auc"),
        (fitting.job_tune, 6, "cv_auc"),
    ],
)
def test_summaries_return_no_rows_or_null_metrics_on_empty_input(
    spark, empty_dir, report, n_rows, undefined
):
    assert [row[undefined] for row in report(spark, empty_dir).collect()] == [
        None
    ] * n_rows
