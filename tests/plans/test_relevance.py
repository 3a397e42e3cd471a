import numpy as np
from pytest import approx

from sigsieve.models.importance import permutation_importances, with_permuted_vectors
from sigsieve.models.scoring import StoredTrees
from sigsieve.models.trees import Tree
from sigsieve.operators import roc
from sigsieve.operators.correlation import compute_correlations
from sigsieve.plans import relevance, saved_models
from tests.support.brute_force import pairwise_auc
from tests.support.compare import fetch_sql_rows
from tests.support.frames import (
    THREE_FEATURES,
    generate_training_rows,
    create_training_df,
    get_max_tasks_per_stage,
)


def _build_stump(feature: int, threshold: float, right_value: float) -> Tree:
    children = {"left_child": [1, -1, -1], "right_child": [2, -1, -1]}
    split = {"feature": [feature, -1, -1], "threshold": [threshold, 0, 0]}
    return Tree.of(split | children | {"value": [0, 0, right_value]})


def test_correlation_is_numerically_stable_under_large_offset(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    df = session.range(6000, numPartitions=3).selectExpr(
        "id + 1e12 a", "id % 4000 - 1e12 b"
    )
    (row,) = compute_correlations(df, ["a", "b"], {"all": "true"}).collect()
    ids = np.arange(6000)
    assert row.correlation == approx(np.corrcoef(ids, ids % 4000)[0, 1], abs=1e-7)


def test_permutation_assigns_each_vector_to_exactly_one_other_row(spark):
    rows = with_permuted_vectors(
        create_training_df(spark, 3000), "row_id", 3000
    ).collect()
    assert sorted(row.donor for row in rows) == sorted(
        row.scaled_features for row in rows
    )
    assert all(row.donor != row.scaled_features for row in rows)


def test_importances_match_repeated_numpy_permutations(spark):
    model = StoredTrees("gbt", (_build_stump(0, 1.0, 2.0), _build_stump(1, -0.5, -1.0)))
    importances_df = permutation_importances(
        create_training_df(spark, 2000), model, "row_id", THREE_FEATURES
    )
    _, y, x = map(np.array, zip(*generate_training_rows(2000)))
    rng = np.random.default_rng(0)

    def compute_permuted_auc(feature_idx: int) -> float:
        permuted = x.copy()
        permuted[:, feature_idx] = rng.permutation(x[:, feature_idx])
        return pairwise_auc(y, 2.0 * (permuted[:, 0] > 1) - (permuted[:, 1] > -0.5))

    for feature_idx, row in enumerate(importances_df.collect()):
        aucs = [compute_permuted_auc(feature_idx) for _ in range(30)]
        assert row.shuffled_auc == approx(np.mean(aucs), abs=5 * np.std(aucs) + 1e-12)
        assert row.base_auc == approx(compute_permuted_auc(2)) and (
            row.importance == 0
        ) == (feature_idx == 2)


def test_task_count_scales_with_permuted_score_count(spark, monkeypatch):
    monkeypatch.setattr(roc, "SCORES_PER_TASK", 100, raising=False)
    model = StoredTrees("gbt", (_build_stump(0, 1.0, 2.0), _build_stump(1, -0.5, -1.0)))
    test_df = create_training_df(spark, 1000)

    def compute_importances():
        return permutation_importances(test_df, model, "row_id", THREE_FEATURES)

    assert get_max_tasks_per_stage(spark, compute_importances) >= 3 * 1000 / 100


def test_importance_baseline_matches_saved_model_test_auc(spark, any_dir):
    from_clause = f"FROM ({saved_models.EVALUATE_SAVED_MODELS_SQL}) WHERE model_name = 'gbt_model'"
    [expected] = fetch_sql_rows(
        f"SELECT tn + fp + fn + tp, roc_auc {from_clause}", any_dir
    )
    rows = relevance.permutation_importance(spark, any_dir).collect()
    assert [(row.n_rows, row.base_auc) for row in rows] == [approx(expected)] * 28
