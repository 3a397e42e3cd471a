import re

import numpy as np
import pytest
from pytest import approx

from sigsieve.operators import roc
from sigsieve.operators.diagnostics import rank_features
from sigsieve.operators.frames import create_small_dataframe
from tests.support.brute_force import pairwise_auc
from tests.support.compare import assert_same_rows
from tests.support.frames import (
    THREE_FEATURES,
    generate_training_rows,
    get_query_plan,
    get_max_tasks_per_stage,
)
from tests.support.odd_tables import EDGE_CASE_LABELS, EDGE_CASE_VALUES


def test_task_count_scales_with_feature_values_without_changing_auc(spark, monkeypatch):
    monkeypatch.setattr(roc, "SCORES_PER_TASK", 100, raising=False)
    rows = [(label, *values) for _, label, values in generate_training_rows(1000)]
    df = create_small_dataframe(
        spark, rows, "label double, f1 double, f2 double, f3 double"
    )
    auc_df = rank_features(df, THREE_FEATURES).select("feature", "roc_auc")
    assert get_max_tasks_per_stage(spark, auc_df.collect) >= 3 * 1000 / 100
    labels, *columns = np.array(rows).T
    expected = {
        name: pairwise_auc(labels, column)
        for name, column in zip(THREE_FEATURES, columns)
    }
    assert dict(auc_df.collect()) == approx(expected, abs=1e-14)


@pytest.mark.parametrize(
    ("scores_per_task", "dealt_out"),
    [(3000, ["f2"]), (100, ["f2", "f3"]), (3, ["f1", "f2", "f3"])],
)
def test_only_high_cardinality_features_are_repartitioned(
    spark, monkeypatch, tmp_path, scores_per_task, dealt_out
):
    monkeypatch.setattr(roc, "SCORES_PER_TASK", scores_per_task)
    columns = ["id % 2D AS label", "id % 5D AS f1", "id / 7 AS f2", "id % 200D AS f3"]
    spark.range(1000).selectExpr(*columns).write.parquet(
        path := str(tmp_path / "records")
    )
    plan = get_query_plan(
        rank_features(spark.read.parquet(path), THREE_FEATURES), "simple"
    )
    (read_schema,) = re.findall(
        r"Exchange \S*\(_portion#.*?ReadSchema: (\S+)", plan, re.DOTALL
    )
    assert re.findall(r"f\d", read_schema) == dealt_out


@pytest.mark.parametrize("n_rows", [0, 1, 600])
def test_rank_features_handles_edge_cases_and_duplicates_at_any_cardinality(
    spark, n_rows
):
    rows = [
        (label, round(a, 0), b, round(c, 1))
        for _, label, (a, b, c) in generate_training_rows(n_rows)
    ]
    rows += [(row[0], *[value] * 3) for row, value in zip(rows, EDGE_CASE_VALUES * 4)]
    rows += [(label, *row[1:]) for row, label in zip(rows, EDGE_CASE_LABELS)]
    rows += rows[:1] * (n_rows // 4)
    df = create_small_dataframe(
        spark, rows, "label double, f1 double, f2 double, f3 double"
    )
    ranked_df = rank_features(
        df.selectExpr("*", "double(NULL) AS f4"), [*THREE_FEATURES, "f4"]
    )

    expected = [("f4", 0, 0, None)]
    for col_idx, name in enumerate(THREE_FEATURES, 1):
        valid_rows = [
            row for row in rows if row[0] in (0, 1) and row[col_idx] is not None
        ]
        labels = [row[0] for row in valid_rows]
        scores = np.nan_to_num([row[col_idx] for row in valid_rows], posinf=0, neginf=0)
        expected.append(
            (name, labels.count(1), labels.count(0), pairwise_auc(labels, scores))
        )
    auc_df = ranked_df.select("feature", "n_positive", "n_negative", "roc_auc")
    assert_same_rows(auc_df, expected, tolerance=1e-14)
