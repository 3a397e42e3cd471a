import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pytest import approx

from sigsieve.operators import metrics
from sigsieve.operators.frames import create_small_dataframe

MLLIB_NAMES = {
    "accuracy": "accuracy",
    "weighted_precision": "weightedPrecision",
    "weighted_recall": "weightedRecall",
    "weighted_f1": "f1",
    "binary_f1": "fMeasureByLabel",
}


@pytest.mark.parametrize(
    "counts", [(50, 7, 13, 30), (9, 0, 4, 0)], ids=["mixed", "never 1"]
)
def test_metrics_match_mllib(spark, counts):
    outcomes = [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)]
    rows = [outcome for outcome, count in zip(outcomes, counts) for _ in range(count)]
    scored_df = create_small_dataframe(
        spark, rows, "label double, prediction double"
    ).coalesce(1)
    summary = metrics.threshold_metrics(scored_df).first()
    assert summary[:4] == counts
    for name, mllib_name in MLLIB_NAMES.items():
        evaluator = MulticlassClassificationEvaluator(
            metricName=mllib_name, metricLabel=1.0
        )
        assert summary[name] == approx(evaluator.evaluate(scored_df))


def test_evaluate_supports_special_characters_in_column_names(spark):
    rows = [("m", 1, 0.9, 1), ("m", 0, 0.4, 1), ("m", 0, 0.2, 0), ("m", 2, 0.0, 0)]
    schema = "`the model` string, `is signal` int, score double, `y.hat` int"
    scored_df = create_small_dataframe(spark, rows, schema)
    summary = metrics.evaluate(
        scored_df, ["the model"], "score", "is signal", "y.hat"
    ).first()
    assert (summary.n_rows, summary.roc_auc, summary.fp) == (3, 1.0, 1)


def test_rank_by_auc_ignores_floating_point_noise_and_sorts_nulls_last(spark):
    rows = [("a", None), ("c", 0.7 + 1e-15), ("b", 0.7), ("d", 0.9)]
    ranked_df = metrics.rank_by_auc(
        create_small_dataframe(spark, rows, "model_name string, roc_auc double")
    )
    assert [row.model_name for row in ranked_df.orderBy("place").collect()] == [
        "d",
        "b",
        "c",
        "a",
    ]
