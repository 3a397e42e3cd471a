import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pytest import approx

from sigsieve.errors import MissingClassError
from sigsieve.functions.confusion import class_counts
from sigsieve.operators import roc
from sigsieve.operators.frames import create_small_dataframe
from sigsieve.operators.ranking import LEVELS
from tests.support.brute_force import pairwise_auc
from tests.support.compare import assert_same_rows
from tests.support.frames import (
    get_query_plan,
    get_shuffle_columns,
    get_partition_sizes,
)

N_ROWS = 3000


@pytest.fixture(scope="module")
def groups():
    """Return labels and scores by group, covering extreme magnitudes, near ties, ties and class imbalance."""
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, N_ROWS).astype(float)
    margins = rng.normal(labels)
    return {
        "plain": (labels, margins),
        None: (labels, np.sign(margins) * 10.0 ** rng.uniform(-320, 308, N_ROWS)),
        "adjacent": (labels, 1 + (margins * 200).round() * 2.0**-52),
        "tied": (labels, margins.round()),
        "constant": (labels, np.full(N_ROWS, 0.3)),
        "rare": ((np.arange(N_ROWS) < 3).astype(float), margins),
        "signal only": (np.ones(N_ROWS), margins),
    }


@pytest.fixture(scope="module")
def scored(spark, groups):
    rows = [(name, *row) for name, columns in groups.items() for row in zip(*columns)]
    return create_small_dataframe(
        spark, rows, "model string, label double, raw_score double"
    )


def _reference_auc_by_group(groups) -> list[tuple]:
    return [
        (name, labels.sum(), N_ROWS - labels.sum(), pairwise_auc(labels, scores))
        for name, (labels, scores) in groups.items()
    ]


def test_exact_auc_matches_pairwise_reference(scored, groups):
    assert_same_rows(
        roc.exact_auc(scored, ["model"]),
        _reference_auc_by_group(groups),
        tolerance=1e-14,
    )


def test_exact_auc_is_unchanged_by_repartitioning(scored, groups, monkeypatch):
    monkeypatch.setattr(roc, "SCORES_PER_TASK", 1000)
    auc_df = roc.exact_auc(scored, ["model"], n_scores=N_ROWS * len(groups))
    assert "ENSURE_REQUIREMENTS" not in get_query_plan(auc_df)
    assert_same_rows(auc_df, _reference_auc_by_group(groups), tolerance=1e-14)


def test_shuffles_exclude_derivable_bucket_columns(scored, groups):
    auc_df = roc.exact_auc(scored, ["model"], n_scores=N_ROWS * len(groups))
    levels = [columns & set(LEVELS) for columns in get_shuffle_columns(auc_df)]
    assert levels == [set(), {"score"}, {"_fine"}, {"_coarse"}]


def test_tied_scores_do_not_skew_partitions(spark):
    tied_df = spark.range(N_ROWS, numPartitions=16).selectExpr("0.5D AS raw_score")
    repartitioned_df = roc.repartition_for_scores(
        tied_df, ["raw_score"], 30 * roc.SCORES_PER_TASK
    )
    assert get_partition_sizes(repartitioned_df)[0] < N_ROWS / 3


def test_binned_auc_is_within_tolerance(scored, groups):
    auc_rows = roc.binned_auc(scored, ["model"]).collect()
    assert {row[:3] for row in auc_rows} == {
        row[:3] for row in _reference_auc_by_group(groups)
    }
    assert_same_rows(auc_rows, _reference_auc_by_group(groups), tolerance=1e-3)


def test_overlapping_subsets_are_evaluated_independently(scored, groups):
    labels, scores = groups["plain"]
    cutoffs = [-9, 0.5, 9]
    subsets = [class_counts(among=f"raw_score > {cutoff}") for cutoff in cutoffs]
    auc_df = roc.exact_auc_by_subset(scored.where("model = 'plain'"), [], subsets)
    expected = [
        pairwise_auc(labels[scores > cutoff], scores[scores > cutoff])
        for cutoff in cutoffs
    ]
    assert_same_rows(auc_df.select("subset", "roc_auc"), enumerate(expected))


def test_roc_curve_integrates_to_exact_auc(scored, groups):
    curves = (
        roc.roc_points(scored, ["model"])
        .toPandas()
        .sort_values("threshold", ascending=False)
    )
    for name, (labels, scores) in groups.items():
        curve = curves[[model == name for model in curves.model]]
        assert list(curve.threshold) == sorted(set(scores), reverse=True)
        if 0 in labels:
            auc = np.trapezoid([0, *curve.tpr], [0, *curve.fpr])
            assert auc == approx(pairwise_auc(labels, scores))
        else:
            assert curve.fpr.isna().all()


def test_auc_value_matches_mllib(scored):
    tied_df = scored.where("model = 'tied'")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="raw_score", numBins=0)
    # Normalize negative zero because MLlib would rank -0.0 below 0.0.
    normalized_df = tied_df.selectExpr("label", "raw_score + 0D AS raw_score")
    assert roc.auc_value(tied_df) == approx(evaluator.evaluate(normalized_df))


def test_auc_value_requires_both_classes(scored):
    with pytest.raises(MissingClassError):
        roc.auc_value(scored.where("model = 'signal only'"))


def test_pair_counts_beyond_64_bits_do_not_overflow(spark):
    count = 10**12
    rows = [(0, count, 3 * count), (1, 3 * count, count)]
    bins_df = create_small_dataframe(
        spark, rows, "bin int, n_positive bigint, n_negative bigint"
    )
    assert_same_rows(
        roc.auc_from_bins(bins_df, [], "bin"), [(4 * count, 4 * count, 2, 0.75)]
    )
