"""Check that randomized and approximate reports stay within their stated error bounds."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from sigsieve.plans import metrics, profiling, sampling
from tests.support.brute_force import is_within_binomial_tolerance
from tests.support.compare import assert_same_rows, fetch_sql_rows


def test_binned_auc_approximates_exact_auc(spark, any_dir):
    binned = metrics.auc_roc_binned(spark, any_dir).collect()
    exact = fetch_sql_rows(metrics.AUC_ROC_EXACT_SQL, any_dir)
    assert {row[:3] for row in binned} == {row[:3] for row in exact}
    assert_same_rows(binned, exact, tolerance=1e-3)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quantile_splits_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    events = pq.read_table(f"{data_dir}/collisions.parquet").to_pandas()
    splits = (
        profiling.feature_quantile_splits(spark, data_dir)
        .toPandas()
        .sort_values("cut_no")
    )
    assert splits.feature.nunique() == 28
    for feature, rows in splits.groupby("feature"):
        values = np.sort(events[feature][np.isfinite(events[feature])])
        target_rank = rows.cut_no / 32 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert list(rows.cut_no) == list(range(1, 32)) and set(rows.n_values) == {
            len(values)
        }
        assert (
            rows.cut_value.isin(values).all() and rows.cut_value.is_monotonic_increasing
        )
        assert (
            np.searchsorted(values, rows.cut_value, "left") <= target_rank + tolerance
        ).all()
        assert (
            np.searchsorted(values, rows.cut_value, "right") >= target_rank - tolerance
        ).all()


def test_empty_feature_has_no_quantile_splits(spark, empty_dir):
    assert profiling.feature_quantile_splits(spark, empty_dir).collect() == []


def test_random_split_is_complete_proportional_and_deterministic(spark, any_dir):
    rows = sampling.random_split(spark, any_dir).collect()
    events = fetch_sql_rows("SELECT event_id, run_id, label FROM collisions", any_dir)
    assert_same_rows([row[:3] for row in rows], events)
    for label in (0, 1):
        assignments = [row.side for row in rows if row.label == label]
        assert is_within_binomial_tolerance(
            assignments.count("train"), len(assignments), 0.8
        )
    assert_same_rows(sampling.random_split(spark, any_dir), rows)


def test_bernoulli_sample_returns_five_percent_of_rows_unmodified(spark, any_dir):
    sample = sampling.bernoulli_sample(spark, any_dir).collect()
    rows = fetch_sql_rows("SELECT * FROM train_vectors", any_dir)
    sampled_ids = {row.row_id for row in sample}
    assert is_within_binomial_tolerance(len(sample), len(rows), 0.05)
    assert_same_rows(
        sample, [row for row in rows if row[0] in sampled_ids], tolerance=0
    )
    assert_same_rows(sampling.bernoulli_sample(spark, any_dir), sample)
