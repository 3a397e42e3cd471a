from sigsieve.operators import sampling
from tests.support.brute_force import is_within_binomial_tolerance


def _collect_split_assignments(df):
    return set(
        sampling.assign_folds(sampling.split_by_key(df, "id"), "id", 3).collect()
    )


def test_splits_and_folds_are_stable_after_repartitioning_and_adding_rows(spark):
    assert _collect_split_assignments(
        spark.range(500, numPartitions=1)
    ) < _collect_split_assignments(spark.range(900).repartition(7))


def test_hash_samples_are_nested_and_independent_of_split(spark):
    split_df = sampling.split_by_key(spark.range(20_000), "id")
    small, large = (
        set(sampling.sample_by_key(split_df, "id", percent).collect())
        for percent in (2, 5)
    )
    assert small < large
    assert is_within_binomial_tolerance(len(large), 20_000, 0.05)
    assert is_within_binomial_tolerance(
        sum(row.side == "train" for row in large), len(large), 0.8
    )


def test_duplicate_rows_get_same_split_when_no_key_is_given(spark):
    keyed_df, key = sampling.ensure_key(
        spark.range(2000).selectExpr("id % 100 AS value"), None
    )
    assignments = (
        sampling.split_by_key(keyed_df, key)
        .select("value", "side")
        .distinct()
        .collect()
    )
    assert len(assignments) == 100 and {row.side for row in assignments} == {
        "train",
        "test",
    }
