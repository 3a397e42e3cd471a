from dataclasses import replace

import pytest

from sigsieve.errors import MissingClassError
from sigsieve.models.estimators import boosted_trees, logistic_regression, random_forest
from sigsieve.models.scoring import from_mllib
from sigsieve.models.training import (
    MAX_ROWS_PER_TASK,
    TrainingSet,
    map_concurrently,
    build_training_set,
    build_training_sets,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import create_training_df, get_query_plan, get_partition_sizes


def _create_training_df(spark, n_rows: int, n_tasks: int):
    ids_df = spark.range(n_rows, numPartitions=n_tasks)
    return ids_df.selectExpr(
        "double(id % 3 = 0) AS label", "array(sin(id)) AS scaled_features"
    )


def test_training_sets_report_class_and_duplicate_counts(spark):
    df = _create_training_df(spark, 90, n_tasks=3)
    training_sets = build_training_sets(
        df.union(df.where("label = 0")), ["true", "label = 1", "false"]
    )
    assert [
        (subset.n_positive, subset.n_negative, subset.most_copies)
        for subset in training_sets
    ] == [
        (30, 120, 2),
        (30, 0, 1),
        (0, 0, 0),
    ]


def test_fit_rejects_single_class_training_set(spark):
    positives_only = build_training_set(
        create_training_df(spark, 20).where("label = 1")
    )
    with pytest.raises(MissingClassError, match="0 with label 0"):
        positives_only.fit(logistic_regression())


def test_linear_fit_avoids_shuffle_and_tree_fits_share_one_shuffle(spark):
    training_set = build_training_set(_create_training_df(spark, 6000, n_tasks=3))
    assert "Exchange" not in get_query_plan(
        training_set.instances_for(logistic_regression())
    )
    assert (
        get_query_plan(training_set.instances_for(boosted_trees()), "simple").count(
            "Exchange"
        )
        == 1
    )
    with training_set.shared():
        for estimator in (boosted_trees(), random_forest()):
            plan = get_query_plan(training_set.instances_for(estimator), "simple")
            assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_duplicate_rows_are_partitioned_evenly(spark):
    duplicates_df = spark.range(5000, numPartitions=1).selectExpr("1D", "array(0.5D)")
    training_set = build_training_set(
        _create_training_df(spark, 5000, n_tasks=50).union(duplicates_df)
    )
    assert get_partition_sizes(training_set.layout.select("label")) == pytest.approx(
        [5000, 5000], abs=150
    )
    assert sorted(training_set.layout.collect()) == sorted(training_set.rows.collect())


def test_salting_duplicates_preserves_layout_of_unique_rows(spark):
    training_set = build_training_set(_create_training_df(spark, 6000, n_tasks=3))
    assert (
        replace(training_set, most_copies=6000).layout.collect()
        == training_set.layout.collect()
    )


@pytest.mark.parametrize("estimator", [boosted_trees, random_forest])
def test_tree_models_are_independent_of_input_partition_count(
    spark, tmp_path, estimator
):
    create_training_df(spark, 30_000).repartition(12).write.parquet(
        str(tmp_path / "rows")
    )
    test_df = create_training_df(spark, 2000, seed=1)
    scores = []
    for parallelism in (3, 4):
        session = spark.newSession()
        session.conf.set("spark.sql.leafNodeDefaultParallelism", parallelism)
        train_df = session.read.parquet(str(tmp_path / "rows"))
        assert len(get_partition_sizes(train_df)) == parallelism
        scores.append(
            from_mllib(build_training_set(train_df).fit(estimator(3, 4)))
            .score(test_df)
            .collect()
        )
    assert_same_rows(*scores)


def test_rows_per_task_stay_within_limit():
    for n_rows in (1, 10**4, 10**7, 10**12):
        assert n_rows / TrainingSet(None, n_rows).n_tasks <= MAX_ROWS_PER_TASK


def test_row_order_is_independent_of_input_partitioning(spark):
    df = _create_training_df(spark, 200, n_tasks=5)
    original_rows, repartitioned_rows = (
        build_training_set(input_df).instances_for(boosted_trees()).collect()
        for input_df in (df, df.repartition(7))
    )
    assert original_rows == repartitioned_rows


def test_map_concurrently_preserves_order_and_local_properties_and_propagates_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("campaign", "spring")
    try:
        results = map_concurrently(
            spark, lambda n: (n, sc.getLocalProperty("campaign")), range(9)
        )
    finally:
        sc.setLocalProperty("campaign", None)
    assert results == [(number, "spring") for number in range(9)]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda number: 1 / number, [1, 0])
