"""Check the physical plan properties that determine how reports scale to large datasets."""

import inspect
import re

import pytest

from sigsieve.plans import diagnostics, metrics, preparation, profiling
from sigsieve.plans.index import REPORTS
from tests.support.frames import get_query_plan

PURE_SQL = [
    name
    for name, report in REPORTS.items()
    if inspect.getmodule(report) in (diagnostics, metrics, preparation, profiling)
]


def _count_plan_nodes(node: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}", plan, re.MULTILINE))


@pytest.mark.parametrize("name", PURE_SQL)
def test_report_has_no_cross_joins_or_python_udfs(spark, tiny_dir, name):
    plan = get_query_plan(REPORTS[name](spark, tiny_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("csv_scan_typed", 0),
        ("assemble_features", 0),
        ("sanitize_clip", 0),
        ("hash_sample", 0),
        ("standard_scale_train_only", 0),
        ("score_saved_linear", 0),
        ("score_saved_forest", 0),
        ("dataset_profile", 1),
        ("binary_metrics", 1),
        ("boosting_stage_metrics", 1),
        ("auc_roc_exact", 4),
        ("sampled_auc_error", 4),
        ("feature_correlation", 1),
    ],
)
def test_report_has_single_scan_and_expected_shuffle_count(
    spark, tiny_dir, name, n_shuffles
):
    plan = get_query_plan(REPORTS[name](spark, tiny_dir))
    assert (
        _count_plan_nodes("Scan parquet", plan),
        _count_plan_nodes("Exchange", plan),
    ) == (1, n_shuffles)


def test_errors_by_feature_range_join_reuses_event_partitioning(spark, tiny_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_query_plan(diagnostics.errors_by_feature_range(session, tiny_dir))
    assert (
        _count_plan_nodes("Scan parquet", plan),
        _count_plan_nodes("Exchange", plan),
    ) == (2, 4)


def test_average_rank_computes_running_totals_once(spark, tiny_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rank_plan = get_query_plan(metrics.average_rank(session, tiny_dir))
    roc_plan = get_query_plan(metrics.roc_curve(session, tiny_dir))
    assert (
        _count_plan_nodes("Scan parquet", rank_plan) == 2
        and _count_plan_nodes("Window", rank_plan) == 3
    )
    assert (
        _count_plan_nodes("Exchange", rank_plan)
        == _count_plan_nodes("Exchange", roc_plan) + 2
    )


def test_confusion_matrix_is_sorted(spark, tiny_dir):
    matrix_df = metrics.confusion_matrix(spark, tiny_dir)
    assert str(matrix_df.collect()) == str(
        matrix_df.repartition(3).sort(*matrix_df.columns).collect()
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = get_query_plan(metrics.auc_roc_exact(spark, tiny_dir))
    assert "ReadSchema: struct<model_name:string,label:double,raw_score:double>" in plan
    assert re.search(r"PushedFilters: .*In\(label, \[0.0,1.0\]\)", plan)


@pytest.mark.parametrize(
    "name", ["auc_roc_exact", "average_rank", "roc_curve", "metrics_by_run"]
)
def test_score_windows_are_partitioned_by_fine_bucket(spark, tiny_dir, name):
    windows = re.findall(
        r"windowspecdefinition\(([^(]*)", get_query_plan(REPORTS[name](spark, tiny_dir))
    )
    score_windows = [window for window in windows if "score#" in window]
    assert score_windows and all("_fine#" in window for window in score_windows)


@pytest.mark.parametrize("name", [*PURE_SQL, "csv_scan_typed", "evaluate_saved_models"])
def test_codegen_methods_stay_below_jit_size_limit(spark, tiny_dir, name):
    non_aqe_session = spark.newSession()
    non_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    code = get_query_plan(REPORTS[name](non_aqe_session, tiny_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
