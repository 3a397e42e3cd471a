from datetime import timedelta

import pytest
from pyspark.sql.functions import expr

from sigsieve.operators.frames import create_small_dataframe
from sigsieve.sources.tables import SCHEMAS
from sigsieve.streaming.latest import LatestPredictions
from sigsieve.streaming.ledger import CommitLog
from tests.support.odd_tables import START_TIME


@pytest.fixture(params=[0.25, 100], ids=["compacted", "with deltas"])
def job(spark, tmp_path, request):
    job = LatestPredictions(
        spark, str(tmp_path), delta_share=request.param, max_deltas=2
    )
    job.upsert(_create_batch_df(spark, (1, 5, 60), (2, 15, 60), (3, -25, 60)), 0)
    return job


def _create_batch_df(spark, *scores: tuple[int, int, int]):
    """Create one model's scores from (score_id, event_id, seconds after START_TIME) tuples."""
    rows = [
        (
            score_id,
            "model",
            event_id,
            None,
            START_TIME + timedelta(seconds=offset),
            *[None] * 4,
        )
        for score_id, event_id, offset in scores
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["model_scores"])


def _collect_score_ids(job) -> list[tuple[int, int]]:
    return sorted((row.event_id, row.score_id) for row in job.table().collect())


def test_upsert_keeps_latest_row_per_event(spark, job):
    job.upsert(
        _create_batch_df(spark, (9, 5, 59), (8, 15, 60), (0, -25, 61), (7, 45, 0)), 1
    )
    assert _collect_score_ids(job) == [(-25, 0), (5, 1), (15, 8), (45, 7)]


def _layer_sizes(job) -> list[int]:
    return [n_rows for _, n_rows in job.ledger.last().notes["layers"]]


def test_small_batch_writes_only_a_delta_until_compaction(spark, tmp_path):
    def create_scores_df(score_id: int, n_events: int):
        template_df = _create_batch_df(spark, (score_id, 0, 60))
        return template_df.withColumn(
            "event_id", expr(f"explode(sequence(1L, {n_events}))")
        )

    job = LatestPredictions(spark, str(tmp_path))
    job.upsert(create_scores_df(1, 100_000), 0)
    base_files = set(job.table().inputFiles())
    job.upsert(create_scores_df(2, 10), 1)
    assert spark.read.parquet(*set(job.table().inputFiles()) ^ base_files).count() == 10
    assert sorted(job.table().groupBy("score_id").count().collect()) == [
        (1, 99_990),
        (2, 10),
    ]

    job.upsert(create_scores_df(0, 25_000), 2)
    assert _layer_sizes(job) == [100_000]
    assert sorted(job.table().groupBy("score_id").count().collect()) == [
        (1, 99_990),
        (2, 10),
    ]


def test_directory_count_stays_bounded_across_batches(spark, job, tmp_path):
    for batch_id in range(1, 8):
        job.upsert(_create_batch_df(spark, (10 + batch_id, 5, 60)), batch_id)
        assert len(_layer_sizes(job)) <= 3
    job.upsert(_create_batch_df(spark), 8)
    assert len(list((tmp_path / "table").iterdir())) <= 6
    assert _collect_score_ids(job) == [(-25, 3), (5, 17), (15, 2)]


def test_failure_before_commit_leaves_table_unchanged(spark, job, monkeypatch):
    def fail_commit(*args, **kwargs):
        raise InterruptedError

    batch_df = _create_batch_df(spark, (9, 5, 99), (8, 35, 0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "record", fail_commit)
        job.upsert(batch_df, 1)
    assert _collect_score_ids(job) == [(-25, 3), (5, 1), (15, 2)]
    job.upsert(batch_df, 1)
    assert _collect_score_ids(job) == [(-25, 3), (5, 9), (15, 2), (35, 8)]
