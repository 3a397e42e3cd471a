"""Check that each streaming job matches its batch equivalent after a crash and batch replay."""

import pytest

from sigsieve.defaults import FEATURES
from sigsieve.errors import UnfinishedStageError
from sigsieve.models.catalog import Catalog
from sigsieve.operators.predictions import get_latest_predictions
from sigsieve.plans.saved_models import SCORE_RAW_EVENTS_SQL
from sigsieve.plans.storage import CSV_SCAN_TYPED_SQL
from sigsieve.sources.tables import read_table
from sigsieve.streaming.ingest import LineIngest
from sigsieve.streaming.latest import LatestPredictions
from sigsieve.streaming.monitors import DailyFeatureProfile, DailyMetrics, RunningAuc
from sigsieve.streaming.scoring import EventScoring
from tests.support.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows


def test_lines_are_ingested_exactly_once(spark, inbox, odd_rows, odd_dir, tmp_path):
    job = LineIngest(spark, str(tmp_path))
    inbox.deliver_with_crash(job, "raw_lines", odd_rows["raw_lines"])
    stored_df = job.table().select("line_id", "label", *FEATURES, "is_corrupt")
    assert_matches_sql(stored_df, CSV_SCAN_TYPED_SQL, odd_dir)


@pytest.mark.parametrize(
    ("monitor", "table"),
    [
        (DailyFeatureProfile, "collisions"),
        (DailyMetrics, "model_scores"),
        (RunningAuc, "model_scores"),
    ],
)
def test_monitors_count_late_rows_exactly_once(
    spark, inbox, odd_rows, odd_dir, tmp_path, monitor, table
):
    job = monitor(spark, str(tmp_path))
    with pytest.raises(UnfinishedStageError):
        job.table()
    inbox.deliver_with_crash(job, table, odd_rows[table])
    expected_df = job.finish(job.summarise(read_table(spark, odd_dir, table)))
    assert_same_rows(job.table(), expected_df.collect())
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("max_layers", [1, 16])
def test_events_are_scored_exactly_once(
    spark, inbox, odd_rows, odd_dir, tmp_path, max_layers
):
    model = Catalog.open(spark, odd_dir).load("gbt_model")
    job = EventScoring(spark, str(tmp_path), model, max_layers=max_layers)
    assert job.table().collect() == []
    inbox.deliver_with_crash(job, "collisions", odd_rows["collisions"])
    from_clause = f"FROM ({SCORE_RAW_EVENTS_SQL})"
    deduplicated_sql = f"SELECT DISTINCT event_id, label, prediction, prob_class1 {from_clause} WHERE margin NOTNULL"
    assert_matches_sql(job.table(), deduplicated_sql, odd_dir)
    assert [(job.n_unscorable(),)] == fetch_sql_rows(
        f"SELECT count(*) - count(margin) {from_clause}", odd_dir
    )
    assert len(job.ledger.last().notes["layers"]) == min(max_layers, 2)


def test_retains_only_latest_predictions(spark, inbox, odd_rows, odd_dir, tmp_path):
    job = LatestPredictions(spark, str(tmp_path), delta_share=100)
    inbox.deliver_with_crash(job, "model_scores", odd_rows["model_scores"])
    expected_df = get_latest_predictions(read_table(spark, odd_dir, "model_scores"))
    assert_same_rows(job.table(), expected_df.collect())
