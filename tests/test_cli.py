"""Smoke tests for each CLI subcommand, using synthetic events with three features."""

import logging

import pandas as pd
import pytest

from sigsieve import cli
from sigsieve.models import estimators
from sigsieve.models.saving import get_saved_params
from tests.support import odd_tables
from tests.support.brute_force import md5_bucket, pairwise_auc
from tests.support.compare import assert_same_rows
from tests.support.frames import to_csv_line, generate_training_rows

ROWS = generate_training_rows(500)


def run(*args) -> None:
    cli.main([str(arg) for arg in args])


def read_export(export_dir) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, export_dir.glob("*.csv")))


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("source")
    (folder / "a.csv").write_text(
        "".join(to_csv_line(key, label, *x) for key, label, x in ROWS)
    )
    yield folder
    logging.getLogger("sigsieve").setLevel(logging.NOTSET)


@pytest.fixture(scope="module")
def campaign(source, tmp_path_factory):
    folder = tmp_path_factory.mktemp("campaign")
    run("run", source, folder, "--width", 3, "--with-ids")
    return folder


@pytest.fixture(scope="module")
def sides(campaign):
    return [
        campaign / "features" / "sides" / f"side={split}" for split in ("train", "test")
    ]


def test_full_pipeline_exports_scored_test_split(campaign):
    export = read_export(campaign / "export")
    assert list(export) == [
        "line_id",
        "label",
        "f1",
        "f2",
        "f3",
        "prediction",
        "prob_class1",
    ]
    assert sorted(export.line_id) == [
        key for key, *_ in ROWS if md5_bucket(f"42-{key}", 100) >= 80
    ]
    assert (export.prediction == (export.prob_class1 > 0.5)).all()
    assert pairwise_auc(export.label, export.prob_class1) > 0.85
    assert {path.name for path in (campaign / "train").iterdir()} == set(
        estimators.build_estimators()
    )


def test_individual_jobs_run_in_sequence_without_ids(source, tmp_path, caplog):
    (tmp_path / "a.csv").write_text(
        "".join(to_csv_line(label, *x) for _, label, x in ROWS)
    )
    train, test = (
        tmp_path / "vectors" / "sides" / f"side={split}" for split in ("train", "test")
    )
    run("ingest", tmp_path / "a.csv", tmp_path / "records", "--width", 3)
    run(
        "features",
        tmp_path / "records/by_label",
        tmp_path / "vectors",
        "--width",
        3,
        "--key",
        "",
    )
    run("train", train, test, tmp_path / "models", "--width", 3, "--families", "lr")
    run("baseline", train, test, "--width", 3, "--key", "", "--fraction", 0.5)
    run(
        "score",
        test,
        tmp_path / "models",
        tmp_path / "out",
        "--width",
        3,
        "--model",
        "lr_model",
    )
    export = read_export(tmp_path / "out")
    assert pairwise_auc(export.label, export.prob_class1) > 0.85
    for message in (
        "Stored 500 records",
        "Confusion matrices",
        "Trained the baseline",
        "Exported",
    ):
        assert message in caplog.text


def test_tune_saves_best_model_for_tuned_families_only(sides, tmp_path):
    fractions = ("--rf-fraction", 0.5, "--gbt-fraction", 0)
    grid = ("--rf-trees", 2, 3, "--rf-depths", 2, "--rf-folds", 2)
    run("tune", *sides, "--width", 3, *fractions, *grid, "--models", tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["rf_tuned"]


def test_train_tuned_writes_best_params_from_custom_grid(sides, tmp_path):
    grid = (
        "--gbt-fraction",
        1,
        "--gbt-trees",
        2,
        "--gbt-depths",
        3,
        "--rf-fraction",
        0,
    )
    options = (
        "--width",
        3,
        "--seed",
        7,
        "--parallelism",
        2,
        "--output",
        tmp_path / "rows",
    )
    run("train-tuned", *sides, tmp_path / "models", *grid, *options)
    best_params = pd.read_parquet(tmp_path / "rows").set_index("param").number_value
    assert [best_params[name] for name in ("maxIter", "maxDepth", "seed")] == [2, 3, 7]


def test_hyperparameters_are_saved_and_can_be_overridden_on_retrain(
    campaign, sides, tmp_path
):
    def read_params(folder: str, family: str) -> list:
        (metadata,) = (tmp_path / folder / f"{family}_model").glob("metadata/part-*")
        return [
            get_saved_params(metadata.read_text()).get(p)
            for p in ("maxIter", "maxDepth")
        ]

    overrides = ("gbt.maxIter=2", "maxIter=4", "maxDepth=2")
    run("train", *sides, tmp_path / "old", "--width", 3, "--set", *overrides)
    run("publish", tmp_path / "old", tmp_path)
    paths = (
        campaign / "ingest/by_label",
        tmp_path,
        tmp_path / "vectors",
        tmp_path / "new",
    )
    run("retrain", *paths, "--width", 3, "--set", "maxDepth=1")
    assert (read_params("old", "lr"), read_params("old", "gbt")) == ([4, None], [2, 2])
    assert (read_params("new", "lr"), read_params("new", "gbt")) == ([4, None], [2, 1])
    with pytest.raises(SystemExit, match="No model has the setting lr.maxDepth"):
        run("train", *sides, tmp_path / "old", "--set", "lr.maxDepth=2")


@pytest.mark.parametrize("command", ["rescore", "score-delivery"])
def test_signal_only_batch_scores_match_full_dataset_scores(
    campaign, tmp_path, command
):
    signal_lines = [
        to_csv_line(key, key % 2 or "", *x) for key, label, x in ROWS if label == 1
    ]
    (tmp_path / "signal.csv").write_text("".join(signal_lines))
    run("publish", campaign / "train", tmp_path)
    run(
        command,
        tmp_path / "signal.csv",
        tmp_path,
        tmp_path / "out",
        "--width",
        3,
        "--with-ids",
    )
    run(
        "score-events",
        campaign / "ingest/by_label",
        tmp_path,
        tmp_path / "all",
        "--width",
        3,
    )
    expected = pd.read_parquet(tmp_path / "all").query("label == 1")
    columns = ["line_id", "prediction", "prob_class1"]
    export = read_export(tmp_path / ("out/export" if command == "rescore" else "out"))
    assert_same_rows(export[columns].to_numpy(), expected[columns].to_numpy())


def test_raw_event_scores_match_pipeline_export(campaign, tmp_path):
    run(
        "publish",
        campaign / "train",
        tmp_path,
        "--scaling",
        campaign / "features/scaling.json",
    )
    run("split", campaign / "ingest" / "by_label", tmp_path / "sides")
    run(
        "score-events",
        tmp_path / "sides/side=test",
        tmp_path,
        tmp_path / "out",
        "--width",
        3,
    )
    scored = pd.read_parquet(tmp_path / "out")
    exported = read_export(campaign / "export")
    columns = ["line_id", "prob_class1"]
    assert_same_rows(scored[columns].to_numpy(), exported[columns].to_numpy())


def test_clean_records_pass_validation(source, tmp_path):
    run("validate", source, tmp_path, "--width", 3, "--with-ids")
    assert len(pd.read_parquet(tmp_path / "outcome=accepted")) == len(ROWS)
    assert pd.read_parquet(tmp_path / "_verdicts").n_lines.sum() == len(ROWS)


def test_export_writes_label_and_feature_columns(campaign, tmp_path):
    run("export", campaign / "ingest" / "by_label", tmp_path, "--single-file")
    export = read_export(tmp_path)
    assert list(export) == ["label", "f1", "f2", "f3"] and len(export) == len(ROWS)


def test_watch_lines_ingests_all_rows(spark, source, tmp_path):
    run("watch-lines", source, tmp_path, "--width", 3, "--with-ids")
    assert spark.read.parquet(str(tmp_path / "table")).count() == len(ROWS)


def test_streaming_commands_write_scored_events_and_running_auc(
    spark, source, odd_dir, tmp_path
):
    for table in ("collisions", "model_scores"):
        (tmp_path / table).mkdir()
        odd_tables.write_table(
            tmp_path / table / "0.parquet", table, odd_tables.build_tables()[table]
        )
    run("watch-events", tmp_path / "collisions", odd_dir, tmp_path / "scored")
    run("watch", "running-auc", tmp_path / "model_scores", tmp_path / "auc")
    run("table", "running-auc", tmp_path / "auc", "--output", tmp_path / "copy")
    assert pd.read_parquet(tmp_path / "scored" / "table").event_id.is_unique
    assert len(pd.read_parquet(tmp_path / "copy")) == 8


def test_report_is_logged_and_saved(source, tiny_dir, tmp_path, caplog):
    run("report", "threshold_sweep", tiny_dir, "--output", tmp_path)
    assert (
        "only the first 50 rows" in caplog.text and len(pd.read_parquet(tmp_path)) > 50
    )


def test_known_errors_exit_with_message_only(sides, tmp_path):
    with pytest.raises(SystemExit, match="sigsieve: There is no saved model"):
        run("score", sides[1], tmp_path, tmp_path / "out")
    with pytest.raises(SystemExit, match="sigsieve: .*`no_such_id` cannot be resolved"):
        run("split", sides[1], tmp_path, "--key", "no_such_id")


def test_rejects_output_path_containing_input(source):
    with pytest.raises(SystemExit, match="since it holds a.csv"):
        run("validate", source / "a.csv", source)
    assert (source / "a.csv").exists()
