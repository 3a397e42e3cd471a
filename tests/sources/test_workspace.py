from pathlib import Path
from types import SimpleNamespace

import pytest

from sigsieve.errors import NoSharedFolderError
from sigsieve.plans.saved_models import job_score_export
from sigsieve.sources import files, workspace
from sigsieve.sources.workspace import (
    new_scratch_path,
    scratch_folder,
    get_shared_folder,
)


def _mock_session(master: str, conf: dict[str, str]):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_configured_folder():
    session = _mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_scratch_path(session, "scores")
    second = new_scratch_path(session, "scores")
    assert first != second and first.startswith("hdfs:///shared/scores-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_workspace(master, monkeypatch):
    monkeypatch.setattr(workspace, "_local_folder", "/scratch")
    with pytest.raises(NoSharedFolderError, match="spark.checkpoint.dir"):
        get_shared_folder(_mock_session(master, {}))


def test_local_mode_requires_explicitly_configured_workspace(monkeypatch):
    monkeypatch.setattr(workspace, "_local_folder", None)
    with pytest.raises(NoSharedFolderError):
        get_shared_folder(_mock_session("local[2]", {}))
    workspace.set_local_workspace("/scratch")
    assert get_shared_folder(_mock_session("local[2]", {})) == "/scratch"


@pytest.mark.parametrize("named", [False, True])
def test_report_rerun_overwrites_previous_output(spark, tiny_dir, tmp_path, named):
    output_path = str(tmp_path) if named else None
    first, second = (
        job_score_export(spark, tiny_dir, output_path).inputFiles() for _ in range(2)
    )
    (folder,) = {Path(file).parent for file in (*first, *second)}
    assert not files.exists(spark, first[0]) and str(folder).endswith(
        output_path or "job_score_export"
    )


def test_scratch_folder_is_deleted_on_exit_and_shared_folder_is_preserved(spark):
    with scratch_folder(spark, "trial") as path:
        files.write_text(spark, files.join(path, "note"))
    assert not files.exists(spark, path) and files.exists(
        spark, get_shared_folder(spark)
    )
