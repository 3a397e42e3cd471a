from dataclasses import replace

import pytest

from sigsieve.errors import UnfinishedStageError
from sigsieve.jobs.stages import Stage, run_stages

NAMES = ["first", "second", "third"]


@pytest.fixture
def stages(tmp_path):
    return [
        Stage(name, str(tmp_path / name), (tmp_path / name).touch) for name in NAMES
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs the pipeline and returns the names of the executed stages."""
    return lambda stages, start_at=None: list(
        run_stages(spark, stages, str(tmp_path), start_at)
    )


def _with_failing_stage(stages: list[Stage], index: int) -> list[Stage]:
    def write_then_fail() -> None:
        stages[index].run()
        raise InterruptedError

    return [
        *stages[:index],
        replace(stages[index], run=write_then_fail),
        *stages[index + 1 :],
    ]


@pytest.mark.parametrize("index", range(3))
def test_interrupted_run_resumes_from_failed_stage(run, stages, index):
    with pytest.raises(InterruptedError):
        run(_with_failing_stage(stages, index))
    assert run(stages) == NAMES[index:]
    assert run(stages) == []


def test_interrupted_rerun_invalidates_downstream_stages(run, stages):
    run(stages)
    with pytest.raises(InterruptedError):
        run(_with_failing_stage(stages, 1), start_at="second")
    assert run(stages) == ["second", "third"]


def test_changed_settings_or_missing_output_trigger_rerun(run, stages, tmp_path):
    run(stages)
    stages[2] = replace(stages[2], settings=("another model",))
    assert run(stages) == ["third"]
    (tmp_path / "second").unlink()
    assert run(stages) == ["second", "third"]


def test_start_at_skips_stale_stages_without_marking_them_up_to_date(run, stages):
    run(stages)
    stages[0] = replace(stages[0], settings=("the input has been archived",))
    assert run(stages, start_at="third") == ["third"]
    assert run(stages) == NAMES


def test_start_at_rejects_unfinished_upstream_or_unknown_stage(run, stages):
    with pytest.raises(UnfinishedStageError, match="first is unfinished"):
        run(stages, start_at="third")
    with pytest.raises(ValueError, match="first, second, third"):
        run(stages, start_at="fourth")
