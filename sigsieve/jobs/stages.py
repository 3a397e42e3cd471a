"""Run jobs sequentially as a resumable pipeline.

A progress file tracks completed stages. Before a stage writes any output, its entry and all
downstream entries are removed, and it is recorded again only after it succeeds. An interrupted run
therefore never leaves a stage marked complete with partial output or output from stale input.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from sigsieve.errors import InvalidOptionError, UnfinishedStageError
from sigsieve.sources import files

logger = logging.getLogger(__name__)

PROGRESS_FILE = "finished_stages.txt"


@dataclass(frozen=True)
class Stage:
    """A job that fully overwrites its ``output`` and is rerun if its ``settings`` change."""

    name: str
    output: str
    run: Callable[[], Any]
    settings: tuple = ()

    @property
    def entry(self) -> str:
        return f"{self.name} {self.settings!r}\n"


def _finished_entries(
    spark: SparkSession, stages: Sequence[Stage], progress_path: str, any_settings: bool
) -> list[str]:
    """Return progress entries, stopping at the first that is incomplete, stale or has no output."""
    progress_text = (
        files.read_text(spark, progress_path)
        if files.exists(spark, progress_path)
        else ""
    )
    finished = []
    for stage, entry in zip(stages, progress_text.splitlines(keepends=True)):
        has_run = entry.startswith(f"{stage.name} ") and entry.endswith("\n")
        is_current = any_settings or entry == stage.entry
        if not (has_run and is_current and files.exists(spark, stage.output)):
            break
        finished.append(entry)
    return finished


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    progress_dir: str,
    start_at: str | None = None,
) -> dict[str, Any]:
    """Resume from the first unfinished or stale stage and return the results by stage name.

    If ``start_at`` is given, run from that stage and skip earlier ones even if their settings have
    changed. Raises UnfinishedStageError if an earlier stage never finished.
    """
    progress_path = files.join(progress_dir, PROGRESS_FILE)
    names = [stage.name for stage in stages]
    if start_at not in (None, *names):
        raise InvalidOptionError(f"The stages are {', '.join(names)}, not {start_at!r}")
    entries = _finished_entries(
        spark, stages, progress_path, any_settings=start_at is not None
    )
    start_index = len(entries) if start_at is None else names.index(start_at)
    if start_index > len(entries):
        unfinished_stage = names[len(entries)]
        raise UnfinishedStageError(
            f"Cannot start at {start_at}: {unfinished_stage} is unfinished"
        )
    if start_index:
        logger.info("Keeping the finished stages: %s", ", ".join(names[:start_index]))

    del entries[start_index:]
    files.write_text(spark, progress_path, "".join(entries))
    results = {}
    for stage_number, stage in enumerate(stages[start_index:], start_index + 1):
        logger.info("Running stage %d of %d: %s", stage_number, len(stages), stage.name)
        results[stage.name] = stage.run()
        entries.append(stage.entry)
        files.write_text(spark, progress_path, "".join(entries))
    return results
