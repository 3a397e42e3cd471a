"""Manage the shared folder for checkpoints and for stores that have no explicit output path."""

import hashlib
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from sigsieve.errors import NoSharedFolderError
from sigsieve.sources.files import join, resolve_hadoop_path, qualify_path

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_local_folder: str | None = None


def set_local_workspace(folder: str | None) -> None:
    """Name the folder for local sessions that have no ``spark.checkpoint.dir``."""
    global _local_folder
    _local_folder = folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    local_fallback = _local_folder if sc.master.partition("[")[0] == "local" else None
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
        or local_fallback
    )
    if not folder:
        raise NoSharedFolderError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return folder


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable checkpoints that survive executor loss, so iterative fits can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, so runs never overwrite data still in use."""
    return join(get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def get_report_folder(
    spark: SparkSession, data_dir: str, report: str, output: str | None
) -> str:
    """Return ``output`` if given, otherwise a report-specific path in the shared folder.

    The default path is deterministic for a given ``data_dir``, so a rerun overwrites the last run.
    """
    if output is None:
        enable_checkpoints(spark)
        path_hash = hashlib.sha256(qualify_path(spark, data_dir).encode()).hexdigest()[
            :16
        ]
        output = join(get_shared_folder(spark), f"reports-{path_hash}", report)
    logger.info("The files of %s go to %s", report, output)
    return output


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
