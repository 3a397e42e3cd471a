"""Commit log that records a streaming job's last committed batch and its metadata.

A batch first stages its files where readers cannot see them, then publishes them with a single log
entry. Even if the job is interrupted, readers always see the state as of a committed batch.
"""

import json
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from sigsieve.sources import files


@dataclass(frozen=True)
class CommitEntry:
    """A commit log entry, numbered from 0. The defaults mean that no batch has been committed."""

    number: int = -1
    batch_id: int = -1
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class CommitLog:
    """A log alternating between two JSON files, so a partial write never corrupts the last entry."""

    spark: SparkSession
    folder: str

    def last(self) -> CommitEntry:
        return max(self._read(0), self._read(1), key=lambda entry: entry.number)

    def record(self, batch_id: int, **metadata: Any) -> None:
        entry = CommitEntry(self.last().number + 1, batch_id, metadata)
        files.write_text(
            self.spark, self._path(entry.number), json.dumps(asdict(entry))
        )

    def _path(self, number: int) -> str:
        return files.join(self.folder, f"{number % 2}.json")

    def _read(self, number: int) -> CommitEntry:
        if not files.exists(self.spark, self._path(number)):
            return CommitEntry()
        try:
            return CommitEntry(
                **json.loads(files.read_text(self.spark, self._path(number)))
            )
        except json.JSONDecodeError:
            return CommitEntry()
