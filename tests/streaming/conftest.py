from dataclasses import dataclass
from pathlib import Path

import pytest

from sigsieve.sources.tables import stream_table
from sigsieve.streaming.job import StreamingJob
from tests.support import odd_tables


@dataclass
class Inbox:
    folder: Path

    def deliver(self, job: StreamingJob, table: str, rows: list[tuple]) -> None:
        """Write the rows to a new source file and run the job until all input is processed."""
        file_index = len(list(self.folder.iterdir()))
        odd_tables.write_table(self.folder / f"{file_index}.parquet", table, rows)
        self.catch_up(job, table)

    def catch_up(self, job: StreamingJob, table: str) -> None:
        job.start(stream_table(job.spark, str(self.folder), table)).awaitTermination()

    def deliver_with_crash(
        self, job: StreamingJob, table: str, rows: list[tuple]
    ) -> None:
        """Run two batches, simulating a crash between the first write and its checkpoint commit."""
        self.deliver(job, table, rows[::2])
        for commit_file in Path(job.folder, "checkpoint", "commits").iterdir():
            commit_file.unlink()
        self.deliver(job, table, rows[1::2])


@pytest.fixture
def inbox(tmp_path_factory):
    return Inbox(tmp_path_factory.mktemp("inbox"))


@pytest.fixture(scope="session")
def odd_rows():
    return odd_tables.build_tables()
