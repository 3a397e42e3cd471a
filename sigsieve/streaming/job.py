"""Base class for streaming jobs, handling checkpoint and table paths and query startup."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sigsieve.operators.frames import session_settings
from sigsieve.sources.files import join
from sigsieve.streaming.ledger import CommitLog

# Spark reads this setting when a query first starts, and keeps it for the life of the checkpoint.
STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamingJob(ABC):
    """A streaming job that persists all its state in ``folder`` and resumes from it on restart."""

    spark: SparkSession
    folder: str

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger every ``interval``, e.g. "1 minute"; if None, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream_df).trigger(**trigger)
        # A query copies the session config at startup, so the caller's settings can be restored.
        with session_settings(self.spark, self.settings()):
            return writer.start(checkpointLocation=join(self.folder, "checkpoint"))

    @property
    def table_path(self) -> str:
        return join(self.folder, "table")

    @property
    def ledger(self) -> CommitLog:
        return CommitLog(self.spark, join(self.folder, "ledger"))

    def settings(self) -> dict[str, str]:
        """Return the Spark settings required by this job's query."""
        return {}

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the output table as of the last committed batch."""
