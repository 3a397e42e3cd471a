"""Streaming aggregations whose state grows with days, models and features, not with row count."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sigsieve.defaults import FEATURES
from sigsieve.errors import UnfinishedStageError
from sigsieve.operators.metrics import bin_probabilities, threshold_metrics
from sigsieve.operators.profiling import profile_by
from sigsieve.operators.roc import auc_from_bins
from sigsieve.sources.files import join
from sigsieve.sources.stores import read_store, write_store
from sigsieve.streaming.job import STATE_PARTITIONS_KEY, StreamingJob

# Rows are partially aggregated before the shuffle, so one state partition can serve many cores.
# Each additional partition costs a checkpoint file per batch.
CORES_PER_STATE_PARTITION = 16


@dataclass(frozen=True)
class Monitor(StreamingJob):
    """A streaming aggregation written in full after each batch, alternating between two folders."""

    @abstractmethod
    def summarise(self, stream_df: DataFrame) -> DataFrame:
        """Build the aggregation that Spark maintains as streaming state."""

    def finish(self, state_df: DataFrame) -> DataFrame:
        """Derive the output table from the aggregation state after a batch."""
        return state_df

    def settings(self) -> dict[str, str]:
        cores = self.spark.sparkContext.defaultParallelism
        return {STATE_PARTITIONS_KEY: str(1 + cores // CORES_PER_STATE_PARTITION)}

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.summarise(stream_df)
            .writeStream.outputMode("complete")
            .foreachBatch(self._store)
        )

    def _store(self, state_df: DataFrame, batch_id: int) -> None:
        inactive_slot = "b" if self.ledger.last().notes.get("slot") == "a" else "a"
        write_store(self.finish(state_df), join(self.table_path, inactive_slot))
        self.ledger.record(batch_id, slot=inactive_slot)

    def table(self) -> DataFrame:
        active_slot = self.ledger.last().notes.get("slot")
        if active_slot is None:
            raise UnfinishedStageError(
                f"The job in {self.folder} has not finished a batch yet"
            )
        return read_store(self.spark, join(self.table_path, active_slot))


@dataclass(frozen=True)
class DailyFeatureProfile(Monitor):
    """Counts, range and moments of every ``feature`` per ``day`` of recorded_at."""

    features: Sequence[str] = FEATURES

    def summarise(self, stream_df: DataFrame) -> DataFrame:
        df = stream_df.selectExpr("*", "to_date(recorded_at) AS day")
        return profile_by(df, ["day"], self.features).withColumnRenamed(
            "column_name", "feature"
        )


@dataclass(frozen=True)
class DailyMetrics(Monitor):
    """Confusion matrix counts and derived metrics per model_name and ``day`` of scored_at."""

    def summarise(self, stream_df: DataFrame) -> DataFrame:
        df = stream_df.selectExpr("*", "to_date(scored_at) AS day")
        return threshold_metrics(df, ["model_name", "day"])


@dataclass(frozen=True)
class RunningAuc(Monitor):
    """ROC AUC per model_name, computed from class counts in equal-width probability bins."""

    n_bins: int = 1000

    def summarise(self, stream_df: DataFrame) -> DataFrame:
        bins = bin_probabilities(stream_df, ["model_name"], self.n_bins)
        return bins.select("model_name", "bin", "n_positive", "n_negative")

    def finish(self, state_df: DataFrame) -> DataFrame:
        return auc_from_bins(state_df, ["model_name"], "bin")
