"""Score events as they arrive."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sigsieve.defaults import FEATURES, LABEL
from sigsieve.models.catalog import SavedModel
from sigsieve.operators.frames import aggregate, cached, with_expressions
from sigsieve.streaming.job import STATE_PARTITIONS_KEY, StreamingJob
from sigsieve.streaming.layers import LayeredTable, count_retained_layers

logger = logging.getLogger(__name__)

_COLUMNS = ("event_id", LABEL, "prediction", "prob_class1")
_SCHEMA = f"event_id bigint, {LABEL} double, prediction double, prob_class1 double"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class EventScoring(StreamingJob):
    """Score raw events with finite features and store the scores, deduplicated by event ID.

    A duplicate can arrive at any time, so the state holds one entry per event, off-heap in RocksDB.
    Deduplication uses an aggregation rather than ``dropDuplicates``, because only an aggregation
    combines duplicates before the shuffle, which keeps a burst of them from becoming a hot key.

    Each batch adds a layer of scores. Once there are ``max_layers``, small layers are compacted.
    """

    model: SavedModel
    features: Sequence[str] = FEATURES
    max_layers: int = 16

    @property
    def _layers(self) -> LayeredTable:
        return LayeredTable(self.ledger, self.table_path, _SCHEMA)

    def settings(self) -> dict[str, str]:
        """Use RocksDB with one state partition per core, unless the session sets the count."""
        cores = str(self.spark.sparkContext.defaultParallelism)
        return {
            STATE_PARTITIONS_KEY: self.spark.conf.get(STATE_PARTITIONS_KEY, cores),
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Unscorable rows are counted together under a null ID. current_timestamp() returns the
        # batch timestamp, which stays the same when the batch is replayed.
        scored_df = self.model.score_records(stream_df, self.features).selectExpr(
            "if(raw_score IS NULL, NULL, event_id) AS event_id",
            LABEL,
            "raw_score",
            "current_timestamp() AS seen_at",
        )
        events = aggregate(
            scored_df,
            ["event_id"],
            label=f"any_value({LABEL})",
            raw_score="any_value(raw_score)",
            n_arrivals="count(*)",
            is_new="min(seen_at) = max(seen_at)",
        )
        return events.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, events: DataFrame, batch_id: int) -> None:
        """Commit new scores. A replayed batch is evaluated to restore state, but not rewritten."""
        is_new = "is_new AND event_id IS NOT NULL"
        with cached(events):
            count_exprs = (
                f"count_if({is_new})",
                "max(n_arrivals) FILTER (WHERE event_id IS NULL)",
            )
            n_new, n_unscorable = events.selectExpr(*count_exprs).first()
            if self.ledger.last().batch_id >= batch_id:
                return
            n_unscorable = n_unscorable or self.n_unscorable()
            output_exprs = self.model.classifier.outputs("raw_score")
            scores = with_expressions(events.where(is_new), output_exprs).select(
                *_COLUMNS
            )
            layers = self._layers.live()
            n_retained = count_retained_layers(layers, n_new, self.max_layers)
            merged_df = self._layers.read(layers[n_retained:]).unionByName(scores)
            self._layers.commit(
                merged_df, n_retained, batch_id, n_unscorable=n_unscorable
            )
        logger.info(
            "Up to batch %d, %d rows could not be scored", batch_id, n_unscorable
        )

    def n_unscorable(self) -> int:
        """Count rows in committed batches with missing or non-finite features, duplicates included."""
        return self.ledger.last().notes.get("n_unscorable", 0)

    def table(self) -> DataFrame:
        return self._layers.read(self._layers.live())
