"""Maintain a reporting table of the latest prediction per model and event."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sigsieve.operators.predictions import get_latest_predictions
from sigsieve.sources.tables import SCHEMAS
from sigsieve.streaming.job import StreamingJob
from sigsieve.streaming.layers import Layer, LayeredTable, count_retained_layers


@dataclass(frozen=True)
class LatestPredictions(StreamingJob):
    """Upsert prediction log rows into a Parquet table, at a cost proportional to the batch size.

    Each batch appends its latest rows as a delta, and readers deduplicate across layers
    (merge-on-read). Once the deltas reach ``delta_share`` of the base (first) layer, all layers are
    compacted into a new base. Beyond ``max_deltas``, the newest small deltas are merged together.
    """

    delta_share: float = 0.25
    max_deltas: int = 16

    @property
    def _layers(self) -> LayeredTable:
        return LayeredTable(self.ledger, self.table_path, SCHEMAS["model_scores"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.upsert)

    def _n_kept(self, layers: Sequence[Layer], n_batch_rows: int) -> int:
        """Return how many of the oldest layers to retain. The rest are compacted with the batch."""
        n_delta_rows = sum(layer.n_rows for layer in layers[1:]) + n_batch_rows
        if not layers or n_delta_rows >= self.delta_share * layers[0].n_rows:
            return 0
        return 1 + count_retained_layers(layers[1:], n_batch_rows, self.max_deltas)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table, skipping batches that are already committed."""
        if self.ledger.last().batch_id >= batch_id:
            return
        layers = self._layers.live()
        n_retained = self._n_kept(layers, batch_df.count())
        merged_df = get_latest_predictions(
            self._layers.read(layers[n_retained:]).unionByName(batch_df)
        )
        self._layers.commit(merged_df, n_retained, batch_id)

    def table(self) -> DataFrame:
        layers = self._layers.live()
        stored_df = self._layers.read(layers)
        return get_latest_predictions(stored_df) if len(layers) > 1 else stored_df
