"""Train the linear baseline incrementally on a stream of training rows."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sigsieve.defaults import FEATURES, L2_PENALTY
from sigsieve.models.baseline import prepare_baseline_rows
from sigsieve.models.incremental import LossBound, update_loss_bound
from sigsieve.models.scoring import LinearModel
from sigsieve.operators.frames import create_small_dataframe
from sigsieve.streaming.job import StreamingJob


@dataclass(frozen=True)
class IncrementalLogisticRegression(StreamingJob):
    """Update a regularized logistic regression on each batch, without rereading earlier batches.

    The model is saved in the commit log with the batch ID, so no batch is applied twice.
    """

    features: Sequence[str] = FEATURES
    penalty: float = L2_PENALTY

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.update)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.ledger.last().batch_id >= batch_id:
            return
        bound = update_loss_bound(
            self._saved(),
            prepare_baseline_rows(batch_df, len(self.features)),
            self.penalty,
        )
        self.ledger.record(
            batch_id,
            weights=dict(bound.model(self.penalty).terms(self.features)),
            n_seen=bound.n_rows,
            pull=bound.pull.tolist(),
            curvature=bound.curvature.tolist(),
        )

    def _saved(self) -> LossBound:
        state = self.ledger.last().notes
        if not state:
            return LossBound.empty(len(self.features))
        return LossBound(
            state["n_seen"], np.array(state["pull"]), np.array(state["curvature"])
        )

    def model(self) -> LinearModel:
        """Return the last committed model, ready to score cleaned vectors."""
        return self._saved().model(self.penalty)

    def table(self) -> DataFrame:
        bound = self._saved()
        terms = bound.model(self.penalty).terms(self.features)
        rows = [(term, bound.n_rows, weight) for term, weight in terms]
        return create_small_dataframe(
            self.spark, rows, "term string, n_seen bigint, weight double"
        )
