"""L2-regularised logistic regression, trained incrementally one batch at a time.

A row's log loss has a quadratic upper bound that is tight at the row's current margin (Jaakkola and
Jordan, 2000). The bounds are additive, so one small matrix and one vector summarise all previous
rows, and solving a linear system gives the weights that minimise their sum. Minimising an upper
bound needs no step size, and no batch, however small or imbalanced, can make the weights diverge.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sigsieve.defaults import L2_PENALTY, LABEL, VECTOR
from sigsieve.models.scoring import LinearModel
from sigsieve.operators.frames import aggregate

# A batch's bound is recomputed at the updated weights as long as the previous pass lowered the
# mean bound by more than this. Once the model has converged, one pass is enough.
MIN_IMPROVEMENT = 0.005
MAX_PASSES = 10


@dataclass(frozen=True)
class LossBound:
    """The quadratic bound ``w @ curvature @ w / 2 - pull @ w`` on the loss of ``n_rows`` rows.

    The first element of the weights ``w`` is the intercept.
    """

    n_rows: int
    pull: np.ndarray
    curvature: np.ndarray

    @classmethod
    def empty(cls, n_features: int) -> "LossBound":
        return cls(
            0, np.zeros(n_features + 1), np.zeros((n_features + 1, n_features + 1))
        )

    def __add__(self, other: "LossBound") -> "LossBound":
        return LossBound(
            self.n_rows + other.n_rows,
            self.pull + other.pull,
            self.curvature + other.curvature,
        )

    def minimiser(self, penalty: float = L2_PENALTY) -> np.ndarray:
        if not self.n_rows:
            return np.zeros_like(self.pull)
        ridge = np.eye(len(self.pull)) * penalty * self.n_rows
        ridge[0, 0] = 0.0
        return np.linalg.solve(self.curvature + ridge, self.pull)

    def model(self, penalty: float = L2_PENALTY) -> LinearModel:
        intercept, *coefficients = self.minimiser(penalty).tolist()
        return LinearModel("lr", intercept, tuple(coefficients))


def compute_loss_bound(df: DataFrame, weights: np.ndarray) -> LossBound:
    """Compute the loss bound that is tight at ``weights``. Tasks emit only partial sums."""
    n_terms = len(weights)
    n_sums = 1 + n_terms + n_terms**2

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_sums)
        for batch in batches:
            labels, vectors = batch.columns
            x = np.ones((len(batch), n_terms))
            x[:, 1:] = vectors.flatten().to_numpy().reshape(len(batch), n_terms - 1)
            abs_margin = np.abs(x @ weights).clip(min=1e-6)
            row_curvature = np.tanh(abs_margin / 2) / (2 * abs_margin)
            linear_term = (labels.to_numpy() - 0.5) @ x
            curvature = (x.T * row_curvature) @ x
            sums += np.concatenate([[len(batch)], linear_term, curvature.ravel()])
        yield pa.record_batch({"position": np.arange(n_sums), "part": sums})

    partials_df = df.select(LABEL, VECTOR).mapInArrow(
        aggregate_partition, "position bigint, part double"
    )
    totals = np.zeros(n_sums)
    for position, total in aggregate(
        partials_df, ["position"], total="sum(part)"
    ).collect():
        totals[position] = total
    (n_rows,), linear_term, curvature = np.split(totals, [1, 1 + n_terms])
    return LossBound(int(n_rows), linear_term, curvature.reshape(n_terms, n_terms))


def update_loss_bound(
    previous: LossBound, df: DataFrame, penalty: float = L2_PENALTY
) -> LossBound:
    """Return the bound updated with a batch of rows with label 0 or 1 and complete vectors."""
    weights = previous.minimiser(penalty)
    for _ in range(MAX_PASSES):
        updated = previous + compute_loss_bound(df, weights)
        step = updated.minimiser(penalty) - weights
        weights += step
        if step @ updated.curvature @ step / 2 <= MIN_IMPROVEMENT * updated.n_rows:
            break
    return updated
