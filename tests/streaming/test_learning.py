import numpy as np
import pytest

from sigsieve.operators.frames import create_small_dataframe
from sigsieve.streaming.learning import IncrementalLogisticRegression
from tests.support.brute_force import (
    Vectors,
    fit_logistic_regression,
    logistic_objective,
)
from tests.support.frames import VECTOR_SCHEMA


def _excess_loss(job: IncrementalLogisticRegression, vectors: Vectors) -> float:
    terms = job.table().collect()
    assert {term.n_seen for term in terms} == {len(vectors.y)}
    learned = np.array([term.weight for term in terms])
    optimal = fit_logistic_regression(vectors.x, vectors.y, 1e-4)
    losses = [
        logistic_objective(vectors.x, vectors.y, weights, 1e-4)
        for weights in (learned, optimal)
    ]
    return losses[0] - losses[1]


def test_replayed_batch_does_not_update_model_twice(
    spark, inbox, odd_rows, odd_dir, tmp_path
):
    job = IncrementalLogisticRegression(spark, str(tmp_path))
    inbox.deliver_with_crash(job, "train_vectors", odd_rows["train_vectors"])
    assert _excess_loss(job, Vectors.read(odd_dir, "train_vectors").cleaned()) <= 0.02


@pytest.mark.parametrize(
    "order", ["ids", "y"], ids=["mixed classes", "one class after the other"]
)
def test_incremental_training_reaches_near_optimal_loss(
    spark, small_dir, tmp_path, order
):
    vectors = Vectors.read(small_dir, "train_vectors").cleaned()
    batch_indices = [
        [],
        *np.array_split(np.argsort(getattr(vectors, order), kind="stable"), 4),
    ]
    for batch_id, indices in enumerate(batch_indices):
        batch_rows = list(zip(*(column[indices].tolist() for column in vectors)))
        job = IncrementalLogisticRegression(spark, str(tmp_path))
        job.update(create_small_dataframe(spark, batch_rows, VECTOR_SCHEMA), batch_id)
    assert _excess_loss(job, vectors) <= 0.02
