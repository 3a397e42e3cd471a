"""Brute-force reference implementations in Python and NumPy, independent of the library code."""

import hashlib
import math
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

N_FEATURES = 28


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC AUC by comparing every label 1 score with every label 0 score."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    signal = scores[labels == 1, None]
    background = scores[labels == 0]
    if not (signal.size and background.size):
        return None
    return float((signal > background).mean() + (signal == background).mean() / 2)


def md5_bucket(text: str, n_buckets: int) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % n_buckets


def is_within_binomial_tolerance(count: int, n_rows: int, probability: float) -> bool:
    """Return whether the count is within five standard deviations of the binomial mean."""
    stddev = math.sqrt(n_rows * probability * (1 - probability))
    return abs(count - n_rows * probability) <= 5 * stddev


def leaf_value(nodes: list[dict], vector) -> float:
    node = nodes[0]
    while node["feature"] >= 0:
        goes_left = vector[node["feature"]] <= node["threshold"]
        node = nodes[node["left_child" if goes_left else "right_child"]]
    return node["value"]


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def margins(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the linear margin of each row, using ``weights[0]`` as the intercept."""
    return weights[0] + x @ weights[1:]


def logistic_objective(x, y, weights, l2_penalty: float = 0.0) -> float:
    loss = np.logaddexp(0, (1 - 2 * y) * margins(x, weights)).mean()
    return loss + l2_penalty / 2 * weights[1:] @ weights[1:]


def fit_logistic_regression(x, y, l2_penalty: float = 0.0) -> np.ndarray:
    """Minimise ``logistic_objective`` with Newton's method and return the weights."""
    design_matrix = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([0.0] + [l2_penalty] * x.shape[1])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        p = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (p - y) / len(y) + ridge @ weights
        hessian = (design_matrix.T * (p * (1 - p))) @ design_matrix / len(y) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return weights


class Vectors(NamedTuple):
    """Rows with a binary label and a feature vector of length ``N_FEATURES``, ordered by ID."""

    ids: np.ndarray
    y: np.ndarray
    x: np.ndarray

    @classmethod
    def read(cls, data_dir: str, table: str) -> "Vectors":
        rows = [
            (row["row_id"], row["label"], np.array(row["scaled_features"], float))
            for row in pq.read_table(f"{data_dir}/{table}.parquet")
            .sort_by("row_id")
            .to_pylist()
            if row["label"] in (0, 1)
            and len(row["scaled_features"] or []) == N_FEATURES
        ]
        return cls(*map(np.array, zip(*rows)))

    def where(self, mask) -> "Vectors":
        return Vectors(*(column[mask] for column in self))

    def finite(self) -> "Vectors":
        return self.where(np.isfinite(self.x).all(axis=1))

    def cleaned(self) -> "Vectors":
        return self._replace(x=np.where(np.isfinite(self.x), self.x, 0).clip(-10, 10))

    def sampled(self, percent: int) -> "Vectors":
        return self.where(
            [md5_bucket(f"42-sample-{row_id}", 100) < percent for row_id in self.ids]
        )

    def standardised_by(self, reference: "Vectors") -> "Vectors":
        scale = np.where(np.ptp(reference.x, axis=0) > 0, reference.x.std(axis=0), 1)
        return self._replace(x=(self.x - reference.x.mean(axis=0)) / scale)
