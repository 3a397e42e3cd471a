"""MLlib estimators for the four model families, with the hyperparameters that the jobs use."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)

from sigsieve.defaults import L2_PENALTY, SEED
from sigsieve.errors import InvalidOptionError


def logistic_regression(max_iterations: int = 20) -> LogisticRegression:
    """Create an unregularised logistic regression with an intercept."""
    return LogisticRegression(maxIter=max_iterations, regParam=0.0, family="binomial")


def penalised_logistic_regression(penalty: float = L2_PENALTY) -> LogisticRegression:
    """Create an L2-regularised logistic regression that trains to convergence.

    The objective is the mean log loss plus ``penalty / 2`` times the sum of squared weights.
    """
    return LogisticRegression(
        regParam=penalty,
        standardization=False,
        maxIter=1000,
        tol=1e-7,
        family="binomial",
    )


def linear_svc(max_iterations: int = 20, penalty: float = L2_PENALTY) -> LinearSVC:
    """Create a linear support vector classifier with hinge loss."""
    return LinearSVC(maxIter=max_iterations, regParam=penalty)


def boosted_trees(
    num_trees: int = 30, max_depth: int = 5, seed: int = SEED
) -> GBTClassifier:
    """Create a gradient-boosted tree classifier with logistic loss and no row subsampling."""
    return GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.1, maxBins=32, seed=seed
    )


def random_forest(
    num_trees: int = 40, max_depth: int = 10, seed: int = SEED
) -> RandomForestClassifier:
    """Create a random forest. Caching node IDs avoids traversing from the root at each level."""
    return RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed, cacheNodeIds=True
    )


ESTIMATORS = {
    "lr": logistic_regression,
    "svc": linear_svc,
    "gbt": boosted_trees,
    "rf": random_forest,
}

# The families that the training job fits by default.
DEFAULT_FAMILIES = ("lr", "gbt")


def configure_estimator(estimator: Estimator, settings: Mapping[str, Any]) -> Estimator:
    """Apply settings by MLlib param name, ignoring any that the estimator does not support."""
    for name in filter(estimator.hasParam, settings):
        try:
            estimator.set(estimator.getParam(name), settings[name])
        except (TypeError, ValueError) as error:
            raise InvalidOptionError(f"Cannot set {name}: {error}") from error
    return estimator


def get_family_settings(family: str, settings: Mapping[str, Any]) -> dict[str, Any]:
    """Merge global settings (``maxIter``) with the family's overrides (``gbt.maxIter``)."""
    family_settings = {}
    for name in sorted(settings, key=lambda name: "." in name):
        prefix, _, param = name.rpartition(".")
        families = [candidate for candidate in ESTIMATORS if prefix in ("", candidate)]
        if not any(ESTIMATORS[candidate]().hasParam(param) for candidate in families):
            raise InvalidOptionError(f"No model has the setting {name}")
        if family in families:
            family_settings[param] = settings[name]
    return family_settings


def build_estimators(
    families: Iterable[str] = DEFAULT_FAMILIES,
    settings: Mapping[str, Any] | None = None,
) -> dict[str, Estimator]:
    """Build an estimator for each family, keyed by the name its model is saved under."""
    return {
        f"{family}_model": configure_estimator(
            ESTIMATORS[family](), get_family_settings(family, settings or {})
        )
        for family in families
    }
