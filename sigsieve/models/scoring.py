"""Score rows with a model of any family, however it was fitted or saved. Scoring never shuffles.

Every model adds the same four columns:

``raw_score``
    The model's native output: the sum of votes for a random forest, otherwise the margin.
``margin``
    Positive for class 1. For a random forest, the mean vote minus 0.5.
``prob_class1``
    The probability of class 1; null for a support vector classifier.
``prediction``
    1 if the margin is positive, otherwise 0.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    LinearSVCModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sigsieve.defaults import VECTOR
from sigsieve.errors import IncompleteModelError
from sigsieve.functions.numeric import sigmoid
from sigsieve.functions.sql import array, quote_all, string, struct
from sigsieve.functions.vectors import linear_margin
from sigsieve.models.trees import Tree, sum_leaf_values
from sigsieve.operators.frames import with_expressions
from sigsieve.operators.scaling import Scaling

LINEAR_FAMILIES = ("lr", "svc")
TREE_FAMILIES = ("gbt", "rf")

MLLIB_FAMILIES = {
    LogisticRegressionModel: "lr",
    LinearSVCModel: "svc",
    GBTClassificationModel: "gbt",
    RandomForestClassificationModel: "rf",
}

_NULL_DOUBLE = "CAST(NULL AS DOUBLE)"


class Classifier(ABC):
    """Base class for models that score the ``scaled_features`` column."""

    family: str

    @property
    def n_trees(self) -> int:
        return 0

    @abstractmethod
    def add_raw_score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's raw score as ``output_col``."""

    def outputs(self, raw_score_col: str) -> dict[str, str]:
        """Return SQL expressions that derive the four score columns from ``raw_score_col``."""
        probability = {
            "lr": sigmoid(raw_score_col),
            "svc": _NULL_DOUBLE,
            "gbt": sigmoid(f"2D * {raw_score_col}"),
            "rf": f"({raw_score_col} / {self.n_trees})",
        }[self.family]
        margin = f"({probability} - 0.5D)" if self.family == "rf" else raw_score_col
        return {
            "raw_score": raw_score_col,
            "margin": margin,
            "prob_class1": probability,
            "prediction": f"CAST({margin} > 0 AS DOUBLE)",
        }

    def score(self, df: DataFrame) -> DataFrame:
        """Add the four score columns to rows with complete vectors. Supports streaming input."""
        return with_expressions(
            self.add_raw_score(df, "raw_score"), self.outputs("raw_score")
        )


@dataclass(frozen=True)
class LinearModel(Classifier):
    """A classifier with an intercept and a coefficient per feature. Null vectors score as null."""

    family: str
    intercept: float
    coefficients: tuple[float, ...]

    def add_raw_score(self, df: DataFrame, output_col: str) -> DataFrame:
        margin = linear_margin(VECTOR, self.intercept, self.coefficients)
        return with_expressions(df, {output_col: margin})

    def terms(self, features: Sequence[str]) -> list[tuple[str, float]]:
        """Return (name, value) pairs for the intercept and each coefficient."""
        return [
            ("intercept", self.intercept),
            *zip(features, self.coefficients, strict=True),
        ]

    def absorb(self, scaling: Scaling) -> "LinearModel":
        """Return an equivalent model for unscaled vectors by folding scaling into the weights."""
        slopes = [
            c / std if std else 0.0 for c, std in zip(self.coefficients, scaling.stds)
        ]
        offset = sum(
            slope * mean for slope, mean in zip(slopes, scaling.means, strict=True)
        )
        return LinearModel(self.family, self.intercept - offset, tuple(slopes))


@dataclass(frozen=True)
class StoredTrees(Classifier):
    """A tree ensemble loaded from a node table, in training order. Null vectors score as null."""

    family: str
    trees: tuple[Tree, ...]

    @property
    def n_trees(self) -> int:
        return len(self.trees)

    def add_raw_score(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, sum_leaf_values(self.trees, col(VECTOR)))


@dataclass(frozen=True)
class FittedTrees(Classifier):
    """A tree ensemble backed by an MLlib model."""

    family: str
    model: GBTClassificationModel | RandomForestClassificationModel

    @property
    def n_trees(self) -> int:
        return self.model.getNumTrees

    def add_raw_score(self, df: DataFrame, output_col: str) -> DataFrame:
        model = self.model
        params = {
            model.featuresCol: "_features",
            model.rawPredictionCol: "_raw",
            model.probabilityCol: "",
            model.predictionCol: "",
        }
        scored_df = model.transform(
            df.withColumn("_features", array_to_vector(VECTOR)), params
        )
        return scored_df.withColumn(output_col, vector_to_array("_raw")[1]).drop(
            "_features", "_raw"
        )


def from_mllib(model: Model) -> Classifier:
    """Convert a fitted MLlib model to a ``Classifier``."""
    family = MLLIB_FAMILIES.get(type(model))
    if family is None:
        raise IncompleteModelError(
            f"A {type(model).__name__} cannot score scaled vectors"
        )
    if family in TREE_FAMILIES:
        return FittedTrees(family, model)
    return LinearModel(
        family, model.intercept, tuple(model.coefficients.toArray().tolist())
    )


def score_with_models(df: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Score with all models in one pass, returning one row per input row and ``model_name``."""
    if not models:
        return score_with_models(df.limit(0), {"": LinearModel("lr", 0.0, (0.0,))})
    scored_df, score_structs = df, []
    for index, (name, model) in enumerate(models.items()):
        scored_df = model.add_raw_score(scored_df, f"_raw_{index}")
        score_structs.append(
            struct({"model_name": string(name), **model.outputs(f"_raw_{index}")})
        )
    return scored_df.selectExpr(
        *quote_all(df.columns), f"inline({array(score_structs)})"
    )
