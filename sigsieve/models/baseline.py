"""The linear baseline: penalised logistic regression on cleaned, standardised vectors."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from sigsieve.defaults import FEATURES, L2_PENALTY
from sigsieve.models.estimators import penalised_logistic_regression
from sigsieve.models.scoring import LinearModel, from_mllib
from sigsieve.models.training import build_training_set
from sigsieve.operators.features import filter_binary_labels, sanitize_vectors
from sigsieve.operators.scaling import fit_population_scaling


@dataclass(frozen=True)
class Baseline:
    """A fitted baseline in two equivalent forms, both None if the training data lacked a class.

    ``model`` scores cleaned, unscaled vectors. ``standardised`` holds the coefficients on the
    standardised scale, which are comparable across features.
    """

    n_train: int
    model: LinearModel | None = None
    standardised: LinearModel | None = None


def prepare_baseline_rows(
    vectors: DataFrame, n_features: int = len(FEATURES)
) -> DataFrame:
    """Keep rows with a binary label and a full-length vector, zeroing and clamping as needed."""
    return sanitize_vectors(filter_binary_labels(vectors), n_features)


def fit_baseline(cleaned_df: DataFrame, penalty: float = L2_PENALTY) -> Baseline:
    """Standardise using only the input's population statistics, then fit to convergence."""
    training = build_training_set(cleaned_df)
    if not training.has_both_classes:
        return Baseline(training.n_rows)
    scaling = fit_population_scaling(cleaned_df)
    scaled_training = replace(training, rows=scaling.scale_vectors(cleaned_df))
    standardised_model = from_mllib(
        scaled_training.fit(penalised_logistic_regression(penalty))
    )
    return Baseline(
        training.n_rows, standardised_model.absorb(scaling), standardised_model
    )
