"""Column names and constants shared across jobs. Operators take them as parameters."""


def feature_names(n_features: int) -> tuple[str, ...]:
    return tuple(f"f{i}" for i in range(1, n_features + 1))


# A record is a label (1 signal, 0 background) followed by 28 numeric features.
LABEL = "label"
FEATURES = feature_names(28)

# Array column holding a record's standardised features, in the order of FEATURES.
VECTOR = "scaled_features"

# Random seed for all splits, samples and tree models.
SEED = 42

# Percentage of rows assigned to the train split; the rest go to the test split.
TRAIN_PERCENT = 80

# Feature values are clipped to [-CLIP_LIMIT, CLIP_LIMIT] for the linear baseline.
CLIP_LIMIT = 10.0

# L2 regularisation strength: adds L2_PENALTY / 2 * sum(weight ** 2) to a linear model's loss.
L2_PENALTY = 1e-4
