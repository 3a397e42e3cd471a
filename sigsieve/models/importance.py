"""Permutation importance for tree models: the drop in AUC when one feature is permuted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sigsieve.defaults import FEATURES, LABEL, SEED, VECTOR
from sigsieve.functions.sql import array, over, quote
from sigsieve.models.scoring import StoredTrees
from sigsieve.operators.frames import create_small_dataframe, with_expressions
from sigsieve.operators.roc import exact_auc

ROWS_PER_RING = 1000

_SCHEMA = "feature string, n_rows bigint, base_auc double, shuffled_auc double, importance double"
_NO_FEATURE = -1


def with_permuted_vectors(
    df: DataFrame, key: str, n_rows: int, seed: int = SEED
) -> DataFrame:
    """Add a ``donor`` column containing a random permutation of the feature vectors.

    Rows are hashed by their unique key into buckets (``ring``), and each takes the next vector in
    its bucket, wrapping around. This can pair any two rows, with one shuffle and no global sort.
    """
    n_buckets = max(1, n_rows // ROWS_PER_RING)
    bucket_sql = f"pmod(xxhash64({seed}, 'ring', {quote(key)}), {n_buckets}) AS ring"
    window = over(["ring"], f"xxhash64({seed}, {quote(key)})")
    donor_sql = f"coalesce(lead({VECTOR}) {window}, first({VECTOR}) {window}) AS donor"
    return df.selectExpr("*", bucket_sql).selectExpr("*", donor_sql).drop("ring")


def permutation_importances(
    test_df: DataFrame,
    model: StoredTrees,
    key: str,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
) -> DataFrame:
    """Compute the exact AUC on valid test rows before and after permuting each ``feature`` alone.

    All features share one permutation and one pass. Features that no tree splits on are not scored.
    """
    n_rows = test_df.count()
    feature_indices = sorted(
        {_NO_FEATURE}.union(*(tree.feature.tolist() for tree in model.trees))
    )
    variants_df = with_permuted_vectors(
        test_df.select(quote(key), LABEL, VECTOR), key, n_rows, seed
    ).selectExpr("*", f"explode({array(map(str, feature_indices))}) AS shuffled")
    permuted_sql = array(
        f"if(shuffled = {i}, donor[{i}], {VECTOR}[{i}])" for i in range(len(features))
    )
    scored_df = model.score(
        variants_df.selectExpr("shuffled", LABEL, f"{permuted_sql} AS {VECTOR}")
    )
    rounded_df = with_expressions(scored_df, {"raw_score": "round(raw_score, 9)"})
    auc_df = exact_auc(rounded_df, ["shuffled"], n_scores=n_rows * len(feature_indices))
    auc_by_feature = dict(auc_df.select("shuffled", "roc_auc").collect())

    base_auc = auc_by_feature.get(_NO_FEATURE)
    rows = []
    for index, name in enumerate(features):
        shuffled_auc = auc_by_feature.get(index, base_auc)
        rows.append(
            (
                name,
                n_rows,
                base_auc,
                shuffled_auc,
                None if base_auc is None else base_auc - shuffled_auc,
            )
        )
    return create_small_dataframe(test_df.sparkSession, rows, _SCHEMA)
