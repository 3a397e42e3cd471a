"""Summarise the cross-validation scores of a grid search.

The scores have the columns family, num_trees, max_depth, fold, label and raw_score.
"""

from pyspark.sql import DataFrame

from sigsieve.functions.sql import over
from sigsieve.operators.frames import aggregate
from sigsieve.operators.metrics import AUC_DECIMALS
from sigsieve.operators.roc import exact_auc

CANDIDATE_KEY = ("family", "num_trees", "max_depth")


def compute_fold_aucs(scores: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and exact ``fold_auc`` per candidate and fold. Folds are never pooled."""
    return exact_auc(scores, [*CANDIDATE_KEY, "fold"]).selectExpr(
        *CANDIDATE_KEY,
        "fold",
        "n_positive + n_negative AS n_rows",
        "roc_auc AS fold_auc",
    )


def with_candidate_stats(fold_aucs: DataFrame) -> DataFrame:
    """Add the unweighted mean and population stddev of each candidate's non-null fold AUCs."""
    return fold_aucs.selectExpr(
        "*",
        f"avg(fold_auc) {over(CANDIDATE_KEY)} AS mean_auc",
        f"stddev_pop(fold_auc) {over(CANDIDATE_KEY)} AS std_auc",
    )


def select_best_candidates(fold_aucs: DataFrame) -> DataFrame:
    """Select the candidate with the highest mean AUC per family; ties go to the smaller model.

    Folds with a null AUC are excluded, as are candidates with no remaining folds.
    """
    candidates = aggregate(
        fold_aucs.where("fold_auc IS NOT NULL"),
        CANDIDATE_KEY,
        mean_auc="avg(fold_auc)",
        n_folds="int(count(*))",
    )
    rank_window = over(
        ["family"], f"round(mean_auc, {AUC_DECIMALS}) DESC, num_trees, max_depth"
    )
    ranked = candidates.selectExpr(
        "*",
        f"int(count(*) {over(['family'])}) AS n_candidates",
        f"lead(mean_auc) {rank_window} AS runner_up_auc",
        f"row_number() {rank_window} AS place",
    )
    return ranked.where("place = 1").drop("place")
