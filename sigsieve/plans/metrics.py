"""Evaluation metrics for the models in the prediction log and for grid search candidates."""

from pyspark.sql import DataFrame, SparkSession

from sigsieve.defaults import LABEL
from sigsieve.operators import folds, metrics, roc
from sigsieve.operators.predictions import get_top_scored_events
from sigsieve.operators.ranking import with_average_ranks
from sigsieve.plans import duckdb_sql as sql
from sigsieve.sources.tables import read_table

BY_MODEL = ("model_name",)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts grouped and sorted by model, label and prediction, even if non-binary."""
    counts_df = metrics.count_outcomes(
        read_table(spark, data_dir, "model_scores"), BY_MODEL
    )
    return counts_df.orderBy(*BY_MODEL, LABEL, "prediction")


CONFUSION_MATRIX_SQL = """
    SELECT model_name, label, prediction, count(*) AS n_rows FROM model_scores GROUP BY ALL"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted precision, recall and F1, and positive-class F1 per model."""
    return metrics.threshold_metrics(
        read_table(spark, data_dir, "model_scores"), BY_MODEL
    )


BINARY_METRICS_SQL = f"""
    SELECT *, {sql.ACCURACY}, {sql.WEIGHTED_METRICS}, {sql.BINARY_F1}
    FROM (SELECT model_name, {sql.CONFUSION_COUNTS}
          FROM model_scores WHERE {sql.HAS_BINARY_OUTCOME} GROUP BY model_name)"""


def auc_roc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC over all its logged scores, counting ties as 0.5."""
    return roc.exact_auc(read_table(spark, data_dir, "model_scores"), BY_MODEL)


AUC_ROC_EXACT_SQL = f"""
    SELECT model_name, {sql.CLASS_COUNTS}, {sql.rank_sum_auc()} AS roc_auc
    FROM {sql.ranked_scores_sql(f"model_scores WHERE {sql.IS_RANKABLE}", "model_name")} GROUP BY model_name"""


def auc_roc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC to within 0.001 from score bins, without shuffling rows."""
    return roc.binned_auc(read_table(spark, data_dir, "model_scores"), BY_MODEL)


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged scores within each model, assigning tied scores their average rank."""
    ranked_df = with_average_ranks(
        read_table(spark, data_dir, "model_scores"), BY_MODEL, "raw_score"
    )
    return ranked_df.select("score_id", "model_name", "score", "avg_rank")


AVERAGE_RANK_SQL = f"""
    SELECT score_id, model_name, score, avg_rank
    FROM {sql.ranked_scores_sql("model_scores WHERE raw_score IS NOT NULL", "model_name")}"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct score."""
    return roc.roc_points(read_table(spark, data_dir, "model_scores"), BY_MODEL)


ROC_CURVE_SQL = f"""
    SELECT DISTINCT model_name, threshold,
           count(*) FILTER (label = 1) OVER at_or_above AS tp,
           count(*) FILTER (label = 0) OVER at_or_above AS fp,
           tp / nullif(count(*) FILTER (label = 1) OVER (PARTITION BY model_name), 0) AS tpr,
           fp / nullif(count(*) FILTER (label = 0) OVER (PARTITION BY model_name), 0) AS fpr
    FROM (SELECT *, {sql.SCORE} AS threshold FROM model_scores WHERE {sql.IS_RANKABLE})
    WINDOW at_or_above AS (PARTITION BY model_name ORDER BY threshold DESC)"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all logged models by exact AUC and report their accuracy and class-weighted metrics."""
    summary_df = metrics.evaluate(read_table(spark, data_dir, "model_scores"), BY_MODEL)
    return metrics.rank_by_auc(summary_df).select(
        *BY_MODEL, "place", "n_rows", *metrics.SUMMARY_METRICS
    )


MODEL_LEADERBOARD_SQL = f"""
    WITH decided AS (SELECT * FROM model_scores WHERE {sql.HAS_BINARY_OUTCOME} AND {sql.IS_RANKABLE})
    SELECT model_name, {sql.AUC_RANK},
           n_rows, roc_auc, {sql.ACCURACY}, weighted_f1, weighted_precision, weighted_recall
    FROM (SELECT model_name, count(*) AS n_rows, {sql.CONFUSION_COUNTS}, {sql.WEIGHTED_METRICS},
                 {sql.rank_sum_auc()} AS roc_auc
          FROM {sql.ranked_scores_sql("decided", "model_name")} GROUP BY model_name)"""


def top_scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring (most signal-like) events per model for inspection."""
    top_events_df = get_top_scored_events(
        read_table(spark, data_dir, "model_scores"), limit=10
    )
    return top_events_df.select("model_name", "place", "event_id", "raw_score", LABEL)


TOP_SCORED_EVENTS_SQL = """
    WITH best AS (
        SELECT DISTINCT ON (model_name, event_id) * FROM model_scores WHERE isfinite(raw_score)
        ORDER BY raw_score DESC, score_id)
    SELECT model_name,
           row_number() OVER (PARTITION BY model_name ORDER BY raw_score DESC, event_id)::INT
               AS place,
           event_id, raw_score, label
    FROM best QUALIFY place <= 10"""


def cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid candidate's AUC per held-out fold, with its mean and standard deviation."""
    return folds.with_candidate_stats(
        folds.compute_fold_aucs(read_table(spark, data_dir, "fold_scores"))
    )


CV_RESULTS_SQL = f"""
    WITH scored AS (SELECT * FROM fold_scores WHERE {sql.IS_RANKABLE})
    SELECT *, avg(fold_auc) OVER candidate AS mean_auc,
           stddev_pop(fold_auc) OVER candidate AS std_auc
    FROM (SELECT family, num_trees, max_depth, fold, count(*) AS n_rows,
                 {sql.rank_sum_auc()} AS fold_auc
          FROM {sql.ranked_scores_sql("scored", "family, num_trees, max_depth, fold")} GROUP BY ALL)
    WINDOW candidate AS (PARTITION BY family, num_trees, max_depth)"""


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters for each model family, with the runner-up's AUC."""
    return folds.select_best_candidates(
        folds.compute_fold_aucs(read_table(spark, data_dir, "fold_scores"))
    )


BEST_PARAMS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY family)::INT AS n_candidates,
           lead(mean_auc) OVER best_first AS runner_up_auc
    FROM (SELECT family, num_trees, max_depth, avg(fold_auc) AS mean_auc, count(*)::INT AS n_folds
          FROM ({CV_RESULTS_SQL}) WHERE fold_auc IS NOT NULL GROUP BY ALL)
    WINDOW best_first AS (
        PARTITION BY family ORDER BY round(mean_auc, 12) DESC, num_trees, max_depth)
    QUALIFY row_number() OVER best_first = 1"""
