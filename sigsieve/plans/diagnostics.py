"""Performance diagnostics for the logged models, aggregated for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from sigsieve.functions.confusion import CELLS
from sigsieve.operators import diagnostics, metrics
from sigsieve.operators.predictions import compare_models
from sigsieve.plans import duckdb_sql as sql
from sigsieve.sources.tables import read_table


def metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and exact AUC per model and run to find where a model underperforms."""
    keys = ["model_name", "run_id"]
    summary_df = metrics.evaluate(read_table(spark, data_dir, "model_scores"), keys)
    return summary_df.select(*keys, "n_rows", "n_positive", "accuracy", "roc_auc")


METRICS_BY_RUN_SQL = f"""
    WITH decided AS (SELECT * FROM model_scores WHERE {sql.HAS_BINARY_OUTCOME} AND {sql.IS_RANKABLE})
    SELECT model_name, run_id, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER (label = prediction) / count(*) AS accuracy,
           {sql.rank_sum_auc()} AS roc_auc
    FROM {sql.ranked_scores_sql("decided", "model_name, run_id")} GROUP BY model_name, run_id"""


def model_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare correct predictions and AUC for each pair of models on the events both scored."""
    return compare_models(read_table(spark, data_dir, "model_scores"))


MODEL_PAIR_COMPARISON_SQL = f"""
    WITH latest AS (
        SELECT DISTINCT ON (model_name, event_id) * FROM model_scores
        ORDER BY scored_at DESC, score_id DESC),
    kept AS (
        SELECT *, {sql.SCORE} AS score, prediction = label AS is_right
        FROM latest WHERE {sql.HAS_BINARY_OUTCOME} AND {sql.IS_RANKABLE}),
    shared AS (
        SELECT a.model_name AS model_a, b.model_name AS model_b, label,
               a.is_right AS a_right, b.is_right AS b_right,
               {sql.average_rank("a.model_name, b.model_name", "a.score")} AS rank_a,
               {sql.average_rank("a.model_name, b.model_name", "b.score")} AS rank_b
        FROM kept a JOIN kept b USING (event_id, label) WHERE a.model_name < b.model_name)
    SELECT model_a, model_b, count(*) AS n_events,
           count(*) FILTER (a_right AND b_right) AS both_right,
           count(*) FILTER (a_right AND NOT b_right) AS only_a_right,
           count(*) FILTER (b_right AND NOT a_right) AS only_b_right,
           {sql.rank_sum_auc("rank_a")} AS auc_a, {sql.rank_sum_auc("rank_b")} AS auc_b
    FROM shared GROUP BY model_a, model_b"""


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw features by how well each separates signal from background (univariate AUC)."""
    ranked_df = diagnostics.rank_features(read_table(spark, data_dir, "collisions"))
    return ranked_df.select("feature", "place", "n_positive", "n_negative", "roc_auc")


FEATURE_AUC_RANKING_SQL = f"""
    WITH cells AS (
        SELECT label, unnest(range(1, 29)) AS number, unnest({sql.FEATURE_LIST}) AS raw_score
        FROM collisions),
    areas AS (
        SELECT number, {sql.CLASS_COUNTS}, {sql.rank_sum_auc()} AS roc_auc
        FROM range(1, 29) features(number)
        LEFT JOIN {sql.ranked_scores_sql(f"cells WHERE {sql.IS_RANKABLE}", "number")} USING (number)
        GROUP BY number)
    SELECT 'f' || number AS feature,
           row_number() OVER (ORDER BY round(abs(roc_auc - 0.5), 12) DESC NULLS LAST, number)::INT
               AS place,
           n_positive, n_negative, roc_auc
    FROM areas"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy and F1 per model at probability thresholds of 5-95%."""
    sweep_df = metrics.sweep_thresholds(
        read_table(spark, data_dir, "model_scores"), ["model_name"]
    )
    return sweep_df.select(
        "model_name", "threshold_percent", *CELLS, "accuracy", "binary_f1"
    )


THRESHOLD_SWEEP_SQL = f"""
    WITH decided AS (
        SELECT model_name, label, percentage::INT AS threshold_percent,
               (probability > percentage / 100)::INT AS prediction
        FROM model_scores, range(5, 100, 5) thresholds(percentage) WHERE {sql.HAS_PROBABILITY})
    SELECT *, {sql.ACCURACY}, {sql.BINARY_F1}
    FROM (SELECT model_name, threshold_percent, {sql.CONFUSION_COUNTS} FROM decided GROUP BY ALL)"""


def probability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and the observed signal rate per model and 0.1-wide probability bin."""
    return metrics.bin_probabilities(
        read_table(spark, data_dir, "model_scores"), ["model_name"]
    )


PROBABILITY_BINS_SQL = f"""
    SELECT model_name, least(floor(10 * probability), 9)::INT AS bin, {sql.CLASS_COUNTS},
           avg(probability) AS mean_probability, avg(label) AS positive_share
    FROM model_scores WHERE {sql.HAS_PROBABILITY} GROUP BY ALL"""


def errors_by_feature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count misclassifications per model, feature and 0.5-wide bin of the feature's value."""
    return diagnostics.errors_by_range(
        read_table(spark, data_dir, "model_scores"),
        read_table(spark, data_dir, "collisions"),
    )


ERRORS_BY_FEATURE_RANGE_SQL = f"""
    WITH events AS (SELECT DISTINCT event_id, {sql.FEATURE_COLUMNS} FROM collisions),
    cells AS (
        SELECT model_name, label, prediction,
               unnest({sql.FEATURE_NAMES}) AS feature, unnest({sql.FEATURE_LIST}) AS x
        FROM model_scores LEFT JOIN events USING (event_id) WHERE {sql.HAS_BINARY_OUTCOME})
    SELECT model_name, feature, if(isfinite(x), floor(2 * {sql.cleaned("x")}), NULL)::INT AS bin,
           count(*) AS n_rows, count(*) FILTER (prediction > label) AS fp,
           count(*) FILTER (prediction < label) AS fn, avg(abs(prediction - label)) AS error_rate
    FROM cells GROUP BY ALL"""


def sampled_auc_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's AUC on 2% and 5% samples of the events with its AUC on all events."""
    scores_df = read_table(spark, data_dir, "model_scores")
    return diagnostics.auc_by_sample_percent(
        scores_df, ["model_name"], "event_id", percents=[2, 5]
    )


SAMPLED_AUC_ERROR_SQL = f"""
    WITH offered AS (
        SELECT *, unnest([2, 5, 100]) AS sample_percent,
               {sql.hash_bucket_sql("42-sample-", "event_id", 100)} AS bucket
        FROM model_scores WHERE {sql.IS_RANKABLE}),
    drawn AS (SELECT * FROM offered WHERE bucket < sample_percent),
    areas AS (
        SELECT model_name, sample_percent, count(label) AS n_rows,
               {sql.rank_sum_auc()} AS sample_auc
        FROM (SELECT DISTINCT model_name, sample_percent FROM offered)
        LEFT JOIN {sql.ranked_scores_sql("drawn", "model_name, sample_percent")}
        USING (model_name, sample_percent)
        GROUP BY ALL)
    SELECT *,
           max(sample_auc) FILTER (sample_percent = 100) OVER (PARTITION BY model_name) AS full_auc
    FROM areas"""
