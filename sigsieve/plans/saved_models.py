"""Inspect, apply and evaluate the saved models in a data directory's catalog."""

from pyspark.sql import DataFrame, SparkSession

from sigsieve.defaults import LABEL
from sigsieve.functions.confusion import CELLS
from sigsieve.jobs.export import score_export
from sigsieve.jobs.scoring import score_events
from sigsieve.models.catalog import Catalog
from sigsieve.models.evaluation import boosting_stages, rank_models
from sigsieve.models.scoring import LINEAR_FAMILIES, score_with_models
from sigsieve.operators.features import filter_complete_vectors, filter_binary_labels
from sigsieve.operators.frames import union_all
from sigsieve.plans import duckdb_sql as sql
from sigsieve.sources.tables import read_table, table_path
from sigsieve.sources.workspace import get_report_folder

_SCORABLE = f"test_vectors WHERE {sql.is_complete_vector('scaled_features')}"
_TEST_LEAVES = sql.leaf_values_sql(
    f"SELECT row_id AS id, scaled_features AS x FROM {_SCORABLE}"
)


def _read_scorable_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_vectors(
        read_table(spark, data_dir, "test_vectors", spread=True)
    )


def saved_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's effective parameters and whether its weights were saved."""
    catalog = Catalog.open(spark, data_dir)
    catalog.report_unreadable()
    return catalog.parameters()


SAVED_MODEL_PARAMS_SQL = """
    WITH readable AS MATERIALIZED (SELECT * FROM saved_models WHERE json_valid(metadata)),
    settings AS (
        SELECT readable.*, key AS param, is_set, type, value
        FROM readable, (VALUES (true, 'paramMap'), (false, 'defaultParamMap')) maps(is_set, name),
             json_each(metadata -> name)
        WHERE json_type(metadata -> name) = 'OBJECT')
    SELECT DISTINCT ON (model_name, param) model_name, param, is_set,
           if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), value::DOUBLE, NULL) AS number_value,
           if(type IN ('VARCHAR', 'BOOLEAN'), value ->> '$', NULL) AS text_value,
           CASE WHEN family IN ('lr', 'svc') THEN intercept IS NOT NULL AND coefficients IS NOT NULL
                WHEN family IN ('gbt', 'rf') THEN model_name IN (SELECT model_name FROM model_trees)
                ELSE false END AS has_weights
    FROM settings ORDER BY is_set DESC"""


def score_saved_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linear model's margin, probability and prediction per complete test row."""
    test_df = filter_complete_vectors(read_table(spark, data_dir, "test_vectors"))
    model_groups = Catalog.open(spark, data_dir).groups(LINEAR_FAMILIES)
    scored_df = union_all(score_with_models(test_df, models) for models in model_groups)
    return scored_df.select(
        "model_name", "row_id", LABEL, "margin", "prob_class1", "prediction"
    )


SCORE_SAVED_LINEAR_SQL = f"""
    SELECT model_name, row_id, label,
           intercept + list_sum(list_transform(coefficients, lambda c, i: c * scaled_features[i]))
               AS margin,
           if(family = 'lr', 1 / (1 + exp(-margin)), NULL) AS prob_class1,
           (margin > 0)::DOUBLE AS prediction
    FROM saved_models, (SELECT * FROM {_SCORABLE})
    WHERE family IN ('lr', 'svc') AND intercept IS NOT NULL AND coefficients IS NOT NULL"""


def score_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved random forest's votes, probability and prediction per complete test row."""
    forest = Catalog.open(spark, data_dir).load("rf_model").classifier
    return forest.score(_read_scorable_vectors(spark, data_dir)).selectExpr(
        "row_id", LABEL, "raw_score AS votes", "prob_class1", "prediction"
    )


SCORE_SAVED_FOREST_SQL = f"""
    SELECT row_id, label, sum(value) AS votes, avg(value) AS prob_class1,
           (prob_class1 > 0.5)::DOUBLE AS prediction
    FROM {_TEST_LEAVES} JOIN test_vectors ON id = row_id
    WHERE model_name = 'rf_model' GROUP BY row_id, label"""


def score_raw_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each event with the saved GBT model and its saved scaler, and write the results."""
    input_path = table_path(data_dir, "collisions")
    output_dir = get_report_folder(spark, data_dir, "score_raw_events", output)
    scored_df = score_events(spark, input_path, data_dir, output_dir)
    return scored_df.select("event_id", LABEL, "margin", "prob_class1", "prediction")


SCORE_RAW_EVENTS_SQL = sql.boosted_scores_sql("collisions", "event_id")


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank all loadable models on the same test set."""
    model_groups = Catalog.open(spark, data_dir).groups()
    ranked_df = rank_models(
        filter_binary_labels(_read_scorable_vectors(spark, data_dir)),
        *model_groups,
        decimals=9,
    )
    return ranked_df.select("model_name", "place", *CELLS, "accuracy", "roc_auc")


EVALUATE_SAVED_MODELS_SQL = f"""
    WITH loadable AS (
        SELECT model_name FROM saved_models
        WHERE family IN ('lr', 'svc') AND intercept IS NOT NULL AND coefficients IS NOT NULL
           OR family IN ('gbt', 'rf') AND model_name IN (SELECT model_name FROM model_trees)),
    margins AS (
        SELECT model_name, row_id, margin FROM ({SCORE_SAVED_LINEAR_SQL})
        UNION ALL
        SELECT model_name, id, if(family = 'rf', avg(value) - 0.5, sum(weight * value))
        FROM {_TEST_LEAVES} JOIN saved_models USING (model_name) GROUP BY model_name, family, id),
    scored AS (
        SELECT model_name, label, round(margin, 9) AS raw_score, (raw_score > 0)::INT AS prediction
        FROM margins JOIN test_vectors USING (row_id) WHERE label IN (0, 1))
    SELECT model_name, {sql.AUC_RANK},
           tn, fp, fn, tp, {sql.ACCURACY}, roc_auc
    FROM (SELECT model_name, {sql.CONFUSION_COUNTS}, {sql.rank_sum_auc()} AS roc_auc
          FROM loadable LEFT JOIN {sql.ranked_scores_sql("scored", "model_name")} USING (model_name)
          GROUP BY model_name)"""


def boosting_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test log loss and accuracy after each boosting iteration of the saved GBT models."""
    test_df = filter_binary_labels(_read_scorable_vectors(spark, data_dir))
    model_groups = Catalog.open(spark, data_dir).groups(["gbt"])
    return union_all(boosting_stages(test_df, models) for models in model_groups)


BOOSTING_STAGE_METRICS_SQL = f"""
    WITH stages AS (
        SELECT model_name, label, row_number() OVER so_far::INT AS n_trees,
               sum(weight * value) OVER so_far AS margin
        FROM {_TEST_LEAVES} JOIN saved_models USING (model_name) JOIN test_vectors ON id = row_id
        WHERE family = 'gbt' AND label IN (0, 1)
        WINDOW so_far AS (PARTITION BY model_name, id ORDER BY tree_no))
    SELECT model_name, n_trees, count(*) AS n_rows,
           avg(ln(1 + exp(if(label = 1, -2, 2) * margin))) AS log_loss,
           avg(((margin > 0) = (label = 1))::INT) AS accuracy
    FROM stages GROUP BY ALL"""


def job_score_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the test rows with the saved GBT model's predictions as flat CSV and read it back."""
    input_path = table_path(data_dir, "test_vectors")
    output_dir = get_report_folder(spark, data_dir, "job_score_export", output)
    return score_export(spark, input_path, data_dir, output_dir).rows


JOB_SCORE_EXPORT_SQL = f"""
    SELECT row_id, label, {sql.vector_columns_sql("scaled_features")}, (margin > 0)::DOUBLE AS prediction,
           1 / (1 + exp(-2 * margin)) AS prob_class1
    FROM test_vectors JOIN (
        SELECT id AS row_id, sum(weight * value) AS margin
        FROM {_TEST_LEAVES} WHERE model_name = 'gbt_model' GROUP BY id
    ) USING (row_id)"""
