"""Feature correlations and permutation importance for the saved GBT model."""

from pyspark.sql import DataFrame, SparkSession

from sigsieve.defaults import FEATURES, LABEL
from sigsieve.models.catalog import Catalog
from sigsieve.models.importance import permutation_importances
from sigsieve.operators.correlation import compute_correlations
from sigsieve.operators.features import filter_valid_vectors
from sigsieve.plans import duckdb_sql as sql
from sigsieve.sources.tables import read_table


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations for signal, background and all events."""
    population_filters = {
        "signal": f"{LABEL} = 1",
        "background": f"{LABEL} = 0",
        "all": "true",
    }
    events_df = read_table(spark, data_dir, "collisions", spread=True)
    return compute_correlations(events_df, FEATURES, population_filters)


FEATURE_CORRELATION_SQL = f"""
    WITH pairs AS (
        SELECT * FROM (VALUES ('signal'), ('background'), ('all')) populations(population),
             range(1, 29) firsts(i), range(1, 29) seconds(j)
        WHERE i < j),
    members AS (
        SELECT unnest(['all', CASE label WHEN 1 THEN 'signal' WHEN 0 THEN 'background' END])
                   AS population, {sql.FEATURE_LIST} AS x
        FROM collisions),
    points AS (
        SELECT population, i, j, x[i] AS a, x[j] AS b FROM members JOIN pairs USING (population)
        WHERE isfinite(a) AND isfinite(b))
    SELECT population, 'f' || i AS feature_a, 'f' || j AS feature_b, count(a) AS n_rows,
           if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
    FROM pairs LEFT JOIN points USING (population, i, j) GROUP BY population, i, j"""


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the saved GBT model's test AUC when each feature is permuted in turn."""
    model = Catalog.open(spark, data_dir).load("gbt_model").classifier
    test_df = filter_valid_vectors(read_table(spark, data_dir, "test_vectors"))
    return permutation_importances(test_df, model, "row_id")
