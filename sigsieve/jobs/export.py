"""Score stored rows with a saved model, and export flat CSV for reporting tools."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from sigsieve.defaults import FEATURES, LABEL, VECTOR
from sigsieve.functions.sql import quote_all
from sigsieve.functions.vectors import is_complete
from sigsieve.models.saving import load_classifier
from sigsieve.operators.features import (
    columns_with_prefix,
    filter_complete_vectors,
    vector_to_columns,
)
from sigsieve.sources.csv_files import read_export, write_export
from sigsieve.sources.stores import read_vectors

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportReport:
    """Exported and unscorable row counts, plus the ``rows`` read back from the export."""

    n_exported: int
    n_unscorable: int
    rows: DataFrame


def export_columns(
    df: DataFrame,
    export: str,
    leading: Sequence[str] = (LABEL,),
    prefix: str = "f",
    single_file: bool = False,
) -> DataFrame:
    """Export the ``leading`` columns and those starting with ``prefix``, then read them back."""
    columns = dict.fromkeys([*leading, *columns_with_prefix(df, prefix)])
    selected_df = df.selectExpr(*quote_all(columns))
    write_export(selected_df, export, single_file)
    return read_export(df.sparkSession, export, selected_df.schema)


def score_export(
    spark: SparkSession,
    store: str,
    model_folder: str,
    export: str,
    model_name: str = "gbt_model",
    features: Sequence[str] = FEATURES,
    single_file: bool = False,
) -> ExportReport:
    """Score and export every row that has a complete vector, with one column per feature.

    The model is loaded first, so an incomplete model fails the job before any output is written.
    """
    model = load_classifier(spark, model_folder, model_name)
    observation = Observation()
    vectors_df = read_vectors(spark, store, spread=True).observe(
        observation,
        expr("count(*) AS n_rows"),
        expr(f"count_if({is_complete(VECTOR, len(features))}) AS n_complete"),
    )
    scored_df = model.score(filter_complete_vectors(vectors_df, len(features)))
    flat_df = vector_to_columns(
        scored_df.select(*quote_all(vectors_df.columns), "prediction", "prob_class1"),
        features,
    )
    write_export(flat_df, export, single_file)

    n_exported = observation.get["n_complete"]
    n_unscorable = observation.get["n_rows"] - n_exported
    logger.info(
        "Exported %d rows; %d more could not be scored", n_exported, n_unscorable
    )
    return ExportReport(
        n_exported, n_unscorable, read_export(spark, export, flat_df.schema)
    )
