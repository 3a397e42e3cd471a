"""Score raw events from Parquet or CSV using a saved model and its feature scaling."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, struct

from sigsieve.defaults import FEATURES, LABEL, VECTOR
from sigsieve.functions.confusion import is_binary
from sigsieve.functions.sql import quote_all
from sigsieve.models.saving import load_saved_model
from sigsieve.operators.parsing import parse_records
from sigsieve.sources.csv_files import read_export, read_lines, write_export
from sigsieve.sources.stores import read_store, materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringReport:
    """Exported rows, with counts of total, unlabelled (not 0 or 1) and unscorable records."""

    n_records: int
    n_unlabelled: int
    n_unscorable: int
    rows: DataFrame


def score_events(
    spark: SparkSession,
    store: str,
    data_dir: str,
    output: str,
    model_name: str = "gbt_model",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Write every row with its features replaced by scores, and return the written rows.

    Features are scaled as they were in training. Rows with a non-finite feature get null scores.
    Fails before writing anything if the model's weights or scaling are missing.
    """
    model = load_saved_model(spark, data_dir, model_name)
    scored_df = model.score_records(read_store(spark, store, spread=True), features)
    return materialize(scored_df.drop(VECTOR, "raw_score"), output)


def score_csv_files(
    spark: SparkSession,
    source: str,
    model_folder: str,
    export_path: str,
    model_name: str = "gbt_model",
    features: Sequence[str] = FEATURES,
    with_ids: bool = False,
    single_file: bool = True,
) -> ScoringReport:
    """Export every input record with its unscaled features and scores to a single CSV file.

    Labels are not used for scoring and may be missing. Records with a non-finite feature get null
    scores. The input is read once, with no shuffle. If ``single_file`` is false, each task writes
    its own part file directly to ``export_path``, which avoids merging the files.
    """
    model = load_saved_model(spark, model_folder, model_name)
    records_df = parse_records(read_lines(spark, source, with_ids), [LABEL, *features])
    scored_df = model.score_records(
        records_df.withColumn("raw", struct(quote_all(features))), features
    )
    export_df = scored_df.select("line_id", LABEL, "raw.*", "prediction", "prob_class1")
    observation = Observation()
    count_exprs = (
        "count(*) AS n_records",
        f"count(*) - count_if({is_binary(LABEL)}) AS n_unlabelled",
        "count(*) - count(prediction) AS n_unscorable",
    )
    write_export(
        export_df.observe(observation, *map(expr, count_exprs)),
        export_path,
        single_file,
    )
    logger.info(
        "Exported %(n_records)d records; %(n_unlabelled)d have no label of 0 or 1,"
        " and %(n_unscorable)d could not be scored",
        observation.get,
    )
    return ScoringReport(
        **observation.get, rows=read_export(spark, export_path, export_df.schema)
    )
