"""ML pipelines that combine vector assembly, scaling and a classifier to score raw records."""

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from sigsieve.defaults import FEATURES, VECTOR
from sigsieve.functions.sql import quote_all
from sigsieve.models.training import build_training_set
from sigsieve.operators.features import assemble
from sigsieve.sources.workspace import enable_checkpoints


def fit_pipeline(
    valid_df: DataFrame, estimator: Estimator, features: Sequence[str] = FEATURES
) -> PipelineModel:
    """Fit the scaler and then the estimator on valid records, returning one ``PipelineModel``."""
    scaler = StandardScaler(
        inputCol="features", outputCol="standardised", withMean=True
    )
    enable_checkpoints(valid_df.sparkSession)
    with build_training_set(
        assemble(valid_df, features, "keep", VECTOR)
    ).shared() as training:
        instances = training.instances_for(estimator)
        scaler_model = scaler.fit(instances)
        scaled_df = scaler_model.transform(instances)
        classifier = estimator.fit(scaled_df, {estimator.featuresCol: "standardised"})
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return PipelineModel([assembler, scaler_model, classifier])


def add_probability(
    records: DataFrame, pipeline_model: PipelineModel, output: str
) -> DataFrame:
    """Add the pipeline's predicted probability of class 1. All features must be finite."""
    probability = vector_to_array("probability")[1].alias(output)
    return pipeline_model.transform(records).select(
        *quote_all(records.columns), probability
    )
