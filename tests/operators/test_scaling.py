from math import nan

from pyspark.ml.feature import StandardScaler, VectorAssembler
from pytest import approx

from sigsieve.operators.features import from_ml_vectors
from sigsieve.operators.frames import create_small_dataframe
from sigsieve.operators.scaling import (
    Scaling,
    fit_population_scaling,
    fit_sample_scaling,
)
from tests.support.compare import assert_same_rows


def test_sample_scaling_matches_mllib(spark):
    feature_cols = ["wave", "square", "constant"]
    df = spark.range(100).selectExpr(
        "sin(id) wave", "double(id * id) square", "2D constant"
    )
    assembled_df = VectorAssembler(inputCols=feature_cols, outputCol="raw").transform(
        df
    )
    scaler = StandardScaler(inputCol="raw", outputCol="scaled_features", withMean=True)
    expected_df = from_ml_vectors(
        scaler.fit(assembled_df).transform(assembled_df).select("scaled_features")
    )
    scaled_df = fit_sample_scaling(df, feature_cols).scale_records(df, feature_cols)
    assert_same_rows(scaled_df, expected_df.collect())


def test_stddev_is_stable_under_large_offset_and_zero_for_constant_column(spark):
    df = spark.range(1000).selectExpr(
        "id % 7 / 8 AS x", "1e9 + x AS shifted", "0.1D AS flat"
    )
    base_std, shifted_std, constant_std = fit_sample_scaling(df, df.columns).stds
    assert shifted_std == approx(base_std) and constant_std == 0


def test_single_row_scales_to_zero(spark):
    df = create_small_dataframe(spark, [(5.0,)], "x double")
    assert_same_rows(fit_sample_scaling(df, ["x"]).scale_records(df, ["x"]), [([0.0],)])


def test_null_or_nan_feature_yields_null_vector(spark):
    df = create_small_dataframe(
        spark, [(3.0, 1.0), (3.0, nan), (None, 1.0)], "x double, y double"
    )
    scaled_df = Scaling((1.0, 0.0), (2.0, 0.0)).scale_records(df, ["x", "y"])
    assert_same_rows(scaled_df, [([1.0, 0.0],), (None,), (None,)])


def test_population_scaling_uses_unit_stddev_for_constant_feature(spark):
    vectors_df = create_small_dataframe(
        spark, [([0.0, 7.0],), ([4.0, 7.0],)], "scaled_features array<double>"
    )
    assert fit_population_scaling(vectors_df) == Scaling((2.0, 7.0), (2.0, 1.0))
    assert fit_population_scaling(vectors_df.limit(0)) is None
