from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import VectorAssembler

from sigsieve.operators import features
from sigsieve.operators.frames import create_small_dataframe
from tests.support.compare import assert_same_rows

FEATURE_NAMES = ["f2", "f10", "F3"]


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        (1.0, 2.0, 3),
        (0.0, 0.0, 0),
        (None, 1.0, 1),
        (1.0, nan, 1),
        (inf, -999.0, None),
    ]
    return create_small_dataframe(
        spark, [*rows, (-inf, 10.0, 7)], "f2 double, f10 double, F3 int"
    )


@pytest.mark.parametrize("policy", ["keep", "skip"])
def test_assemble_matches_mllib(records, policy):
    assembler = VectorAssembler(
        inputCols=FEATURE_NAMES, outputCol="features", handleInvalid=policy
    )
    expected = features.from_ml_vectors(
        assembler.transform(records), "features"
    ).collect()
    assert_same_rows(
        features.assemble(records, FEATURE_NAMES, policy).drop("is_valid"), expected
    )


def test_strict_assembly_fails_on_null_or_nan_but_not_on_infinity(records):
    with pytest.raises(PySparkException, match="null or NaN"):
        features.assemble(records, FEATURE_NAMES).count()
    assert features.assemble(records.where("f2 IS NOT NULL"), ["f2"]).count() == 5


def test_assemble_rejects_unknown_policy(records):
    with pytest.raises(ValueError, match="error, skip or keep"):
        features.assemble(records, FEATURE_NAMES, "drop")


def test_prefix_match_is_case_sensitive_and_preserves_column_order(records):
    assert features.columns_with_prefix(records, "f") == ["f2", "f10"]


def test_sanitize_columns_is_idempotent(records):
    sanitized_df = features.sanitize_columns(records, FEATURE_NAMES)
    assert sorted(row.n_changed for row in sanitized_df.collect()) == [0, 0, 0, 1, 1, 2]
    expected = [(*row[:-1], 0) for row in sanitized_df.collect()]
    assert_same_rows(features.sanitize_columns(sanitized_df, FEATURE_NAMES), expected)


def test_vector_to_columns_preserves_column_position(spark):
    df = create_small_dataframe(
        spark, [(1, [0.5], 2), (3, None, 4)], "a int, v array<double>, z int"
    )
    expanded_df = features.vector_to_columns(df, ["x", "y"], "v")
    assert expanded_df.columns == ["a", "x", "y", "z"]
    assert_same_rows(expanded_df, [(1, 0.5, None, 2), (3, None, None, 4)])
