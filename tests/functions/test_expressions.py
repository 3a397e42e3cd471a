from math import inf, log, nan

import pytest

from sigsieve.functions import numeric, sql, vectors
from sigsieve.functions.hashing import hash_bucket
from sigsieve.operators.frames import create_small_dataframe
from tests.support.brute_force import md5_bucket
from tests.support.compare import assert_same_rows


def _assert_expression_results(
    spark, expression: str, input_type: str, cases: list[tuple]
) -> None:
    input_df = create_small_dataframe(
        spark, [case[:1] for case in cases], f"x {input_type}"
    )
    assert_same_rows(input_df.selectExpr("x", f"{expression} AS y"), cases)


def test_sql_literals_round_trip(spark):
    strings = ["", "it's", "a\\b\\", "${spark.app.name}", "tab\t%_", "größe 😀"]
    numbers = [0.1, -0.0, 5e-324, 1.7976931348623157e308, inf, -inf, nan]
    row = (
        spark.range(1)
        .selectExpr(*map(sql.string, strings), *map(sql.double, numbers))
        .first()
    )
    assert list(map(repr, row)) == list(map(repr, strings + numbers))


def test_quote_escapes_special_characters_in_column_names(spark):
    name = "a.b `c` select"
    assert spark.range(7, 8).toDF(name).selectExpr(sql.quote(name)).first()[0] == 7


def test_sum_terms_handles_thousands_of_terms(spark):
    assert spark.range(1, 2).selectExpr(sql.sum_terms(["id"] * 2000)).first()[0] == 2000


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            numeric.is_finite("x"),
            [(1e308, True), (nan, False), (-inf, False), (None, None)],
        ),
        (
            numeric.zero_non_finite("x"),
            [(nan, 0.0), (inf, 0.0), (-99.0, -99.0), (None, None)],
        ),
        (
            numeric.sanitize("x"),
            [(nan, 0.0), (-inf, 0.0), (10.5, 10.0), (-999.0, -10.0)],
        ),
        (numeric.sanitize("x", 1.0), [(None, None), (1.0, 1.0), (2.0, 1.0)]),
        (
            numeric.truncate_to_int("x"),
            [(-0.9, 0), (2147483647.5, 2**31 - 1), (2.0**31, None)],
        ),
        (
            numeric.truncate_to_int("x"),
            [(-2147483648.5, -(2**31)), (nan, None), (-inf, None)],
        ),
        (numeric.sigmoid("x"), [(0.0, 0.5), (-1000.0, 0.0), (1000.0, 1.0)]),
        (numeric.log_loss("1", "x"), [(0.0, log(2)), (1000.0, 0.0), (-1000.0, 1000.0)]),
        (
            numeric.unit_interval_bin("x", 10),
            [(0.0, 0), (0.1, 1), (0.999, 9), (1.0, 9)],
        ),
    ],
)
def test_numeric_expressions_handle_edge_cases(spark, expression, cases):
    _assert_expression_results(spark, expression, "double", cases)


def test_is_complete_requires_expected_length_and_finite_elements(spark):
    invalid_vectors = [None, [], [1.0], [1.0, 2.0, 3.0], [None, None]]
    invalid_vectors += [[1.0, value] for value in (None, nan, inf, -inf)]
    cases = [([1.0, -1e308], True), *((vector, False) for vector in invalid_vectors)]
    _assert_expression_results(
        spark, f"coalesce({vectors.is_complete('x', 2)}, false)", "array<double>", cases
    )


def test_hash_bucket_matches_python_reference(spark):
    keys = [0, -1, 17, 2**63 - 1, -(2**63)]
    cases = [(key, md5_bucket(f"42-{key}", 100)) for key in keys]
    _assert_expression_results(spark, hash_bucket("x", "42-", 100), "bigint", cases)
