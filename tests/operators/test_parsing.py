import re
from itertools import product

from sigsieve.operators.frames import create_small_dataframe
from sigsieve.operators.parsing import validate_lines, parse_records
from tests.support.compare import assert_same_rows
from tests.support.frames import get_query_plan
from tests.support.odd_tables import EDGE_CASE_FIELDS

COLUMNS = ["label", "x", "y"]
NUMBER_PATTERN = re.compile(
    r" *(NaN|-?Inf|-?Infinity|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *"
)


def _reference_parse_line(line: str) -> tuple:
    fields = line.split(",")
    values = [
        float(field) if NUMBER_PATTERN.fullmatch(field) else None for field in fields
    ]
    has_invalid_field = any(
        field and value is None for field, value in zip(fields, values)
    )
    return (line, *[*values, None, None][:3], len(fields) != 3 or has_invalid_field)


def test_parse_records_matches_reference_parser_on_all_short_fields(spark):
    # Deliberately malformed input: every string of up to five of these characters, plus synthetic edge cases.
    fields = [
        "".join(chars) for size in range(6) for chars in product("1.e-+ f", repeat=size)
    ]
    lines = [f"0,{field},2" for field in fields]
    lines += [f"{first},{last}" for first, last in product(EDGE_CASE_FIELDS, repeat=2)]
    lines += [f"1,2,{last}" for last in EDGE_CASE_FIELDS] + ["1,2,3,4,x"]
    lines_df = create_small_dataframe(
        spark, [(line, line) for line in lines], "original string, line string"
    )
    assert_same_rows(
        parse_records(lines_df, COLUMNS), map(_reference_parse_line, lines), tolerance=0
    )


def test_validate_lines_reports_first_failed_check(spark):
    cases = [
        (None, "blank"),
        ("  ", "blank"),
        ("x,", "too_few_fields"),
        ("1,2,3,", "too_many_fields"),
        ("1,,nan", "not_a_number"),
        ("1, ,3", "not_a_number"),
        ("NaN,,3", "missing_value"),
        ("2,Inf,3", "not_finite"),
        ("0.5,2,3", "bad_label"),
        ("-0, 2e0 ,.3", "ok"),
    ]
    lines_df = create_small_dataframe(
        spark, [case[:1] for case in cases], "line string"
    )
    assert_same_rows(validate_lines(lines_df, COLUMNS).select("line", "verdict"), cases)


def test_filtering_records_does_not_reparse_lines(spark):
    parsed_df = parse_records(spark.range(3).selectExpr("string(id) AS line"), COLUMNS)
    assert get_query_plan(parsed_df.where("label = 1 AND x > y")).count("split(") == 1
