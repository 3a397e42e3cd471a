"""Check that every report with a reference SQL query matches that query's schema and rows."""

import inspect

import pytest

from sigsieve.plans.index import REPORTS
from tests.support.compare import assert_matches_sql

SQL_STATEMENTS = {
    name: statement
    for name, report in REPORTS.items()
    if (statement := getattr(inspect.getmodule(report), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_report_matches_reference_sql(spark, any_dir, name):
    assert_matches_sql(REPORTS[name](spark, any_dir), SQL_STATEMENTS[name], any_dir)
