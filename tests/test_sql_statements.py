"""Each analysis against its SQL statement run in DuckDB over the same tables."""

import pytest

from compare import compare, duckdb_rows
from ledgerlens import jobs
from ledgerlens.plans.sql import available, sql_statement

# Analyses whose DuckDB statement needs a different input than the job reads.
NOT_JOBS = {"ingest_macro_series"}
NAMES = [n for n in available() if n not in NOT_JOBS]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_statement(spark, data_root, name):
    tables = f"{data_root}/sf0.01"
    cols, expected = duckdb_rows(sql_statement(name), tables)
    df = getattr(jobs, name)(spark, tables)
    problems = compare(df.collect(), df.columns, cols, expected, rel=1e-7, abs_tol=1e-7)
    assert not problems, problems


# A repeated macro month must fail the calendar join on the irregular copy.
FAIL_ON_IRREGULAR = {"volume_with_macro"}


@pytest.mark.parametrize("name", [n for n in NAMES if n not in FAIL_ON_IRREGULAR])
def test_matches_sql_statement_on_irregular_rows(spark, data_root, name):
    """The small irregular copy has nulls, repeated rows and repeated keys."""
    tables = data_root.rstrip("/") + "/odd"
    cols, expected = duckdb_rows(sql_statement(name), tables)
    df = getattr(jobs, name)(spark, tables)
    problems = compare(df.collect(), df.columns, cols, expected, rel=1e-7, abs_tol=1e-7)
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(FAIL_ON_IRREGULAR))
def test_repeated_macro_month_fails_the_calendar_join(spark, data_root, name):
    from ledgerlens.plans.macro import MacroDataError

    with pytest.raises(MacroDataError):
        getattr(jobs, name)(spark, data_root.rstrip("/") + "/odd").collect()
