"""Every query with a DuckDB statement of its answer agrees with it on the sf0.01 tables."""

import pytest

from compare import diff, duckdb_answer
from paylake import tasks
from paylake.plans.oracle import oracle_statements

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, sf001, name):
    cols, expected = duckdb_answer(sf001, STATEMENTS[name])
    got = [r.asDict() for r in getattr(tasks, name)(spark, sf001).collect()]
    missing, extra = diff(got, expected, cols)
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_odd_rows(spark, data_root, name):
    """The same agreement on the small tables with nulls, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    cols, expected = duckdb_answer(odd, STATEMENTS[name])
    got = [r.asDict() for r in getattr(tasks, name)(spark, odd).collect()]
    missing, extra = diff(got, expected, cols)
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])


def test_odd_employee_ids_are_dense(spark, data_root):
    rows = tasks.dim_employees(spark, f"{data_root}/odd").collect()
    assert sorted(r["employee_id"] for r in rows) == list(range(1, len(rows) + 1))
