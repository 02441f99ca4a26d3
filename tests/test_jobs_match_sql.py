"""Compare each job that has a SQL equivalent with its reference query."""

import pytest

from tests.helpers import (
    JOBS,
    SQL_STATEMENTS,
    assert_same_rows,
    force_blocked_execution,
    get_physical_plan,
    query,
)

pytestmark = pytest.mark.parametrize("name", SQL_STATEMENTS)


def check(spark, job_name, data_dir):
    result_df = JOBS[job_name](spark, data_dir)
    plan = get_physical_plan(result_df)
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert expensive_operator not in plan
    assert_same_rows(result_df, query(data_dir, SQL_STATEMENTS[job_name]))


def test_matches_sql_on_sample_tables(spark, small_dir, name):
    check(spark, name, small_dir)


def test_matches_sql_on_edge_cases_without_broadcasts(spark, odd_dir, name):
    force_blocked_execution(spark)
    check(spark, name, odd_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)
