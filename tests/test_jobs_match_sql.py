"""Check that every job with a DuckDB reference query returns the same rows as that query."""

import json

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tastekin.jobs import JOBS
from tests.support import assert_same_rows, executed_plan, run_sql, get_job_sql


def assert_native_plan(df):
    """Assert that a staged or final plan has no cross joins, nested loop joins or Python UDFs."""
    plan = executed_plan(df)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
        "MapInArrow",
    ):
        assert forbidden_operator not in plan


@pytest.mark.parametrize("name", [name for name in JOBS if get_job_sql(name)])
def test_job_matches_reference_sql(spark, small_data, monkeypatch, concurrently, name):
    def spy_write(df):
        assert_native_plan(df)
        return original_write.fget(df)

    def run(name):
        result_df = JOBS[name](spark, small_data)
        return result_df, result_df.collect()

    original_write = DataFrame.write
    monkeypatch.setattr(DataFrame, "write", property(spy_write))
    result_df, rows = concurrently(run)
    columns, expected = run_sql(small_data, get_job_sql(name))

    assert expected
    assert result_df.columns == list(columns)
    assert_same_rows(rows, expected)
    assert_native_plan(result_df)
