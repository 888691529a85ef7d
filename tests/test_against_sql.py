"""Tests that each job with a companion SQL file matches the result of running that SQL in DuckDB."""

import inspect
from functools import partial
from pathlib import Path

import pytest

from flowtide.queries import discover_queries
from tests.support import assert_matches_sql

_CANDIDATE_SQL_FILES = (
    Path(inspect.getfile(job)).with_name(f"{n}.sql")
    for n, job in discover_queries().items()
)
SQL_FILES = {file.stem: file for file in _CANDIDATE_SQL_FILES if file.exists()}

parametrize_sql_queries = pytest.mark.parametrize("name", SQL_FILES)


def run_job(spark, data_dir: str, name: str):
    return discover_queries()[name](spark, data_dir).toArrow()


@parametrize_sql_queries
def test_matches_sql_on_standard_data(spark, data_dir, side_by_side, name):
    result = side_by_side(partial(run_job, spark, data_dir))
    assert_matches_sql(result, data_dir, SQL_FILES[name].read_text())


@parametrize_sql_queries
def test_matches_sql_on_edge_case_data_with_large_input_plans(
    spark, odd_dir, as_if_large, side_by_side, name
):
    result = side_by_side(partial(run_job, spark, odd_dir))
    assert_matches_sql(result, odd_dir, SQL_FILES[name].read_text())


@parametrize_sql_queries
def test_matches_sql_on_adversarial_data(spark, hostile_dir, side_by_side, name):
    result = side_by_side(partial(run_job, spark, hostile_dir))
    assert_matches_sql(result, hostile_dir, SQL_FILES[name].read_text())
