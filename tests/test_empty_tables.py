"""Tests that every job runs on empty input tables, as on a fresh installation."""

import pytest

from flowtide.queries import discover_queries
from tests.support import collect_sorted_rows, write_tables

# Jobs that return one row per report, measure or feature, regardless of the input data.
FIXED_ROW_COUNTS = {
    "run_hourly_reports": 9,
    "run_nightly_reports": 16,
    "usage_profile": 11,
    "usage_correlations": 169,
    "boosted_feature_importance": 17,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    feature_flag = {"option_key": "analytics.beta_features", "option_value": "true"}
    return write_tables(tmp_path_factory.mktemp("empty"), product_option=[feature_flag])


@pytest.mark.parametrize("name", discover_queries())
def test_job_runs_on_empty_tables(spark, empty_dir, side_by_side, name):
    rows = side_by_side(
        lambda job_name: collect_sorted_rows(
            discover_queries()[job_name](spark, empty_dir)
        )
    )
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
