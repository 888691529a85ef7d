"""Tests that physical plans scale to large tables: shuffles, broadcasts, pruning and pushdown."""

import re

import pytest

from flowtide.functions.epoch import HOUR_MS
from flowtide.operators.forecasting import predict_additive
from flowtide.plans.catalog import NIGHTLY_REPORTS, REPORTS
from flowtide.queries import discover_queries
from flowtide.reports.frames import prepare_report_fits
from flowtide.reports.inputs import (
    ReportInputs,
    group_by_scan,
    hourly_table,
    get_report_points,
)
from flowtide.runtime import create_literal_df
from flowtide.settings import Settings
from flowtide.sources import schemas
from flowtide.sources.tables import read_table, stream_table
from flowtide.streaming.live_tables import UsersPerLocation
from tests.support import (
    make_attribute_row,
    flow,
    make_flows_df,
    make_df,
    collect_sorted_rows,
)

# Only the hot-key table may be broadcast at any scale, because its row count is bounded.
HOT_KEY_COLUMNS = ["_key", "_fact_salts", "_lookup_salts"]

# Jobs whose result plan retains its full lineage back to the source scan.
LAZY_JOBS = [
    "approx_flow_quantiles",
    "approx_users_per_source",
    "arima_fitted_values",
    "arima_order_search",
    "attribute_join_audit",
    "autocorrelation",
    "duplicate_hour_check",
    "enrich_datapoints",
    "evaluation_chart_frame",
    "mask_outliers",
    "metric_peaks_by_day",
    "partial_autocorrelation",
    "score_past_forecasts",
    "score_trend",
    "stationarity_by_level",
    "stationarity_test",
    "target_role_counts",
    "time_coverage",
    "top_targets_per_source",
    "trend_season_backtest",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def live_users(spark, tmp_path) -> UsersPerLocation:
    attributes_df = make_df(
        spark, [make_attribute_row(1, location="a")], schemas.ATTRIBUTE
    )
    return UsersPerLocation(spark, str(tmp_path / "users"), attributes_df)


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_avoids_unscalable_operators_and_unbounded_broadcasts(
    spark, data_dir, as_if_large, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, data_dir))
    assert not re.search(
        "SinglePartition|NestedLoop|CartesianProduct|BatchEvalPython", plan
    )
    broadcasts = re.findall(r"BroadcastExchange\nInput \[\d+\]: (.*)", plan)
    assert len(broadcasts) == parse_plan_operators(plan).count("BroadcastExchange")
    assert all(
        re.findall(r"(\w+)#", columns) == HOT_KEY_COLUMNS for columns in broadcasts
    )
    assert parse_plan_operators(plan).count("ArrowEvalPython") <= 1 + (
        name == "arima_fitted_values"
    )


def test_report_prunes_scan_and_fitting_adds_one_shuffle(spark, data_dir, plan_of):
    report = REPORTS["tracked_bandwidth_per_app"]
    settings = Settings(cut_off=123)
    inputs = ReportInputs(read_table(spark, data_dir, "datapoint"))
    points_df = get_report_points(report, hourly_table([report], inputs, settings))
    fits_df = prepare_report_fits(report, points_df, settings)
    plan = plan_of(predict_additive(fits_df, report.keys, report.model))

    scanned_columns = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1])
    assert scanned_columns == [
        "time_stamp",
        "source",
        "application",
        "byte_count",
        "app_rsp_time",
    ]
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    for condition in (
        "In(application",
        "Not(EqualTo(app_rsp_time,0))",
        "LessThan(time_stamp,123)",
    ):
        assert condition in pushed_filters
    assert (
        parse_plan_operators(plan).count("Exchange"),
        parse_plan_operators(plan).count("ArrowEvalPython"),
    ) == (2, 1)
    # Expect one sort by time and one by value. A sort inlined into a per-point filter is quadratic.
    assert plan.count("sort_array(") == 2


def test_filters_are_pushed_down_through_salted_join(
    spark, data_dir, as_if_large, plan_of
):
    input_dfs = (
        read_table(spark, data_dir, name) for name in ("datapoint", "target_attribute")
    )
    reports = [REPORTS["daily_bandwidth_per_location"]]
    plan = plan_of(hourly_table(reports, ReportInputs(*input_dfs), Settings()))
    assert "_fact_salt" in plan
    assert re.search(
        r"PushedFilters: .*EqualTo\(app_rsp_time,0\).*In\(application", plan
    )


def test_flows_are_filtered_to_requested_locations_before_aggregation(spark, data_dir):
    input_dfs = (
        read_table(spark, data_dir, name) for name in ("datapoint", "target_attribute")
    )
    requested_df = create_literal_df(spark, [("Remote Access",)], "location string")
    reports = [REPORTS["hourly_bandwidth_per_location"]]
    hourly_df = hourly_table(
        reports, ReportInputs(*input_dfs), Settings(), requested_df
    )
    plan = hourly_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.match(
        r"Aggregate .*\n.*Project .*\n.*Join Inner, \(target_attribute_id", plan
    )
    assert collect_sorted_rows(hourly_df.select("location").distinct()) == [
        ("Remote Access",)
    ]


@pytest.mark.parametrize("subjects", [["users"], ["apps", "users", "bandwidth"]])
def test_distinct_counts_shuffle_flows_once(spark, data_dir, plan_of, subjects):
    reports = [REPORTS[f"hourly_{subject}_per_source"] for subject in subjects]
    inputs = ReportInputs(read_table(spark, data_dir, "datapoint"))
    operators = parse_plan_operators(plan_of(hourly_table(reports, inputs, Settings())))
    assert (operators.count("Exchange"), operators.count("Expand")) == (1, 0)


def test_duplicate_check_does_not_shuffle_wide_rows(spark, data_dir, plan_of):
    plan = plan_of(discover_queries()["duplicate_hour_check"](spark, data_dir))
    widths = [int(width) for width in re.findall(r"Exchange\nInput \[(\d+)\]", plan)]
    assert len(widths) == 2 and max(widths) <= 8
    assert not re.search(r"Exchange\nInput .*user_data", plan)


def test_last_points_limit_is_applied_before_series_shuffle(spark, data_dir, plan_of):
    report = REPORTS["next48_users_per_app"]
    flows_df = read_table(spark, data_dir, "datapoint")
    points_df = get_report_points(
        report, hourly_table([report], ReportInputs(flows_df), Settings())
    )
    assert "row_number(), 90, Partial" in plan_of(
        prepare_report_fits(report, points_df, Settings())
    )


def test_refresh_does_not_reshuffle_fully_aggregated_state(spark, live_users, plan_of):
    for day in range(2):
        live_users.apply(
            make_flows_df(spark, [flow(24 * day, target_attribute_id=1)]), day
        )
    counts_df, _ = live_users.refresh(live_users.state.segments())
    plan = plan_of(counts_df)
    assert parse_plan_operators(plan).count("Exchange") == 1
    assert not re.search(r"Exchange\nInput .*target_address", plan)


def test_large_batch_is_aggregated_and_partitioned_in_one_shuffle(
    spark, live_users, plan_of, monkeypatch
):
    staged_plans = []
    original_stage = live_users.state.stage

    def stage_spy(df, **labels):
        staged_plans.append(parse_plan_operators(plan_of(df)))
        return original_stage(df, **labels)

    monkeypatch.setattr(live_users.state, "stage", stage_spy)
    n_rows = 150_000 * spark.sparkContext.defaultParallelism
    flows_df = spark.range(n_rows).selectExpr(
        f"id % 72 * {HOUR_MS} AS time_stamp",
        "string(id) AS target_address",
        "1L AS target_attribute_id",
    )
    live_users.apply(flows_df, 0)
    assert [operators.count("Exchange") for operators in staged_plans] == [1]
    counts_df = live_users.result.read()
    assert collect_sorted_rows(counts_df.selectExpr("count(*)", "sum(user_count)")) == [
        (72, n_rows)
    ]


def test_live_users_stream_is_pruned_to_three_columns(
    spark, data_dir, live_users, monkeypatch, capsys
):
    monkeypatch.setattr(live_users, "apply", lambda *_: None)
    query = live_users.follow(stream_table(spark, data_dir, "datapoint"))
    query.awaitTermination()
    query.explain()
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: (.*)", capsys.readouterr().out)[1]
    )
    assert scanned_columns == ["time_stamp", "target_address", "target_attribute_id"]


def test_nightly_reports_share_four_scans():
    assert sorted(map(len, group_by_scan(NIGHTLY_REPORTS))) == [2, 4, 4, 6]
