"""Tests for the 27 reports and their jobs: brute-force reference checks and holdout accuracy."""

import json
import math
from functools import cache
from statistics import mean, median

import pytest

from flowtide.diagnostics.queries import forecast_skill_by_role
from flowtide.history.queries import report_chart_frames
from flowtide.plans.catalog import (
    DAILY_REPORTS,
    HOURLY_REPORTS,
    NIGHTLY_REPORTS,
    REPORTS,
)
from flowtide.reports import queries
from flowtide.reports.combinations import find_measured_combinations
from flowtide.reports.inputs import ReportInputs
from flowtide.reports.job import ReportTables, run_reports
from flowtide.settings import Settings
from flowtide.sources.tables import read_table
from flowtide.sources.warehouse import Warehouse
from tests.brute_force import DAY, HOUR, MEDIAN, ReferenceDataset, remove_outliers
from tests.support import (
    assert_same_rows,
    make_attribute_row,
    flow,
    millis_to_datetime,
    collect_sorted_rows,
    write_tables,
)

load_reference_dataset = cache(ReferenceDataset)
parametrize_reports = pytest.mark.parametrize("name", REPORTS)


@cache
def all_reports(spark, data_dir: str) -> Warehouse:
    """Run all reports and return the output warehouse, cached per data directory."""
    warehouse = Warehouse.fresh(spark)
    settings = Settings()
    flows_df, attributes_df, excluded_df = (
        read_table(spark, data_dir, name)
        for name in ("datapoint", "target_attribute", "excluded_source")
    )
    inputs = ReportInputs(
        flows_df,
        attributes_df,
        find_measured_combinations(flows_df, excluded_df, settings),
    )
    run_reports(list(REPORTS.values()), inputs, warehouse, settings).raise_failures()
    return warehouse


def predictions(spark, data_dir: str, name: str) -> list[tuple]:
    return collect_sorted_rows(
        ReportTables(all_reports(spark, data_dir), REPORTS[name]).predictions()
    )


def assert_expected_targets(rows: list[tuple], data_dir: str, name: str) -> None:
    expected = [
        (
            *fit.series,
            fit.kind,
            millis_to_datetime(time),
            y and float(y),
            len(fit.history),
        )
        for fit in load_reference_dataset(data_dir).fits(name)
        for time, y in fit.targets
    ]
    assert expected
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(math.isfinite(row[-1]) for row in rows)


@parametrize_reports
def test_targets_and_training_sizes_match_reference(spark, odd_dir, side_by_side, name):
    rows = side_by_side(
        lambda report: collect_sorted_rows(getattr(queries, report)(spark, odd_dir))
    )
    assert_expected_targets(rows, odd_dir, name)


@parametrize_reports
def test_targets_and_training_sizes_match_reference_on_edge_cases(
    spark, hostile_dir, name
):
    assert_expected_targets(predictions(spark, hostile_dir, name), hostile_dir, name)


@parametrize_reports
def test_data_table_contains_all_points(spark, hostile_dir, name):
    report = REPORTS[name]
    data_df = ReportTables(all_reports(spark, hostile_dir), report).data.read()
    series = load_reference_dataset(hostile_dir).series(name)
    expected = [
        (*key, millis_to_datetime(time), float(y))
        for key in series
        for time, y in series[key]
    ]
    assert_same_rows(
        collect_sorted_rows(data_df.select(*report.keys, "ds", "y")), expected
    )


@parametrize_reports
def test_holdout_accuracy(spark, data_dir, name):
    fits = [
        fit
        for fit in load_reference_dataset(data_dir).fits(name)
        if fit.kind == "valid"
    ]
    train_means = {fit.series: mean(float(y) for _, y in fit.history) for fit in fits}
    holdout = [row for row in predictions(spark, data_dir, name) if row[-5] == "valid"]
    assert 0.75 < median(row[-1] / row[-3] for row in holdout) < 1.33
    if name.startswith(("hourly", "tracked")):
        model_error = median(abs(row[-1] / row[-3] - 1) for row in holdout)
        assert (
            model_error
            <= median(abs(train_means[row[:-5]] / row[-3] - 1) for row in holdout)
            + 1e-9
        )


@pytest.fixture(scope="module")
def straight_dir(tmp_path_factory) -> str:
    """Write a dataset of linear series: one increasing, one decreasing, with constant counts."""
    flows = [
        flow(
            hour,
            source=source,
            target_attribute_id=attribute_id,
            byte_count=y,
            app_rsp_time=y,
        )
        for hour in range(63 * 24)
        for attribute_id, (source, y) in enumerate(
            [("up", 900 + 3 * hour), ("down", 9000 - 2 * hour)]
        )
        if hour % 24 != 5 and not 700 < hour < 710
    ]
    attributes = [
        make_attribute_row(0, location="north"),
        make_attribute_row(1, location="south"),
    ]
    output_dir = tmp_path_factory.mktemp("straight")
    return write_tables(output_dir, datapoint=flows, target_attribute=attributes)


@parametrize_reports
def test_forecast_extrapolates_linear_trends(spark, straight_dir, name):
    rows = predictions(spark, straight_dir, name)
    assert_expected_targets(rows, straight_dir, name)
    for *key, _, ds, _, _, yhat in rows:
        (first_time, first_y), *_, (last_time, last_y) = load_reference_dataset(
            straight_dir
        ).series(name)[*key]
        time_fraction = (ds - millis_to_datetime(first_time)) / (
            millis_to_datetime(last_time) - millis_to_datetime(first_time)
        )
        assert yhat == pytest.approx(
            first_y + time_fraction * (last_y - first_y), rel=1e-6
        )


def test_hourly_run_summary_matches_output(spark, hostile_dir):
    expected = []
    for report in HOURLY_REPORTS:
        series = load_reference_dataset(hostile_dir).long_series(report.name)
        errors = {}
        for *key, kind, _, y, _, yhat in predictions(spark, hostile_dir, report.name):
            if kind == "valid":
                errors.setdefault(tuple(key), []).append(100 * abs(yhat / y - 1))
        mape = mean(map(mean, errors.values()))
        expected.append(
            (report.code, len(series), sum(map(len, series.values())), mape)
        )
    assert_same_rows(
        collect_sorted_rows(queries.run_hourly_reports(spark, hostile_dir)), expected
    )


def build_expected_stores(
    data_dir: str, tmp_path, retention_days: float
) -> ReferenceDataset:
    """Build the expected stores after appending the feeds and applying retention."""
    stores = {}
    for store, feed in (
        ("datapoint", "datapoint_feed"),
        ("target_attribute", "attribute_feed"),
    ):
        stored_rows, feed_rows = map(
            load_reference_dataset(data_dir).table, (store, feed)
        )
        high_water_mark = max(row["time_stamp"] for row in stored_rows)
        stores[store] = stored_rows + [
            row for row in feed_rows if row["time_stamp"] > high_water_mark
        ]
    cutoff = (
        max(row["time_stamp"] for row in stores["datapoint"]) - retention_days * DAY
    )
    stores["datapoint"] = [
        row for row in stores["datapoint"] if row["time_stamp"] >= cutoff
    ]
    return ReferenceDataset(write_tables(tmp_path, **stores))


def test_tracked_run_reads_store_after_append(spark, odd_dir, tmp_path):
    reference = build_expected_stores(odd_dir, tmp_path, math.inf)
    expected = [
        (
            code,
            *key,
            len(points),
            millis_to_datetime(points[-1][0]),
            float(points[-1][1]),
        )
        for code, name in (
            ("p3", "tracked_users_per_app"),
            ("p10", "tracked_bandwidth_per_app"),
        )
        for key, points in reference.long_series(name).items()
    ]
    rows = collect_sorted_rows(queries.run_tracked_reports(spark, odd_dir))
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(row[-1] is None or row[-1] >= 0 for row in rows)


def test_nightly_run_reads_store_after_retention(spark, odd_dir, tmp_path):
    reference = build_expected_stores(odd_dir, tmp_path, 90)
    expected = [
        (r.code, r.mode.name, len(reference.long_series(r.name)))
        for r in NIGHTLY_REPORTS
    ]
    rows = collect_sorted_rows(queries.run_nightly_reports(spark, odd_dir))
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(row[-1] >= 0 for row in rows)


def test_single_series_matches_full_report(spark, hostile_dir):
    name = "hourly_users_per_app"
    key = ("192.0.2.1", "DNS")
    points = load_reference_dataset(hostile_dir).series(name)[key]
    expected = [
        ("data", millis_to_datetime(time), float(y), None) for time, y in points
    ] + [
        (kind, ds, y, yhat)
        for *series_key, kind, ds, y, _, yhat in predictions(spark, hostile_dir, name)
        if tuple(series_key) == key
    ]
    assert_same_rows(
        collect_sorted_rows(queries.single_series_report(spark, hostile_dir)), expected
    )


def test_single_series_by_location_and_unknown_series(spark, hostile_dir):
    name = DAILY_REPORTS[3].name
    rows = collect_sorted_rows(
        queries.single_series_report(spark, hostile_dir, name, {"location": ""})
    )
    report_rows = predictions(spark, hostile_dir, name)
    expected = [
        (kind, ds, y, yhat)
        for location, kind, ds, y, _, yhat in report_rows
        if location == ""
    ]
    assert_same_rows([row for row in rows if row[0] != "data"], expected)
    assert queries.single_series_report(
        spark, hostile_dir, name, {"location": "moon"}
    ).isEmpty()
    with pytest.raises(ValueError, match="takes the keys location"):
        queries.single_series_report(spark, hostile_dir, name, {"source": "s2"})


@pytest.mark.parametrize("large_plans", [False, True])
def test_series_requests_match_report_forecasts(
    spark, hostile_dir, request, large_plans
):
    reference = load_reference_dataset(hostile_dir)
    reports = {report.code: report for report in HOURLY_REPORTS}
    predictions_by_code = {
        code: predictions(spark, hostile_dir, r.name) for code, r in reports.items()
    }
    if large_plans:
        request.getfixturevalue("as_if_large")
    responses = collect_sorted_rows(queries.answer_series_requests(spark, hostile_dir))
    compared_codes = set()
    for series_request, (request_id, *response) in zip(
        reference.table("series_request"), responses, strict=True
    ):
        assert request_id == series_request["request_id"]
        if series_request["report"] not in reports:
            assert response == ["unknown_report", 0, None, None]
            continue
        report = reports[series_request["report"]]
        if series_request["target_address"]:
            series_request["target_address"] = series_request["target_address"].replace(
                "!", "/"
            )
        key = tuple(series_request[column] for column in report.keys)
        points = (
            [] if None in key else reference.series(report.name, False).get(key, [])
        )
        last_ds = millis_to_datetime(points[-1][0]) if points else None
        if len(points) <= 1400:
            assert response == ["too_short", len(points), last_ds, None]
            continue
        assert response[:3] == ["ok", len(points), last_ds]
        forecast = json.loads(response[3])
        hours = [
            millis_to_datetime(points[-1][0] + HOUR * step) for step in range(1, 25)
        ]
        assert [point["ds"] for point in forecast] == [
            f"{hour.isoformat()}Z" for hour in hours
        ]
        report_forecast = [
            row[-1]
            for row in predictions_by_code[report.code]
            if row[:-4] == (*key, "forecast")
        ]
        if report_forecast:
            assert [point["yhat"] for point in forecast] == pytest.approx(
                report_forecast
            )
            compared_codes.add(report.code)
    assert compared_codes == set(reports)


def test_replayed_runs_use_only_data_before_cutoff(spark, hostile_dir):
    reference = load_reference_dataset(hostile_dir)
    name = "daily_bandwidth_per_source"
    today = max(row["time_stamp"] for row in reference.flows) // DAY * DAY
    expected = []
    for midnight in range(today - 6 * DAY, today + 1, DAY):
        for key, all_points in reference.series(name).items():
            points = [point for point in all_points if point[0] < midnight]
            n_fit = len(remove_outliers(points, MEDIAN))
            days = [
                millis_to_datetime(points[-1][0] + DAY * step) for step in range(1, 31)
            ]
            if len(points) > 60 and n_fit >= 2:
                expected += [
                    (millis_to_datetime(midnight).date(), *key, d, len(points), n_fit)
                    for d in days
                ]
    rows = collect_sorted_rows(queries.replay_earlier_runs(spark, hostile_dir))
    assert_same_rows([row[:-1] for row in rows], expected)

    cutoff = today - 4 * DAY
    forecast_table = queries.publish_report(
        spark, hostile_dir, name, Settings(cut_off=cutoff)
    ).forecast
    replayed = [
        (row[1], row[2], row[-1])
        for row in rows
        if row[0] == millis_to_datetime(cutoff).date()
    ]
    assert replayed == collect_sorted_rows(
        forecast_table.read().select("source", "ds", "yhat")
    )


def test_charts_contain_report_predictions_and_last_ten_history_points(
    spark, hostile_dir
):
    name = "daily_bandwidth_per_location"
    series, expected, holdout_starts = (
        load_reference_dataset(hostile_dir).series(name),
        [],
        {},
    )
    for location, kind, ds, y, _, yhat in predictions(spark, hostile_dir, name):
        if kind == "valid":
            holdout_starts.setdefault(location, ds)
            expected.append(("evaluation", location, "test", ds, y, yhat))
        else:
            expected.append(("forecast", location, "forecast", ds, yhat, None))
    for location, holdout_start in holdout_starts.items():
        history = [
            (location, "history", millis_to_datetime(time), float(y), None)
            for time, y in series[(location,)]
        ]
        expected += [("forecast", *row) for row in history[-10:]]
        expected += [("evaluation", *row) for row in history if row[2] < holdout_start][
            -10:
        ]

    def compute_error_metrics(chart: str, location: str) -> tuple:
        holdout = [row[-2:] for row in expected if row[:3] == (chart, location, "test")]
        if not holdout:
            return None, None
        rmse = math.sqrt(mean((y - yhat) ** 2 for y, yhat in holdout))
        return rmse, mean(100 * abs(y - yhat) / abs(y) for y, yhat in holdout)

    charts_df = report_chart_frames(spark, hostile_dir, name)
    assert_same_rows(
        collect_sorted_rows(charts_df),
        [(*row, *compute_error_metrics(*row[:2])) for row in expected],
    )


def test_skill_score_compares_model_to_mean_baseline_on_same_holdout(spark, data_dir):
    name = "hourly_bandwidth_per_app_target"
    holdout, expected = {}, []
    for *key, kind, _, y, _, yhat in predictions(spark, data_dir, name):
        if kind == "valid":
            holdout.setdefault(tuple(key), []).append((y, yhat))
    for key, pairs in holdout.items():
        train_mean = float(
            mean(y for _, y in load_reference_dataset(data_dir).series(name)[key][:-24])
        )
        model_rmse = math.sqrt(mean((y - yhat) ** 2 for y, yhat in pairs))
        baseline_rmse = math.sqrt(mean((y - train_mean) ** 2 for y, _ in pairs))
        expected.append(
            (*key, model_rmse, baseline_rmse, 1 - model_rmse / baseline_rmse)
        )
    result_df = forecast_skill_by_role(spark, data_dir)
    scores_df = result_df.select(*REPORTS[name].keys, "test_rmse", "mean_rmse", "skill")
    assert_same_rows(collect_sorted_rows(scores_df), expected)
    reference = load_reference_dataset(data_dir)
    key_cols = REPORTS[name].keys
    for *key, server_count, client_count in collect_sorted_rows(
        result_df.select(*key_cols, "server_count", "client_count")
    ):
        attribute_ids = {
            row["target_attribute_id"]
            for row in reference.flows
            if [row[k] for k in key_cols] == key
        }
        roles = [
            row["target_type"]
            for row in reference.table("target_attribute")
            if row["attribute_id"] in attribute_ids
            and [row["source"], row["target_address"]] == key[::2]
        ]
        assert (server_count, client_count) == (
            roles.count("SERVER") or None,
            roles.count("CLIENT") or None,
        )


@pytest.mark.parametrize(
    "name",
    [
        "hourly_bandwidth_per_app_target",
        "hourly_users_per_app",
        "daily_users_per_location",
    ],
)
def test_large_input_plans_match_reference(
    spark, hostile_dir, as_if_large, side_by_side, name
):
    rows = side_by_side(
        lambda report: collect_sorted_rows(getattr(queries, report)(spark, hostile_dir))
    )
    assert_expected_targets(rows, hostile_dir, name)
