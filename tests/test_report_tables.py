"""Tests for the warehouse tables written by report runs, including reruns, failures and restarts."""

import gzip
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from flowtide.history import scores
from flowtide.operators.series import aggregate_hourly_metrics
from flowtide.plans.catalog import REPORTS
from flowtide.plans.metrics import APPLICATIONS, BANDWIDTH, USERS
from flowtide.reports import combinations, job, on_demand, queries, runs
from flowtide.reports.frames import ReportFrames
from flowtide.reports.inputs import ReportInputs
from flowtide.runtime import get_checkpoint_dir
from flowtide.settings import Settings
from flowtide.sources import schemas
from flowtide.sources.snapshots import SnapshotTable
from tests.support import (
    SimulatedCrash,
    hour_to_millis,
    flow,
    make_flows_df,
    make_df,
    collect_sorted_rows,
    stop,
    write_tables,
)

MONDAY = date(2024, 1, 8)
TUESDAY = date(2024, 1, 9)
SETTINGS = Settings(run_date=MONDAY, length_gate=20, horizon=4)
HOURLY = REPORTS["hourly_bandwidth_per_source"]
TRACKED = REPORTS["tracked_bandwidth_per_app"]


@pytest.fixture
def inputs(spark) -> ReportInputs:
    rows = [
        flow(hour, source=source, byte_count=28800 * (10 + hour % 3))
        for source, length in (("long", 21), ("short", 20))
        for hour in range(length)
    ]
    return ReportInputs(make_flows_df(spark, rows))


def get_output_tables(tables: job.ReportTables) -> list[SnapshotTable]:
    outputs = ReportFrames._fields
    return [*(getattr(tables, output) for output in outputs), *map(tables.csv, outputs)]


def collect_distinct_runs(table) -> list[tuple]:
    return collect_sorted_rows(table.read().select("run_date", "attempt").distinct())


def read_gzip_lines(directory: str | Path) -> list[str]:
    files = sorted(Path(directory).glob("*.gz"))
    return (
        b"".join(gzip.decompress(file.read_bytes()) for file in files)
        .decode()
        .splitlines()
    )


def test_csv_exports_are_gzipped_with_header_and_sorted_by_series(spark, warehouse):
    rows = [flow(hour, source=source) for hour in range(10) for source in "ba"]
    tables = job.run_report(
        HOURLY, ReportInputs(make_flows_df(spark, rows)), warehouse, SETTINGS
    )
    header, *lines = (
        line.split(",") for line in read_gzip_lines(*tables.csv("data").paths())
    )
    assert header == ["source", "ds", "y", "time_stamp", "value"]
    expected = [(source, hour_to_millis(hour)) for source in "ab" for hour in range(10)]
    assert [(line[0], int(line[3])) for line in lines] == expected


def test_single_pass_distinct_counts_ignore_nulls_and_duplicates(spark):
    pairs = [
        ("DNS", "a"),
        ("DNS", "a"),
        ("NTP", "b"),
        ("DNS", "c"),
        ("", "c"),
        ("DNS", ""),
    ]
    rows = [flow(0, application=app, target_address=user) for app, user in pairs]
    flows_df = make_flows_df(spark, [*rows, flow(1, target_address="")]).replace(
        "", None
    )
    hourly_df = aggregate_hourly_metrics(
        flows_df, ["source"], [APPLICATIONS, BANDWIDTH, USERS]
    )
    assert collect_sorted_rows(hourly_df) == [
        ("s1", hour_to_millis(0), 2, 6, 3),
        ("s1", hour_to_millis(1), 1, 1, 0),
    ]


def test_hourly_report_writes_all_outputs(warehouse, inputs):
    tables = job.run_report(HOURLY, inputs, warehouse, SETTINGS)
    assert collect_sorted_rows(tables.data.read().groupBy("source").count()) == [
        ("long", 21),
        ("short", 20),
    ]
    assert tables.forecast.read().count() == 4

    validation_rows = collect_sorted_rows(
        tables.valid.read().select("y", "yhat", "error", "ape")
    )
    assert len(validation_rows) == 4
    for y, yhat, error, ape in validation_rows:
        assert (error, ape) == pytest.approx((y - yhat, 100 * abs(y - yhat) / y))
    score = tables.scores.read().first()
    assert score[:8] == ("p9", MONDAY, 1, "long", None, None, None, 21)
    assert score.test_mape == pytest.approx(sum(row[3] for row in validation_rows) / 4)

    for output in ReportFrames._fields:
        assert collect_sorted_rows(tables.csv(output).read()) == collect_sorted_rows(
            getattr(tables, output).read()
        )
    assert collect_sorted_rows(warehouse.run_times.read().drop("minutes")) == [
        (HOURLY.name, MONDAY, 1)
    ]


def test_hourly_reruns_append_scores_unless_overridden(warehouse, inputs):
    scores_only = replace(SETTINGS, write_outputs=False)
    for _ in range(2):
        tables = job.run_report(HOURLY, inputs, warehouse, scores_only)
    assert collect_distinct_runs(tables.scores) == [(MONDAY, 1), (MONDAY, 2)]
    assert [table for table in get_output_tables(tables) if table.exists()] == [
        tables.scores
    ]
    assert collect_distinct_runs(warehouse.run_times) == [(MONDAY, 1), (MONDAY, 2)]
    mape = tables.scores.read().first().test_mape
    summary_df = runs.summarize_published_reports(warehouse, [HOURLY], scores_only)
    assert collect_sorted_rows(summary_df) == [
        ("p9", "hourly", 1, 21, pytest.approx(mape))
    ]

    job.run_report(
        HOURLY, inputs, warehouse, replace(scores_only, override_scores=True)
    )
    assert collect_distinct_runs(tables.scores) == [(MONDAY, 3)]


def test_scores_only_run_counts_unscored_series(spark, warehouse):
    hours_with_holdout_gap = [*range(20), *range(100, 104)]
    inputs = ReportInputs(make_flows_df(spark, map(flow, hours_with_holdout_gap)))
    scores_only = replace(SETTINGS, write_outputs=False)
    job.run_report(HOURLY, inputs, warehouse, scores_only)
    summary_df = runs.summarize_published_reports(warehouse, [HOURLY], scores_only)
    assert collect_sorted_rows(summary_df) == [("p9", "hourly", 1, 24, None)]


def test_run_cleans_up_checkpoints(spark, warehouse, inputs):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    paths_before = {*checkpoint_dir.glob("*"), *checkpoint_dir.glob("*/*")}
    reports = [TRACKED, REPORTS["tracked_users_per_app"]]
    job.run_reports(reports, inputs, warehouse, SETTINGS).raise_failures()
    assert {*checkpoint_dir.glob("*"), *checkpoint_dir.glob("*/*")} <= paths_before


def test_dated_reports_keep_one_forecast_and_one_score_per_date(warehouse, inputs):
    for run_date in (MONDAY, TUESDAY, MONDAY):
        tables = job.run_report(
            TRACKED, inputs, warehouse, replace(SETTINGS, run_date=run_date)
        )
    assert collect_distinct_runs(tables.forecast) == [(TUESDAY, 1)]
    assert (
        collect_distinct_runs(tables.scores)
        == collect_distinct_runs(warehouse.run_times)
        == [(MONDAY, 2), (TUESDAY, 1)]
    )
    trend_df = scores.compute_mape_trend(tables.scores.read()).select(
        "run_date", "mape_ratio"
    )
    assert collect_sorted_rows(trend_df) == [(MONDAY, None), (TUESDAY, 1.0)]

    job.run_report(
        TRACKED, inputs, warehouse, replace(SETTINGS, override_forecast=True)
    )
    assert collect_distinct_runs(tables.forecast) == [(MONDAY, 3)]


def test_crashed_report_preserves_previous_outputs(warehouse, inputs, monkeypatch):
    tables = job.run_report(TRACKED, inputs, warehouse, SETTINGS)
    snapshots_before = [table.snapshot() for table in get_output_tables(tables)]
    monkeypatch.setattr(job, "report_frames", stop)
    with pytest.raises(SimulatedCrash):
        job.run_report(TRACKED, inputs, warehouse, replace(SETTINGS, run_date=TUESDAY))
    assert [table.snapshot() for table in get_output_tables(tables)] == snapshots_before


def test_report_failure_is_isolated_and_resume_completes_run(warehouse, inputs):
    users_report = REPORTS["tracked_users_per_app"]
    duplicated_df = inputs.flows.union(inputs.flows)
    overflow_inputs = ReportInputs(duplicated_df.withColumn("byte_count", lit(2**62)))
    outcome = job.run_reports(
        [TRACKED, users_report], overflow_inputs, warehouse, SETTINGS
    )
    assert (outcome.finished, list(outcome.failed)) == (
        (users_report.name,),
        [TRACKED.name],
    )
    with pytest.raises(ExceptionGroup, match=TRACKED.name):
        outcome.raise_failures()

    outcome = job.run_reports(
        [TRACKED, users_report], inputs, warehouse, replace(SETTINGS, resume=True)
    )
    assert outcome.finished == (TRACKED.name, users_report.name)
    run_times_df = warehouse.run_times.read().select("report", "attempt")
    assert collect_sorted_rows(run_times_df) == [
        (TRACKED.name, 1),
        (users_report.name, 1),
    ]


@pytest.mark.parametrize(
    "run", [queries.run_tracked_reports, queries.run_nightly_reports]
)
def test_nothing_is_written_when_feature_flag_is_disabled(
    spark, tmp_path, monkeypatch, run
):
    feature_flag = "analytics.beta_features"
    options = [(feature_flag, "tRue"), (feature_flag, None), ("another option", "true")]
    rows = [dict(zip(schemas.OPTION.names, option, strict=True)) for option in options]
    monkeypatch.setattr(SnapshotTable, "stage", stop)
    assert run(
        spark, write_tables(tmp_path, product_option=rows, datapoint=[flow(0)])
    ).isEmpty()


def test_only_tracked_combinations_are_rebuilt(spark, warehouse, inputs):
    no_exclusions_df = make_df(spark, [], schemas.EXCLUDED_SOURCE)
    for flows_df in (inputs.flows, None):
        combinations_df = combinations.ensure_reference_combinations(
            warehouse, flows_df, no_exclusions_df, SETTINGS
        )
        assert collect_sorted_rows(combinations_df) == [("long", "DNS", "t1/", 21, 1)]

    assert (
        combinations.rebuild_tracked_combinations(
            warehouse, inputs.flows, SETTINGS
        ).count()
        == 1
    )
    no_match_settings = replace(SETTINGS, tracked_applications=("dns",))
    assert combinations.rebuild_tracked_combinations(
        warehouse, inputs.flows, no_match_settings
    ).isEmpty()


def test_only_requested_series_are_fitted_and_written(spark, inputs, tmp_path):
    requested_series = [("p8", "long"), ("p8", "long"), ("p9", "short"), ("p0", "long")]
    rows = [
        {"request_id": n, "report": r, "source": s}
        for n, (r, s) in enumerate(requested_series)
    ]
    inputs = replace(inputs, attributes=make_df(spark, [], schemas.ATTRIBUTE))
    requests_df = make_df(spark, rows, schemas.REQUEST)
    responses_df, frames = on_demand.process_requests(requests_df, inputs, SETTINGS)
    assert [row[1] for row in collect_sorted_rows(responses_df)] == [
        "ok",
        "ok",
        "too_short",
        "unknown_report",
    ]

    on_demand.write_json(frames, str(tmp_path))
    output_counts = {
        output: collect_sorted_rows(
            spark.read.json(f"{tmp_path}/{output}").groupBy("report", "source").count()
        )
        for output in ReportFrames._fields
    }
    assert output_counts == {
        "data": [("p8", "long", 21), ("p9", "short", 20)],
        "valid": [("p8", "long", 4)],
        "forecast": [("p8", "long", 4)],
        "scores": [("p8", "long", 1)],
    }


def test_only_requested_reports_are_scanned(spark, inputs, monkeypatch):
    scanned_codes = []
    original_hourly_table = on_demand.hourly_table

    def hourly_table_spy(reports, *args):
        scanned_codes.append([report.code for report in reports])
        return original_hourly_table(reports, *args)

    monkeypatch.setattr(on_demand, "hourly_table", hourly_table_spy)
    requests_df = make_df(
        spark, [{"request_id": 1, "report": "p9", "source": "long"}], schemas.REQUEST
    )
    responses_df, _ = on_demand.process_requests(requests_df, inputs, SETTINGS)
    assert (scanned_codes, responses_df.first().status) == ([["p9"]], "ok")
