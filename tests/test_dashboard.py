"""Tests for dashboard queries against a warehouse populated by three nightly runs."""

import math
from statistics import mean

import pytest

from flowtide.history import dashboard
from flowtide.history.queries import warehouse_dashboard
from flowtide.sources.warehouse import Warehouse
from tests.brute_force import DAY, ReferenceDataset
from tests.support import assert_same_rows, millis_to_datetime, collect_sorted_rows

REPORT_NAMES = {"p3": "daily_users_per_app", "p10": "daily_bandwidth_per_app"}


@pytest.fixture(scope="module")
def filled(spark, odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("dashboard"))
    return Warehouse(spark, root), warehouse_dashboard(spark, odd_dir, root)


def build_expected_panels(points: list[tuple], last_midnight: int) -> list[tuple]:
    def get_test_points(history):
        return (
            [p for p in history[-30:] if p[0] <= history[-31][0] + 30 * DAY]
            if len(history) > 60
            else []
        )

    cutoffs = [last_midnight - days_ago * DAY for days_ago in (2, 1, 0)]
    history_by_cutoff = {
        cutoff: [point for point in points if point[0] < cutoff] for cutoff in cutoffs
    }
    latest_history = history_by_cutoff[last_midnight]
    if len(latest_history) <= 60:
        return []
    panels = {
        "test": get_test_points(latest_history),
        "train": latest_history[-60:-30] if get_test_points(latest_history) else [],
        "history": latest_history[-30:],
        "forecast": [
            (latest_history[-1][0] + days_ahead * DAY, None)
            for days_ahead in range(1, 31)
        ],
        "score": [
            (cutoff, None)
            for cutoff in cutoffs
            if get_test_points(history_by_cutoff[cutoff])
        ],
    }
    return [
        (name, millis_to_datetime(millis), y and float(y))
        for name in panels
        for millis, y in panels[name]
    ]


def test_panel_points_match_reference(filled, odd_dir):
    reference = ReferenceDataset(odd_dir)
    last_midnight = max(row["time_stamp"] for row in reference.flows) // DAY * DAY
    expected = [
        (code, *key, *row)
        for code, name in REPORT_NAMES.items()
        for key, points in reference.series(name).items()
        for row in build_expected_panels(points, last_midnight)
    ]
    assert expected
    assert_same_rows([row[:6] for row in collect_sorted_rows(filled[1])], expected)


def test_latest_scores_match_test_panel_errors(filled):
    rows = collect_sorted_rows(filled[1])
    assert all((row[6] is not None) == (row[3] in ("test", "forecast")) for row in rows)
    assert all((row[7] is not None) == (row[3] == "score") for row in rows)
    latest_scores = {row[:3]: row[7:] for row in rows if row[3] == "score"}
    for series_key in {row[:3] for row in rows if row[3] == "test"}:
        pairs = [row[5:7] for row in rows if row[:4] == (*series_key, "test")]
        rmse = math.sqrt(mean((y - yhat) ** 2 for y, yhat in pairs))
        mape = mean(100 * abs(1 - yhat / y) for y, yhat in pairs)
        assert latest_scores[series_key] == pytest.approx((rmse, mape))


def test_single_series_query_reads_only_report_tables(filled):
    warehouse = filled[0]
    series_filter = {"source": "192.0.2.1", "application": "DNS"}
    panels_df = dashboard.build_report_panels(
        warehouse, REPORT_NAMES["p3"], 4, series_filter
    )
    row_counts = dict(collect_sorted_rows(panels_df.groupBy("panel").count()))
    assert row_counts == {
        "forecast": 30,
        "history": 4,
        "score": 3,
        "test": 30,
        "train": 4,
    }
    assert all(f"{warehouse.root}/reports/" in file for file in panels_df.inputFiles())
    trend_df = dashboard.read_mape_trend(warehouse, REPORT_NAMES["p3"], series_filter)
    assert (trend_df.count(), trend_df.filter("previous_mape IS NULL").count()) == (
        3,
        1,
    )


def test_stored_combinations_match_reference(filled, odd_dir):
    stored_rows = collect_sorted_rows(dashboard.read_stored_combinations(filled[0]))
    assert {row[:3] for row in stored_rows} == ReferenceDataset(odd_dir).combinations


def test_missing_data_and_invalid_arguments_raise_descriptive_errors(filled):
    for name in ("daily_users_per_source", "no such report"):
        with pytest.raises(dashboard.DataUnavailableError, match=name):
            dashboard.build_report_panels(filled[0], name)
    with pytest.raises(dashboard.DataUnavailableError, match="nobody"):
        dashboard.read_mape_trend(filled[0], REPORT_NAMES["p3"], {"source": "nobody"})
    with pytest.raises(ValueError, match="from 1 to 30"):
        dashboard.build_report_panels(filled[0], REPORT_NAMES["p3"], n_dates=31)
