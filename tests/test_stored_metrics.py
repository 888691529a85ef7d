"""Tests that stored hourly metrics match a full recompute and that unchanged days are reused."""

from dataclasses import replace

import pytest

from flowtide.ingest import incremental
from flowtide.plans.catalog import REPORTS
from flowtide.reports.inputs import ReportInputs, hourly_table
from flowtide.reports.stored_metrics import refresh_hourly_table
from flowtide.settings import Settings
from flowtide.sources import schemas
from flowtide.sources.snapshots import SnapshotTable
from tests.support import (
    SimulatedCrash,
    make_attribute_row,
    flow,
    make_flows_df,
    make_df,
    collect_sorted_rows,
    stop,
)

SETTINGS = Settings()


def store_flows(warehouse, rows, days: int) -> None:
    staged = warehouse.flows.stage_by_date(make_flows_df(warehouse.spark, rows), days)
    warehouse.flows.swap([], staged)


def refresh(warehouse, name: str, settings: Settings = SETTINGS) -> set[str]:
    """Refresh and verify a report's stored metrics, and return their directories."""
    reports = [REPORTS[name]]
    inputs = ReportInputs(warehouse.flows.read(), warehouse.attributes.read())
    stored_df = refresh_hourly_table(reports, warehouse, settings)
    assert (
        collect_sorted_rows(stored_df)
        == collect_sorted_rows(hourly_table(reports, inputs, settings))
        != []
    )
    return {file.rsplit("/", 1)[0] for file in stored_df.inputFiles()}


def test_recomputes_only_days_with_new_late_or_expired_rows(spark, warehouse):
    store_flows(warehouse, map(flow, range(0, 6 * 24, 6)), days=1)
    initial_dirs = refresh(warehouse, "daily_users_per_source")
    assert len(initial_dirs) == 6
    assert refresh(warehouse, "daily_users_per_source") == initial_dirs

    feed_rows = [flow(3 * 24, target_address="late"), flow(6 * 24 + 12)]
    incremental.merge_late(warehouse.flows, make_flows_df(spark, feed_rows))
    incremental.apply_retention(warehouse.flows, days=5)
    updated_dirs = refresh(warehouse, "daily_users_per_source")
    assert (len(updated_dirs & initial_dirs), len(updated_dirs - initial_dirs)) == (
        3,
        3,
    )


def test_hour_in_overlapping_segments_is_counted_once(warehouse):
    store_flows(warehouse, [flow(0), flow(30), flow(900)], days=1)
    assert len(refresh(warehouse, "daily_users_per_source")) == 3
    store_flows(warehouse, [flow(30), flow(30, target_address="other")], days=14)
    assert len(refresh(warehouse, "daily_users_per_source")) == 2


def test_settings_or_attribute_changes_invalidate_stored_metrics(spark, warehouse):
    name = "daily_bandwidth_per_location"
    flows = [
        flow(h, application=a, target_attribute_id=1)
        for h, a in enumerate(["DNS", "Chat"])
    ]
    warehouse.flows.append(make_flows_df(spark, flows))
    seen_dirs = refresh(warehouse, name)
    warehouse.attributes.append(
        make_df(spark, [make_attribute_row(1, location="new")], schemas.ATTRIBUTE)
    )
    seen_dirs |= refresh(warehouse, name)
    seen_dirs |= refresh(
        warehouse, name, replace(SETTINGS, tracked_applications=("Chat",))
    )
    assert len(seen_dirs) == 3


def test_recomputes_location_metrics_only_for_days_with_changed_ids(spark, warehouse):
    def append_and_refresh(*attribute_rows: dict) -> set[str]:
        warehouse.attributes.append(make_df(spark, attribute_rows, schemas.ATTRIBUTE))
        return refresh(warehouse, "daily_users_per_location")

    ids_by_day = [1, 1, 2, 3, None]
    flows = [
        flow(24 * day, target_attribute_id=attribute_id)
        for day, attribute_id in enumerate(ids_by_day)
    ]
    store_flows(
        warehouse, [*flows, flow(96, application="Chat", target_attribute_id=1)], days=1
    )
    initial_dirs = append_and_refresh(
        make_attribute_row(1, location="a"), make_attribute_row(2, location="a")
    )
    assert (
        append_and_refresh(
            make_attribute_row(9, location="unused"),
            make_attribute_row(1, 5, location="a"),
        )
        == initial_dirs
    )
    updated_dirs = append_and_refresh(make_attribute_row(3, location="b"))
    assert len(updated_dirs - initial_dirs) == 1
    assert (
        len(
            append_and_refresh(make_attribute_row(1, 9, location="moved"))
            - updated_dirs
        )
        == 2
    )


def test_failed_refresh_preserves_metrics_and_succeeds_on_retry(warehouse, monkeypatch):
    store_flows(warehouse, [flow(0)], days=1)
    initial_dirs = refresh(warehouse, "daily_users_per_location")
    store_flows(warehouse, [flow(24)], days=1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SnapshotTable, "commit", stop)
        refresh(warehouse, "daily_users_per_location")
    assert initial_dirs < refresh(warehouse, "daily_users_per_location")
