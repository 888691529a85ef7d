"""Tests for tables and ingestion: boundary conditions, idempotency and crash recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from flowtide.ingest import attributes, dumps, incremental
from flowtide.sources import schemas
from flowtide.sources.run_tables import PER_DATE, PER_REPORT, Run, RunTable
from flowtide.sources.snapshots import SnapshotTable
from flowtide.sources.stores import TimePartitionedStore
from flowtide.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    hour_to_millis,
    make_attribute_row,
    flow,
    make_flows_df,
    make_df,
    collect_sorted_rows,
    stop,
)

RETENTION_HOURS = 90 * 24


def make_flows_at_hours(spark, *hours: int):
    return make_flows_df(spark, map(flow, hours))


def make_attributes_df(spark, *hours: int):
    return make_df(
        spark, [make_attribute_row(1, hour) for hour in hours], schemas.ATTRIBUTE
    )


def read_stored_hours(store: TimePartitionedStore) -> list[int]:
    """Return the sorted hour offsets of the rows visible to a new reader of the store."""
    reader = TimePartitionedStore(store.spark, store.folder.root, store.schema)
    return [
        (time - hour_to_millis(0)) // 3_600_000
        for (time,) in collect_sorted_rows(reader.read().select("time_stamp"))
    ]


def test_ingest_backfills_complete_days_then_appends_incrementally(spark, warehouse):
    flows_df = make_flows_at_hours(
        spark, -1, 0, 0, RETENTION_HOURS - 1, RETENTION_HOURS
    )
    feeds = flows_df, make_attributes_df(spark, -1, 5, RETENTION_HOURS + 30)
    incremental.ingest(warehouse, *feeds)
    assert read_stored_hours(warehouse.flows) == [0, 0, RETENTION_HOURS - 1]
    assert read_stored_hours(warehouse.attributes) == [5]

    incremental.ingest(warehouse, *feeds)
    assert read_stored_hours(warehouse.flows) == [
        0,
        0,
        RETENTION_HOURS - 1,
        RETENTION_HOURS,
    ]
    assert read_stored_hours(warehouse.attributes) == [5, RETENTION_HOURS + 30]

    snapshots_before = warehouse.flows.snapshot(), warehouse.attributes.snapshot()
    incremental.ingest(warehouse, *feeds)
    assert (
        warehouse.flows.snapshot(),
        warehouse.attributes.snapshot(),
    ) == snapshots_before


def test_failed_backfill_does_not_create_store(spark, warehouse, monkeypatch):
    feeds = make_flows_at_hours(spark, 1, 2, 30), make_attributes_df(spark, 1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SnapshotTable, "swap", stop)
        incremental.ingest(warehouse, *feeds)
    restarted = Warehouse(spark, warehouse.root)
    assert not restarted.flows.exists()
    incremental.ingest(restarted, *feeds)
    assert read_stored_hours(restarted.flows) == [1, 2]
    assert len(restarted.flows.unused_paths()) == 1


@pytest.mark.parametrize(
    ("span", "n_segments"), [({}, 28), ({"days_per_segment": 14}, 3)]
)
def test_days_per_segment_is_configurable(spark, tmp_path, span, n_segments):
    store = Warehouse(spark, str(tmp_path), **span).flows
    store.append(make_flows_at_hours(spark, *range(0, 28 * 24, 12)))
    assert len(store.segments()) == len(store.read().inputFiles()) == n_segments


def test_append_handles_time_gaps_and_aligns_feed_schema(spark, warehouse):
    warehouse.flows.append(make_flows_at_hours(spark, 3))
    feed_df = make_flows_at_hours(spark, 2, 3, 4, 10, 10).withColumn("extra", lit(1))
    string_df = feed_df.select(
        [col(name).cast("string") for name in reversed(feed_df.columns)]
    )
    assert incremental.append_newer(warehouse.flows, string_df) == hour_to_millis(3)
    assert collect_sorted_rows(warehouse.flows.read()) == collect_sorted_rows(
        make_flows_at_hours(spark, 3, 4, 10, 10)
    )


def test_invalid_feed_raises_and_leaves_store_readable(spark, warehouse):
    warehouse.flows.append(make_flows_at_hours(spark, 3))
    feed_df = make_flows_at_hours(spark, 4, 5)
    with pytest.raises(ValueError, match="missing columns: zone"):
        incremental.append_newer(warehouse.flows, feed_df.drop("zone"))
    with pytest.raises(PySparkException):
        incremental.append_newer(
            warehouse.flows, feed_df.withColumn("byte_count", col("source"))
        )
    assert read_stored_hours(warehouse.flows) == [3]


def test_resume_completes_partially_written_hour(spark, warehouse):
    warehouse.flows.append(make_flows_at_hours(spark, 1, 2))
    for _ in range(2):
        incremental.resume(
            warehouse.flows, make_flows_at_hours(spark, 1, 1, 2, 2, 2, 9)
        )
        assert read_stored_hours(warehouse.flows) == [1, 2, 2, 2, 9]


def test_merge_inserts_late_rows_once(spark, warehouse):
    warehouse.flows.append(make_flows_at_hours(spark, -900, 1, 2, 2))
    feed_df = make_flows_at_hours(spark, -400, 1, 1, 2, 9)
    inserted_df = incremental.merge_late(warehouse.flows, feed_df).select(
        "time_stamp", "late"
    )
    assert collect_sorted_rows(inserted_df) == [
        (hour_to_millis(-400), True),
        (hour_to_millis(1), True),
        (hour_to_millis(9), False),
    ]
    assert incremental.merge_late(warehouse.flows, feed_df).isEmpty()
    assert read_stored_hours(warehouse.flows) == [-900, -400, 1, 1, 2, 2, 9]


def test_retention_keeps_rows_at_cutoff_and_rewrites_only_cutoff_day(spark, warehouse):
    store = warehouse.flows
    store.commit(
        store.stage_by_date(
            make_flows_at_hours(spark, -50, 4, 5, 5, 30, RETENTION_HOURS + 5), days=1
        )
    )
    later_segments = set(store.segments()[2:])
    incremental.apply_retention(store)
    assert read_stored_hours(store) == [5, 5, 30, RETENTION_HOURS + 5]
    assert later_segments < set(store.segments())
    on_disk_df = spark.read.option("recursiveFileLookup", True).parquet(
        store.folder.path("data")
    )
    assert on_disk_df.count() == 4

    snapshot_after_retention = store.snapshot()
    incremental.apply_retention(store)
    assert store.snapshot() == snapshot_after_retention


def test_retention_lists_but_does_not_delete_files_from_earlier_runs(spark, warehouse):
    warehouse.flows.append(make_flows_at_hours(spark, -900, RETENTION_HOURS))
    expired_path = warehouse.flows.paths()[0]
    reopened_store = Warehouse(spark, warehouse.root).flows
    incremental.apply_retention(reopened_store)
    assert read_stored_hours(reopened_store) == [RETENTION_HOURS]
    assert (
        reopened_store.unused_paths() == [expired_path] and Path(expired_path).exists()
    )


def test_retention_aborts_on_row_count_mismatch(spark, warehouse, monkeypatch):
    warehouse.flows.append(make_flows_at_hours(spark, 4, 5, RETENTION_HOURS + 5))
    monkeypatch.setattr(TimePartitionedStore, "stage_by_date", lambda *_: [])
    with pytest.raises(RuntimeError, match="wrote 0 of 1 rows"):
        incremental.apply_retention(warehouse.flows)
    assert read_stored_hours(warehouse.flows) == [4, 5, RETENTION_HOURS + 5]


def test_commits_are_immutable_and_visible_to_existing_readers(spark, warehouse):
    reader = Warehouse(spark, warehouse.root).flows
    assert not reader.exists()
    warehouse.flows.append(make_flows_at_hours(spark, 1))
    with pytest.raises(FileExistsError):
        reader.folder.publish_text("commits/0000000001.json", "{}")
    assert reader.high_water_mark() == hour_to_millis(1)


def test_run_table_replaces_runs_atomically(spark, tmp_path, monkeypatch):
    table = RunTable(spark, str(tmp_path), schemas.RUN_TIME, PER_REPORT)
    minutes_df = spark.range(2).selectExpr("id AS minutes")
    monday, tuesday = (Run("p3", date(2024, 1, day), 1) for day in (1, 2))
    table.deliver(minutes_df, monday._replace(report="p10"))
    table.deliver(minutes_df, monday)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SnapshotTable, "commit", stop)
        table.deliver(minutes_df, tuesday)
    assert collect_sorted_rows(table.read().filter("report = 'p3'")) == [
        (*monday, 0.0),
        (*monday, 1.0),
    ]

    for run in (tuesday, tuesday, monday):
        table.deliver(minutes_df, run)
        assert sorted(table.runs()) == [monday._replace(report="p10"), tuesday]
    table.deliver(minutes_df, monday, override=True)
    assert table.runs() == [monday]


def test_writing_run_history_is_idempotent(spark, tmp_path):
    runs = [
        ("p1", date(2024, 1, 1), 1),
        ("p1", date(2024, 1, 1), 2),
        ("p1", date(2024, 1, 2), 1),
    ]
    runs_df = make_df(spark, [Run(*run)._asdict() for run in runs], schemas.RUN_TIME)
    table = RunTable(spark, str(tmp_path), schemas.RUN_TIME, PER_DATE)
    for _ in range(2):
        table.deliver_all(runs_df)
        assert collect_sorted_rows(table.read().drop("minutes")) == runs[1:]


def test_attribute_upsert_is_idempotent(spark, warehouse):
    table = warehouse.current_attributes
    stored_rows = [
        make_attribute_row(1, 5, location="z"),
        make_attribute_row(2, 5, location="kept"),
    ]
    feed_rows = [
        make_attribute_row(1, 5, location="a"),
        make_attribute_row(2, 4, location="late"),
        make_attribute_row(3),
    ]
    attributes.upsert(table, make_df(spark, stored_rows, schemas.ATTRIBUTE))
    for outcomes in (["updated", "unchanged", "inserted"], ["unchanged"] * 3):
        result_df = attributes.upsert(
            table, make_df(spark, feed_rows, schemas.ATTRIBUTE)
        )
        expected = list(zip([1, 2, 3], ["a", "kept", None], outcomes, strict=True))
        assert (
            collect_sorted_rows(result_df.select("attribute_id", "location", "outcome"))
            == expected
        )


def test_loading_export_quarantines_malformed_lines(spark, tmp_path):
    # The header, truncated line and value full of escaped quotes are synthetic test data.
    quoted = '"' + '""' * 50_000 + '"'
    header = ",".join(schemas.ATTRIBUTE.names)
    lines = [header, f"1,0,,,,,,,,,,{quoted}", "2,0,cut", ",0" + "," * 10]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    export_df = dumps.read_lines(spark, str(tmp_path / "export.csv"))
    result = dumps.load_attribute_dump(export_df, str(tmp_path / "loaded"))
    assert (result.n_stored, result.n_rejected) == (1, 3)
    assert collect_sorted_rows(result.stored.select("attribute_id", "user_data2")) == [
        (1, '"' * 50_000)
    ]
    assert collect_sorted_rows(
        result.quarantined.select("status", "raw_line", "file_name")
    ) == [
        ("bad_number", lines[0], "export.csv"),
        ("bad_shape", lines[2], "export.csv"),
        ("missing_value", lines[3], "export.csv"),
    ]
