"""CLI subcommand handlers. Each handler's docstring is used as its help text."""

import inspect
import json
from argparse import Namespace
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from flowtide.history import dashboard
from flowtide.history.scores import summarize_runs
from flowtide.ingest import dumps, incremental
from flowtide.ingest.upstream import new_feed_rows, read_upstream
from flowtide.plans.catalog import REPORTS
from flowtide.queries import discover_queries
from flowtide.reports import on_demand, runs
from flowtide.reports.combinations import ensure_reference_combinations
from flowtide.reports.inputs import ReportInputs
from flowtide.reports.job import ReportTables, RunResult, run_reports
from flowtide.reports.publishing import publish_report
from flowtide.runtime import union_all
from flowtide.settings import Settings
from flowtide.sources.database import Database
from flowtide.sources.formats import CSV, JSON, PARQUET
from flowtide.sources.tables import stream_table
from flowtide.sources.warehouse import Warehouse
from flowtide.streaming import live_tables
from flowtide.streaming.sinks import ingest_stream

FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV, JSON)}
CONFIGURABLE_RUNS = {"tracked": runs.tracked_run, "nightly": runs.nightly_run}
LIVE_TABLES = {
    "daily_peak_bandwidth": live_tables.DailyPeakBandwidth,
    "users_per_location": live_tables.UsersPerLocation,
    "recent_points": live_tables.RecentResponsePoints,
}


def import_tables(args: Namespace) -> None:
    """Initialize the stores from existing flow and endpoint tables."""
    tables = (
        _read_upstream_table(args, name) for name in ("datapoint", "target_attribute")
    )
    incremental.import_stores(_open_warehouse(args), *tables)


def load(args: Namespace) -> None:
    """Merge text exports into a store, quarantining malformed lines."""
    warehouse = _open_warehouse(args)
    if args.kind == "flows":
        load_dump = dumps.load_flow_dump
        store = warehouse.flows
    else:
        load_dump = dumps.load_attribute_dump
        store = warehouse.attributes
    lines = dumps.read_lines(warehouse.spark, args.files)
    incremental.merge_late(
        store, load_dump(lines, warehouse.path(f"dumps/{args.kind}")).stored
    )


def ingest(args: Namespace) -> None:
    """Backfill or append to both stores from the feeds, then run flow retention and maintenance."""
    warehouse = _open_warehouse(args)
    if args.late_rows and warehouse.flows.exists():
        is_batch_row = ~incremental.is_reserved_for_stream(warehouse.flows)
        incremental.merge_late(
            warehouse.flows,
            _read_upstream_table(args, "datapoint_feed").filter(is_batch_row),
        )
    feeds = new_feed_rows(warehouse, _resolve_upstream(args))
    incremental.ingest(warehouse, *feeds, _build_settings(args).retention_days)


def run(args: Namespace) -> int:
    """Run all reports in the hourly, tracked or nightly pipeline."""
    warehouse = _open_warehouse(args)
    settings = _build_settings(args)
    if args.run == "hourly":
        stores = _read_report_inputs(warehouse)
        excluded_sources = _read_upstream_table(args, "excluded_source")
        result = runs.run_hourly_pipeline(
            warehouse, stores.flows, stores.attributes, excluded_sources, settings
        )
    elif runs.is_feature_enabled(_read_upstream_table(args, "product_option")):
        feeds = new_feed_rows(warehouse, _resolve_upstream(args))
        result = CONFIGURABLE_RUNS[args.run](warehouse, *feeds, settings)
    else:
        print(f"{runs.FEATURE_FLAG} is off; nothing was done")
        return 0
    return _finalize_run(result, warehouse, args)


def report(args: Namespace) -> int:
    """Run the named reports on the stores."""
    warehouse = _open_warehouse(args)
    settings = _build_settings(args)
    selected_reports = [REPORTS[name] for name in args.names]
    stores = _read_report_inputs(warehouse)
    reference_combinations = None
    if any(spec.listed_by for spec in selected_reports):
        excluded_sources = _read_upstream_table(args, "excluded_source")
        reference_combinations = ensure_reference_combinations(
            warehouse, stores.flows, excluded_sources, settings
        )
    inputs = ReportInputs(stores.flows, stores.attributes, reference_combinations)
    return _finalize_run(
        run_reports(selected_reports, inputs, warehouse, settings), warehouse, args
    )


def series(args: Namespace) -> None:
    """Write a JSON report for a single series in the stores."""
    stores = _read_report_inputs(_open_warehouse(args))
    keys = dict(args.keys)
    frames = on_demand.build_single_series_report(
        REPORTS[args.name], keys, stores, _build_settings(args)
    )
    on_demand.write_json(frames, args.output)


def summary(args: Namespace) -> None:
    """Summarize the stored scores for a mode's reports over a date range."""
    warehouse = _open_warehouse(args)
    mode_reports = [spec for spec in REPORTS.values() if spec.mode.name == args.mode]
    scores = union_all(
        ReportTables(warehouse, spec).scores.read() for spec in mode_reports
    )
    statistics = summarize_runs(
        scores, args.start, args.end, [spec.code for spec in mode_reports]
    )
    _show_or_write(statistics.orderBy("report", "run_date", "statistic"), args)


def combinations(args: Namespace) -> None:
    """List the combinations of source, application and endpoint that hourly reports cover."""
    _show_or_write(dashboard.read_stored_combinations(_open_warehouse(args)), args)


def charts(args: Namespace) -> None:
    """Output the chart data for a stored report or one of its series."""
    warehouse = _open_warehouse(args)
    keys = dict(args.keys)
    _show_or_write(
        dashboard.build_report_panels(warehouse, args.name, args.dates, keys), args
    )


def trend(args: Namespace) -> None:
    """Output the MAPE trend across runs for a stored report's series."""
    warehouse = _open_warehouse(args)
    keys = dict(args.keys)
    _show_or_write(dashboard.read_mape_trend(warehouse, args.name, keys), args)


def stream(args: Namespace) -> None:
    """Stream the flow feed's files into the flow store or a live table."""
    warehouse = _open_warehouse(args)
    feed = stream_table(warehouse.spark, args.data, "datapoint_feed")
    if args.into == "store":
        ingest_stream(warehouse.flows, feed, args.interval).awaitTermination()
        return
    table_cls = LIVE_TABLES[args.into]
    extra_inputs = (
        [_read_report_inputs(warehouse).attributes]
        if table_cls is live_tables.UsersPerLocation
        else []
    )
    table = table_cls(
        warehouse.spark, warehouse.path(f"live/{args.into}"), *extra_inputs
    )
    table.follow(feed, args.interval).awaitTermination()


def query(args: Namespace) -> None:
    """Run a named query on a data directory."""
    _show_or_write(discover_queries()[args.name](session(), args.data), args)


def list_queries(args: Namespace) -> None:
    """List the queries available to the query command."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def unused(args: Namespace) -> None:
    """List expired, superseded and orphaned directories that are no longer used by any table."""
    for path in _open_warehouse(args).unused_paths():
        print(path)


def session() -> SparkSession:
    """Return the active SparkSession, creating one if needed."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName("flowtide").getOrCreate()
    )


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(session(), args.warehouse, args.days_per_segment)


def _read_report_inputs(warehouse: Warehouse) -> ReportInputs:
    if not warehouse.flows.exists():
        raise SystemExit(
            f"there is no flow store in {warehouse.root}; run import or ingest first"
        )
    return ReportInputs(warehouse.flows.read(), warehouse.attributes.read())


def _read_upstream_table(args: Namespace, name: str) -> DataFrame:
    return read_upstream(session(), _resolve_upstream(args), name)


def _resolve_upstream(args: Namespace) -> Database | str:
    return (
        _build_database(args.data, args) if args.data.startswith("jdbc:") else args.data
    )


def _build_database(url: str, args: Namespace) -> Database:
    settings_path = args.database_settings
    return Database(
        url, **(json.loads(settings_path.read_text()) if settings_path else {})
    )


def _build_settings(args: Namespace) -> Settings:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    return Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _show_or_write(df: DataFrame, args: Namespace) -> None:
    if args.output:
        FORMATS[args.format].write(df, args.output)
    else:
        df.show(truncate=40)


def _finalize_run(result: RunResult, warehouse: Warehouse, args: Namespace) -> int:
    """Publish the finished reports if requested, and return the run's exit code."""
    if args.publish:
        database = _build_database(args.publish, args)
        for name in result.finished:
            publish_report(database, ReportTables(warehouse, REPORTS[name]))
    failed_names = ", ".join(result.failed) or "none"
    print(f"{len(result.finished)} reports finished; failed: {failed_names}")
    return 1 if result.failed else 0
