"""Entry points that run the report jobs on the input tables in a data directory.

Each job writes to a new warehouse in the cluster's shared directory. Single-report jobs return
their stored predictions: ``kind`` is ``forecast`` for steps after a series' last point and
``valid`` for holdout points, which include the actual ``y``; ``n_fit`` is the number of
training points.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from flowtide.functions.epoch import millis_to_date, utc_date
from flowtide.ingest.incremental import import_stores, ingest
from flowtide.plans.catalog import (
    DAILY_REPORTS,
    HOURLY_REPORTS,
    NIGHTLY_REPORTS,
    REPORTS,
    TRACKED_REPORTS,
)
from flowtide.plans.metrics import BY_APPLICATION, BY_LOCATION
from flowtide.plans.report import Report
from flowtide.reports import combinations, on_demand, runs, stored_metrics
from flowtide.reports.inputs import (
    ReportInputs,
    group_by_scan,
    hourly_table,
    union_report_points,
)
from flowtide.reports.job import ReportTables, RunResult, run_report
from flowtide.reports.replay import replay_forecasts
from flowtide.runtime import checkpoint, new_folder, union_all
from flowtide.settings import Settings
from flowtide.sources.formats import JSON
from flowtide.sources.stores import get_max_timestamp
from flowtide.sources.tables import read_feed, read_table
from flowtide.sources.warehouse import Warehouse

_DEFAULT_SERIES = {"source": "192.0.2.1", "application": "DNS"}
_NIGHTLY_SERIES_KEYS = ("report", *BY_APPLICATION, *BY_LOCATION)


def publish_report(
    spark: SparkSession, data_dir: str, name: str, settings: Settings | None = None
) -> ReportTables:
    """Run the named report in a new warehouse and return its output tables."""
    report = REPORTS[name]
    warehouse = Warehouse.fresh(spark)
    settings = settings or Settings()
    inputs = read_report_inputs(spark, data_dir, [report])
    if report.listed_by:
        flows = inputs.flows
        excluded = read_table(spark, data_dir, "excluded_source")
        reference_df = combinations.ensure_reference_combinations(
            warehouse, flows, excluded, settings
        )
        inputs = replace(inputs, combinations=reference_df)
    return run_report(report, inputs, warehouse, settings)


def hourly_response_per_app_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 24 hours of response time per source, application and endpoint."""
    return publish_report(
        spark, data_dir, "hourly_response_per_app_target"
    ).predictions()


def hourly_apps_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 24 hours of application counts per source."""
    return publish_report(spark, data_dir, "hourly_apps_per_source").predictions()


def hourly_users_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 24 hours of users per source and application in the reference combinations."""
    return publish_report(spark, data_dir, "hourly_users_per_app").predictions()


def hourly_bandwidth_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 24 hours of bandwidth per endpoint for sources in the reference combinations."""
    return publish_report(spark, data_dir, "hourly_bandwidth_per_target").predictions()


def hourly_bandwidth_per_app_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 24 hours of bandwidth per source, application and endpoint."""
    return publish_report(
        spark, data_dir, "hourly_bandwidth_per_app_target"
    ).predictions()


def hourly_users_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 24 hours of users per location."""
    return publish_report(spark, data_dir, "hourly_users_per_location").predictions()


def hourly_bandwidth_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 24 hours of bandwidth per location."""
    return publish_report(
        spark, data_dir, "hourly_bandwidth_per_location"
    ).predictions()


def hourly_users_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 24 hours of users per source."""
    return publish_report(spark, data_dir, "hourly_users_per_source").predictions()


def hourly_bandwidth_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 24 hours of bandwidth per source."""
    return publish_report(spark, data_dir, "hourly_bandwidth_per_source").predictions()


def tracked_users_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 48 hours of users per source and tracked application, using full history."""
    return publish_report(spark, data_dir, "tracked_users_per_app").predictions()


def tracked_bandwidth_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 48 hours of bandwidth per source and tracked application, using full history."""
    return publish_report(spark, data_dir, "tracked_bandwidth_per_app").predictions()


def daily_response_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days of peak response time per source and tracked application."""
    return publish_report(spark, data_dir, "daily_response_per_app").predictions()


def daily_apps_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days of peak application counts per source."""
    return publish_report(spark, data_dir, "daily_apps_per_source").predictions()


def daily_users_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days of peak users per source and tracked application."""
    return publish_report(spark, data_dir, "daily_users_per_app").predictions()


def daily_users_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days of peak users per location for tracked applications."""
    return publish_report(spark, data_dir, "daily_users_per_location").predictions()


def daily_bandwidth_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days of peak bandwidth per location for tracked applications."""
    return publish_report(spark, data_dir, "daily_bandwidth_per_location").predictions()


def daily_users_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days of peak users per source for tracked applications."""
    return publish_report(spark, data_dir, "daily_users_per_source").predictions()


def daily_bandwidth_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days of peak bandwidth per source for tracked applications."""
    return publish_report(spark, data_dir, "daily_bandwidth_per_source").predictions()


def daily_bandwidth_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days of peak bandwidth per source and tracked application."""
    return publish_report(spark, data_dir, "daily_bandwidth_per_app").predictions()


def next48_response_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 48 hours of response time per source and tracked application."""
    return publish_report(spark, data_dir, "next48_response_per_app").predictions()


def next48_apps_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 48 hours of application counts per source."""
    return publish_report(spark, data_dir, "next48_apps_per_source").predictions()


def next48_users_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 48 hours of users per source and tracked application."""
    return publish_report(spark, data_dir, "next48_users_per_app").predictions()


def next48_users_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 48 hours of users per location for tracked applications."""
    return publish_report(spark, data_dir, "next48_users_per_location").predictions()


def next48_bandwidth_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 48 hours of bandwidth per location for tracked applications."""
    return publish_report(
        spark, data_dir, "next48_bandwidth_per_location"
    ).predictions()


def next48_users_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 48 hours of users per source for tracked applications."""
    return publish_report(spark, data_dir, "next48_users_per_source").predictions()


def next48_bandwidth_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 48 hours of bandwidth per source for tracked applications."""
    return publish_report(spark, data_dir, "next48_bandwidth_per_source").predictions()


def next48_bandwidth_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 48 hours of bandwidth per source and tracked application."""
    return publish_report(spark, data_dir, "next48_bandwidth_per_app").predictions()


def run_hourly_reports(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Run the nine hourly reports and return the series count, point count and mean MAPE of each."""
    warehouse = Warehouse.fresh(spark)
    settings = settings or Settings()
    flows = read_table(spark, data_dir, "datapoint")
    attributes = read_table(spark, data_dir, "target_attribute")
    excluded = read_table(spark, data_dir, "excluded_source")
    runs.run_hourly_pipeline(
        warehouse, flows, attributes, excluded, settings
    ).raise_failures()
    return runs.summarize_published_reports(warehouse, HOURLY_REPORTS, settings).drop(
        "mode"
    )


def run_tracked_reports(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """If enabled, ingest the feeds and run the tracked reports; return their series and scores."""
    warehouse = Warehouse.fresh(spark)
    settings = settings or Settings()
    _run_if_enabled(runs.tracked_run, warehouse, data_dir, settings)
    series = runs.summarize_published_series(warehouse, TRACKED_REPORTS, settings)
    return series.select(
        "report", *BY_APPLICATION, "n_points", "last_ds", "last_y", "test_mape"
    )


def run_nightly_reports(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """If enabled, ingest, apply retention, then run and summarize the sixteen nightly reports."""
    warehouse = Warehouse.fresh(spark)
    settings = settings or Settings()
    did_run = _run_if_enabled(runs.nightly_run, warehouse, data_dir, settings)
    summary = runs.summarize_published_reports(
        warehouse, NIGHTLY_REPORTS, settings
    ).drop("n_points")
    return summary if did_run else summary.filter("false")


def reference_combinations(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Build the table of combinations with enough measured history to forecast."""
    flows = read_table(spark, data_dir, "datapoint")
    excluded = read_table(spark, data_dir, "excluded_source")
    warehouse = Warehouse.fresh(spark)
    settings = settings or Settings()
    return combinations.ensure_reference_combinations(
        warehouse, flows, excluded, settings
    )


def tracked_combinations(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Rebuild the table of tracked-application combinations with enough history."""
    flows = read_table(spark, data_dir, "datapoint")
    warehouse = Warehouse.fresh(spark)
    settings = settings or Settings()
    return combinations.rebuild_tracked_combinations(warehouse, flows, settings)


def list_available_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the available combinations as JSON and list endpoints per source and application."""
    available_df = checkpoint(
        _load_measured_combinations(spark, data_dir).drop("count_flag")
    )
    JSON.write(available_df, new_folder(spark, "available-combinations"))
    return combinations.build_target_lists(available_df)


def top_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 100 combinations, ten applications and two sources for a reduced run."""
    return combinations.select_top_combinations(
        _load_measured_combinations(spark, data_dir)
    )


def single_series_report(
    spark: SparkSession,
    data_dir: str,
    name: str = "hourly_users_per_app",
    keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Export one series as JSON; return its data, backtest and forecast, labeled by ``frame``."""
    inputs = read_report_inputs(spark, data_dir, [REPORTS[name]])
    frames = on_demand.build_single_series_report(
        REPORTS[name], keys or _DEFAULT_SERIES, inputs, Settings()
    )
    on_demand.write_json(frames, new_folder(spark, "series-report"))
    labels = ("data", "valid", "forecast")
    labeled_dfs = (
        getattr(frames, label).withColumn("frame", lit(label)) for label in labels
    )
    return union_all(labeled_dfs).select("frame", "ds", "y", "yhat")


def answer_series_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a batch of single-series requests and write their outputs as gzipped JSON."""
    requests = read_table(spark, data_dir, "series_request")
    inputs = read_report_inputs(spark, data_dir, HOURLY_REPORTS)
    responses, frames = on_demand.process_requests(requests, inputs, Settings())
    on_demand.write_json(frames, new_folder(spark, "requested-reports"), gzip=True)
    return responses


def replay_earlier_runs(
    spark: SparkSession,
    data_dir: str,
    name: str = "daily_bandwidth_per_source",
    n_runs: int = 7,
) -> DataFrame:
    """Reproduce a report's forecasts for each of the last ``n_runs`` nightly runs."""
    inputs = read_report_inputs(spark, data_dir, [REPORTS[name]])
    max_ts = get_max_timestamp(inputs.flows)
    run_dates = (
        []
        if max_ts is None
        else [millis_to_date(max_ts) - timedelta(n) for n in range(n_runs)]
    )
    return replay_forecasts(REPORTS[name], run_dates, inputs, Settings())


def metric_series_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly input series of all eight daily reports in long format."""
    points = _compute_nightly_points(spark, data_dir)
    return points.selectExpr(
        *_NIGHTLY_SERIES_KEYS, "timestamp_millis(time_stamp) AS ds", "y"
    )


def metric_peaks_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly input series of all eight daily reports to daily peaks."""
    by_day = _compute_nightly_points(spark, data_dir).groupBy(
        *_NIGHTLY_SERIES_KEYS, utc_date().alias("day")
    )
    return by_day.agg(expr("max(y) AS peak"), expr("count(*) AS n_hours"))


def refresh_location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored users and bandwidth per location after a nightly ingest; return the diff."""
    warehouse = Warehouse.fresh(spark)
    settings = Settings()
    location_reports = [
        report for report in DAILY_REPORTS if report.keys == BY_LOCATION
    ]
    _import_stores(warehouse, data_dir)
    before_df = stored_metrics.refresh_hourly_table(
        location_reports, warehouse, settings
    )
    ingest(warehouse, *_read_feeds(spark, data_dir), settings.retention_days)
    after_df = stored_metrics.refresh_hourly_table(
        location_reports, warehouse, settings
    )
    return stored_metrics.diff_location_metrics(before_df, after_df)


def read_report_inputs(
    spark: SparkSession, data_dir: str, reports: Sequence[Report]
) -> ReportInputs:
    """Read the input tables required by the given reports."""
    needs_attributes = any(report.keys == BY_LOCATION for report in reports)
    attributes = (
        read_table(spark, data_dir, "target_attribute") if needs_attributes else None
    )
    return ReportInputs(read_table(spark, data_dir, "datapoint"), attributes)


def _load_measured_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = read_table(spark, data_dir, "datapoint")
    excluded = read_table(spark, data_dir, "excluded_source")
    return combinations.find_measured_combinations(flows, excluded, Settings())


def _compute_nightly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = read_report_inputs(spark, data_dir, DAILY_REPORTS)
    return union_all(
        union_report_points(group, hourly_table(group, inputs, Settings())).drop(
            "value"
        )
        for group in group_by_scan(DAILY_REPORTS)
    )


def _run_if_enabled(
    run: Callable[..., RunResult],
    warehouse: Warehouse,
    data_dir: str,
    settings: Settings,
) -> bool:
    """Seed the stores and call ``run`` only if the feature flag is on; return whether it ran."""
    spark = warehouse.spark
    if not runs.is_feature_enabled(read_table(spark, data_dir, "product_option")):
        return False
    _import_stores(warehouse, data_dir)
    run(warehouse, *_read_feeds(spark, data_dir), settings).raise_failures()
    return True


def _import_stores(warehouse: Warehouse, data_dir: str) -> None:
    table_names = ("datapoint", "target_attribute")
    import_stores(
        warehouse,
        *(read_table(warehouse.spark, data_dir, name) for name in table_names)
    )


def _read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_feed(spark, data_dir, name)
        for name in ("datapoint_feed", "attribute_feed")
    ]
