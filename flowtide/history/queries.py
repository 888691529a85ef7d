"""Score and forecast history jobs that run on the input tables in a data directory."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from flowtide.functions.epoch import millis_to_date, date_to_millis
from flowtide.history import dashboard, forecasts, scores
from flowtide.operators.joins import lookup_join
from flowtide.operators.series import (
    Metric,
    compute_hourly_points,
    filter_flows_for_metrics,
    with_chart_columns,
)
from flowtide.plans.catalog import HOURLY_REPORTS, REPORTS
from flowtide.plans.metrics import BY_APPLICATION, MEASURED_BANDWIDTH, USERS
from flowtide.reports.combinations import (
    ensure_reference_combinations,
    drop_excluded_sources,
)
from flowtide.reports.job import run_reports
from flowtide.reports.queries import publish_report, read_report_inputs
from flowtide.runtime import (
    checkpoint,
    new_folder,
    union_all,
    materialize_unless_broadcastable,
)
from flowtide.settings import Settings
from flowtide.sources.formats import JSON
from flowtide.sources.run_tables import PER_DATE, PER_REPORT, RunTable
from flowtide.sources.stores import get_max_timestamp
from flowtide.sources.tables import read_table
from flowtide.sources.warehouse import Warehouse


def run_score_summary(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-30",
    end: str = "2024-04-06",
) -> DataFrame:
    """Summarize hourly report scores per run date in ``[start, end)`` and export them as JSON."""
    score_history = read_table(spark, data_dir, "score_history")
    report_codes = [report.code for report in HOURLY_REPORTS]
    summary = checkpoint(scores.summarize_runs(score_history, start, end, report_codes))
    JSON.write(summary, new_folder(spark, "score-summary"))
    return summary


def mean_scores_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the scores of each run across its series."""
    return scores.average_scores_by_run(read_table(spark, data_dir, "score_history"))


def score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run-over-run MAPE trend for each series."""
    return scores.compute_mape_trend(read_table(spark, data_dir, "score_history"))


def latest_scores_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each report's series by their latest MAPE, after filtering out excluded sources."""
    latest_scores = scores.get_latest_scores(
        read_table(spark, data_dir, "score_history")
    )
    excluded_sources = read_table(spark, data_dir, "excluded_source")
    return scores.rank_by_mape(drop_excluded_sources(latest_scores, excluded_sources))


def merge_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay score history into a table that retains all dates; a rerun overwrites its date."""
    return _replay_history(spark, data_dir, "score_history", PER_DATE)


def rotate_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay forecast history into a table that retains only each report's latest run."""
    latest_forecasts = _replay_history(spark, data_dir, "forecast_history", PER_REPORT)
    return latest_forecasts.select(
        "report", *BY_APPLICATION, "ds", "run_date", "attempt", "yhat"
    )


def evaluation_chart_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart actual vs. latest predicted users per application, with history and scores."""
    forecast_history = read_table(spark, data_dir, "forecast_history")
    predictions = forecasts.get_run_rows(
        forecast_history, forecasts.get_latest_run(forecast_history, "p3")
    )
    report_scores = read_table(spark, data_dir, "score_history").filter("report = 'p3'")
    latest_scores = scores.get_latest_scores(report_scores, BY_APPLICATION)
    actuals = _compute_chart_points(
        read_table(spark, data_dir, "datapoint"), USERS, predictions
    )
    return forecasts.build_evaluation_chart(
        actuals, predictions, latest_scores, BY_APPLICATION
    )


def forecast_chart_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart the latest bandwidth forecast per application, with history before its run date."""
    forecast_history = read_table(spark, data_dir, "forecast_history")
    run = forecasts.get_latest_run(forecast_history, "p10")
    before_run = f"time_stamp < {date_to_millis(run.run_date)}" if run else "false"
    flows = read_table(spark, data_dir, "datapoint").filter(before_run)
    forecast = forecasts.get_run_rows(forecast_history, run)
    actuals = _compute_chart_points(flows, MEASURED_BANDWIDTH, forecast)
    chart = forecasts.build_forecast_chart(actuals, forecast, BY_APPLICATION)
    return chart.withColumnRenamed("y", "bandwidth")


def report_chart_frames(
    spark: SparkSession, data_dir: str, name: str = "daily_bandwidth_per_location"
) -> DataFrame:
    """Run a report and build its evaluation and forecast charts from its output tables."""
    return forecasts.build_report_charts(publish_report(spark, data_dir, name))


def warehouse_dashboard(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    names: Sequence[str] = ("daily_users_per_app", "daily_bandwidth_per_app"),
    n_dates: int = dashboard.MAX_DATES,
) -> DataFrame:
    """Populate a warehouse with the last three nightly runs and return charts and score trends.

    Also exports the warehouse's reference combinations as JSON.
    """
    warehouse = Warehouse(spark, root) if root else Warehouse.fresh(spark)
    reports = [REPORTS[name] for name in names]
    inputs = read_report_inputs(spark, data_dir, reports)
    excluded_sources = read_table(spark, data_dir, "excluded_source")
    combinations = ensure_reference_combinations(
        warehouse, inputs.flows, excluded_sources, Settings()
    )
    inputs = replace(inputs, combinations=combinations)
    last_date = millis_to_date(get_max_timestamp(inputs.flows) or 0)
    for run_date in (last_date - timedelta(days_back) for days_back in (2, 1, 0)):
        settings = Settings(run_date=run_date, cut_off=date_to_millis(run_date))
        run_reports(reports, inputs, warehouse, settings).raise_failures()

    JSON.write(
        dashboard.read_stored_combinations(warehouse), new_folder(spark, "combinations")
    )
    return union_all(
        dashboard.build_report_panels(warehouse, name, n_dates) for name in names
    )


def score_past_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored forecast against actuals."""
    forecast_history = read_table(spark, data_dir, "forecast_history")
    return forecasts.score_stored_forecasts(
        forecast_history, read_table(spark, data_dir, "datapoint")
    )


def _compute_chart_points(
    flows: DataFrame, metric: Metric, forecast: DataFrame
) -> DataFrame:
    """Compute hourly points for the forecast's series, dropping other flows before the shuffle."""
    series_keys = materialize_unless_broadcastable(
        forecast.select(*BY_APPLICATION).distinct(), "charted-series"
    )
    metric_flows = filter_flows_for_metrics(flows, [metric]).select(
        *BY_APPLICATION, "time_stamp", *metric.reads
    )
    matched_flows = lookup_join(metric_flows, series_keys, BY_APPLICATION, "semi")
    return with_chart_columns(
        compute_hourly_points(matched_flows, BY_APPLICATION, metric), metric.divisor
    )


def _replay_history(
    spark: SparkSession, data_dir: str, name: str, keep: Sequence[str]
) -> DataFrame:
    history = read_table(spark, data_dir, name)
    table = RunTable(spark, new_folder(spark, name), history.schema, keep)
    table.deliver_all(history.distinct())
    table.discard_superseded()
    return table.read()
