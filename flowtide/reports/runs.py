"""The scheduled hourly, tracked and nightly pipelines, and summaries of their outputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from flowtide.ingest.incremental import ingest
from flowtide.plans.catalog import HOURLY_REPORTS, NIGHTLY_REPORTS, TRACKED_REPORTS
from flowtide.plans.report import Report
from flowtide.reports.combinations import ensure_reference_combinations
from flowtide.reports.inputs import ReportInputs, group_by_scan
from flowtide.reports.job import ReportTables, RunResult, run_reports
from flowtide.reports.stored_metrics import refresh_hourly_table
from flowtide.runtime import create_literal_df, union_all
from flowtide.settings import Settings
from flowtide.sources.schemas import SERIES_KEYS
from flowtide.sources.warehouse import Warehouse

# The product option that enables the tracked and nightly runs, and the values that enable it.
FEATURE_FLAG = "analytics.beta_features"
ENABLED_VALUES = ("true", "True", "TRUE")


def is_feature_enabled(options: DataFrame) -> bool:
    """Return whether any product option row enables the feature flag."""
    is_enabled = (col("option_key") == FEATURE_FLAG) & col("option_value").isin(
        *ENABLED_VALUES
    )
    return not options.filter(is_enabled).isEmpty()


def run_hourly_pipeline(
    warehouse: Warehouse,
    flows: DataFrame,
    attributes: DataFrame,
    excluded: DataFrame,
    settings: Settings,
) -> RunResult:
    """Create the reference combinations if missing, then run the nine hourly reports."""
    combinations = ensure_reference_combinations(warehouse, flows, excluded, settings)
    inputs = ReportInputs(flows, attributes, combinations)
    return run_reports(HOURLY_REPORTS, inputs, warehouse, settings)


def tracked_run(
    warehouse: Warehouse,
    flow_feed: DataFrame,
    attribute_feed: DataFrame,
    settings: Settings,
) -> RunResult:
    """Ingest both feeds with no retention limit, then run the two tracked reports."""
    ingest(warehouse, flow_feed, attribute_feed, retention_days=None)
    return _run_on_stores(TRACKED_REPORTS, warehouse, settings)


def nightly_run(
    warehouse: Warehouse,
    flow_feed: DataFrame,
    attribute_feed: DataFrame,
    settings: Settings,
) -> RunResult:
    """Ingest both feeds and apply flow store retention, then run the sixteen nightly reports."""
    ingest(warehouse, flow_feed, attribute_feed, settings.retention_days)
    return _run_on_stores(NIGHTLY_REPORTS, warehouse, settings)


def summarize_published_series(
    warehouse: Warehouse, reports: Sequence[Report], settings: Settings
) -> DataFrame:
    """Summarize each series in the reports' output tables that is long enough to forecast.

    Returns ``report``, ``mode``, the series keys, ``n_points``, the latest point as ``last_ds``
    and ``last_y``, and the ``test_mape`` for the run date, if any. Scored series are still
    included after a scores-only run.
    """
    dfs = []
    for report in reports:
        tables = ReportTables(warehouse, report)
        literal_exprs = [
            f"'{report.code}' AS report",
            f"'{report.mode.name}' AS mode",
            f"{report.fit_rules(settings).min_points} AS min_points",
        ]
        points = tables.data.read().dropna(subset=list(report.keys))
        scores = tables.scores.read_date(settings.run_date)
        dfs.append(points.selectExpr(*literal_exprs, *report.keys, "ds", "y"))
        dfs.append(
            scores.selectExpr(
                *literal_exprs, *SERIES_KEYS, "series_length", "test_mape"
            )
        )
    return (
        union_all(dfs)
        .groupBy("report", "mode", "min_points", *SERIES_KEYS)
        .agg(
            expr("greatest(count(ds), max(series_length)) AS n_points"),
            expr("max(ds) AS last_ds"),
            expr("max_by(y, ds) AS last_y"),
            expr("max(test_mape) AS test_mape"),
        )
        .filter("n_points >= min_points")
        .drop("min_points")
    )


def summarize_published_reports(
    warehouse: Warehouse, reports: Sequence[Report], settings: Settings
) -> DataFrame:
    """Aggregate `summarize_published_series` to one row per report, including empty reports.

    Scores-only runs store their totals in the score metadata, so unscored series are counted too.
    """
    totals = []
    for report in reports:
        meta = {} if settings.write_outputs else _read_score_metadata(warehouse, report)
        totals.append(
            (report.code, report.mode.name, meta.get("n_series"), meta.get("n_points"))
        )
    schema = "report string, mode string, all_series bigint, all_points bigint"
    totals_df = create_literal_df(warehouse.spark, totals, schema)
    return (
        union_all([summarize_published_series(warehouse, reports, settings), totals_df])
        .groupBy("report", "mode")
        .agg(
            expr("coalesce(max(all_series), count(n_points)) AS n_series"),
            expr("coalesce(max(all_points), sum(n_points), 0) AS n_points"),
            expr("avg(test_mape) AS mean_mape"),
        )
    )


def _read_score_metadata(
    warehouse: Warehouse, report: Report
) -> Mapping[str, int | None]:
    return ReportTables(warehouse, report).scores.snapshot().notes


def _run_on_stores(
    reports: Sequence[Report], warehouse: Warehouse, settings: Settings
) -> RunResult:
    """Run reports using hourly metrics persisted between runs."""
    # A resumed run may cover only part of a group, but still uses the full group's table.
    group_by_report = {
        report: group for group in group_by_scan(reports) for report in group
    }

    def refresh_group_table(pending_reports: Sequence[Report]) -> DataFrame:
        return refresh_hourly_table(
            group_by_report[pending_reports[0]], warehouse, settings
        )

    inputs = ReportInputs(warehouse.flows.read(), warehouse.attributes.read())
    return run_reports(reports, inputs, warehouse, settings, refresh_group_table)
