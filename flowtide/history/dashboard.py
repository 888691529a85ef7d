"""Dashboard queries over a warehouse. These read only the report tables, never the raw flows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from flowtide.functions.epoch import DAY_MS
from flowtide.history.forecasts import (
    CHART_DATES,
    build_evaluation_points,
    build_forecast_chart,
)
from flowtide.history.scores import get_latest_scores, compute_mape_trend
from flowtide.plans.catalog import REPORTS
from flowtide.reports.job import ReportTables
from flowtide.runtime import union_all
from flowtide.sources.snapshots import SnapshotTable
from flowtide.sources.warehouse import Warehouse

MAX_DATES = 30

SeriesFilter = Mapping[str, str] | None


class DataUnavailableError(LookupError):
    """Raised when the requested table, report or series is not in the warehouse."""


def read_stored_combinations(warehouse: Warehouse) -> DataFrame:
    """Read the reference combinations covered by the hourly reports."""
    if not warehouse.reference_combinations.exists():
        raise DataUnavailableError(f"{warehouse.root} has no combinations yet")
    return warehouse.reference_combinations.read().drop("count_flag")


def build_report_panels(
    warehouse: Warehouse,
    report_name: str,
    n_dates: int = CHART_DATES,
    series_filter: SeriesFilter = None,
) -> DataFrame:
    """Build all chart data for a stored report, optionally filtered by series key values.

    The ``panel`` column is ``test`` for the latest backtest, ``train`` for the ``n_dates`` dates
    before the backtest, ``forecast`` for the latest forecast, ``history`` for the ``n_dates`` dates
    before the forecast, and ``score`` for the error metrics of each run date.
    """
    if not 1 <= n_dates <= MAX_DATES:
        raise ValueError(f"n_dates must be from 1 to {MAX_DATES}")
    tables = _require_report_tables(warehouse, report_name, series_filter)
    keys = tables.report.keys
    source_tables = tables.data, tables.valid, tables.forecast, tables.scores
    actuals, validation, forecast, scores = (
        _read_series(table, series_filter) for table in source_tables
    )
    evaluation_panels = build_evaluation_points(
        actuals, validation, keys, n_dates
    ).selectExpr(
        *keys, "if(role = 'test', 'test', 'train') AS panel", "ds", "y", "yhat"
    )
    forecast_panels = build_forecast_chart(actuals, forecast, keys, n_dates).selectExpr(
        *keys,
        "role AS panel",
        "ds",
        "if(role = 'history', y, NULL) AS y",
        "if(role = 'forecast', y, NULL) AS yhat",
    )
    midnight_sql = f"timestamp_millis(unix_date(run_date) * {DAY_MS}L)"
    score_panel = get_latest_scores(
        scores.withColumn("ds", expr(midnight_sql)), [*keys, "ds"]
    ).selectExpr(*keys, "'score' AS panel", "ds", "test_rmse", "test_mape")
    panels = union_all([evaluation_panels, forecast_panels, score_panel])
    return panels.select(lit(tables.report.code).alias("report"), "*")


def read_mape_trend(
    warehouse: Warehouse, report_name: str, series_filter: SeriesFilter = None
) -> DataFrame:
    """Return a stored report's run-over-run MAPE trend, optionally filtered by series."""
    return compute_mape_trend(
        _read_series(
            _require_report_tables(warehouse, report_name, series_filter).scores,
            series_filter,
        )
    )


def _require_report_tables(
    warehouse: Warehouse, report_name: str, series_filter: SeriesFilter
) -> ReportTables:
    tables = (
        ReportTables(warehouse, REPORTS[report_name])
        if report_name in REPORTS
        else None
    )
    if tables is None or not tables.scores.exists():
        raise DataUnavailableError(f"{warehouse.root} holds no report {report_name}")
    if series_filter:
        if not set(series_filter) <= set(tables.report.keys):
            raise ValueError(
                f"{report_name} takes the keys {', '.join(tables.report.keys)}"
            )
        if all(
            _read_series(table, series_filter).isEmpty()
            for table in (tables.forecast, tables.scores)
        ):
            raise DataUnavailableError(
                f"{report_name} has no forecast for {dict(series_filter)}"
            )
    return tables


def _read_series(table: SnapshotTable, series_filter: SeriesFilter) -> DataFrame:
    df = table.read()
    for key, value in (series_filter or {}).items():
        df = df.filter(col(key) == value)
    return df
