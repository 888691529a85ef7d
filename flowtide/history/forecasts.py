"""Compare stored forecasts with actuals to build chart data and retrospective scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from flowtide.history.scores import get_latest_scores
from flowtide.operators.scoring import score
from flowtide.operators.series import aggregate_hourly_metrics, with_date_recency_rank
from flowtide.plans.catalog import TRACKED_REPORTS
from flowtide.plans.metrics import BY_APPLICATION
from flowtide.reports.inputs import union_report_points
from flowtide.reports.job import ReportTables
from flowtide.runtime import union_all
from flowtide.sources.run_tables import Run
from flowtide.sources.schemas import RUN_KEYS

CHART_DATES = 10


def get_latest_run(forecasts: DataFrame, report_code: str) -> Run | None:
    """Return a report's last attempt on its latest run date, or ``None`` if it has no runs."""
    report_runs = forecasts.filter(col("report") == report_code).select(*RUN_KEYS)
    latest_row = report_runs.orderBy(desc("run_date"), desc("attempt")).first()
    return Run(*latest_row) if latest_row else None


def get_run_rows(forecasts: DataFrame, run: Run | None) -> DataFrame:
    """Return the deduplicated rows for a run, or an empty DataFrame if ``run`` is ``None``."""
    if run is None:
        return forecasts.filter("false")
    for name, value in run._asdict().items():
        forecasts = forecasts.filter(col(name) == value)
    return forecasts.distinct()


def build_evaluation_chart(
    actuals: DataFrame,
    predictions: DataFrame,
    scores: DataFrame,
    keys: Sequence[str],
    n_dates: int = CHART_DATES,
) -> DataFrame:
    """Left-join the output of `build_evaluation_points` with ``scores`` (one row per series)."""
    points = build_evaluation_points(actuals, predictions, keys, n_dates)
    return points.join(
        scores.select(*keys, "test_rmse", "test_mape"), list(keys), "left"
    )


def build_evaluation_points(
    actuals: DataFrame,
    predictions: DataFrame,
    keys: Sequence[str],
    n_dates: int = CHART_DATES,
) -> DataFrame:
    """Return ``test`` points with actual and predicted values, plus the preceding ``history``.

    ``actuals`` holds a report's points, and ``predictions`` holds one ``yhat`` per series and
    ``ds``. History is limited to ``n_dates`` dates. Series with no test points are excluded.
    """
    non_null_predictions = predictions.filter("yhat IS NOT NULL").select(
        *keys, "ds", "yhat"
    )
    test_start_sql = (
        f"min(if(yhat IS NULL, NULL, ds)) OVER (PARTITION BY {', '.join(keys)})"
    )
    points = (
        actuals.join(non_null_predictions, [*keys, "ds"], "left")
        .selectExpr(
            "*",
            "if(yhat IS NULL, 'history', 'test') AS role",
            f"{test_start_sql} AS start",
        )
        .filter("role = 'test' OR ds < start")
    )
    return (
        with_date_recency_rank(points, [*keys, "role"])
        .filter(f"role = 'test' OR date_age <= {n_dates}")
        .select(*keys, "role", "ds", "y", "yhat")
    )


def build_forecast_chart(
    actuals: DataFrame,
    forecast: DataFrame,
    keys: Sequence[str],
    n_dates: int = CHART_DATES,
) -> DataFrame:
    """Union each forecast series' recent ``history`` and ``forecast`` into one ``y`` column."""
    matched_actuals = actuals.join(forecast.select(*keys), list(keys), "semi")
    history = with_date_recency_rank(matched_actuals, keys).filter(
        f"date_age <= {n_dates}"
    )
    return history.selectExpr(*keys, "'history' AS role", "ds", "y").unionByName(
        forecast.selectExpr(*keys, "'forecast' AS role", "ds", "yhat AS y")
    )


def build_report_charts(tables: ReportTables, n_dates: int = CHART_DATES) -> DataFrame:
    """Build a stored report's evaluation and forecast charts, labelled by a ``chart`` column."""
    keys = tables.report.keys
    actuals = tables.data.read()
    scores = get_latest_scores(tables.scores.read(), keys)
    charts = {
        "evaluation": build_evaluation_chart(
            actuals, tables.valid.read(), scores, keys, n_dates
        ),
        "forecast": build_forecast_chart(
            actuals, tables.forecast.read(), keys, n_dates
        ),
    }
    return union_all(
        df.select(lit(name).alias("chart"), "*") for name, df in charts.items()
    )


def score_stored_forecasts(forecasts: DataFrame, flows: DataFrame) -> DataFrame:
    """Score all stored per-application user and bandwidth forecasts against observed flows.

    Only flows within the forecast time range are read.
    """
    start_ms, end_ms = forecasts.selectExpr(
        "unix_millis(min(ds))", "unix_millis(max(ds))"
    ).first()
    observed_flows = flows.filter(col("time_stamp").between(lit(start_ms), lit(end_ms)))
    hourly_metrics = aggregate_hourly_metrics(
        observed_flows, BY_APPLICATION, [r.metric for r in TRACKED_REPORTS]
    )
    actuals = union_report_points(TRACKED_REPORTS, hourly_metrics).selectExpr(
        "report", *BY_APPLICATION, "timestamp_millis(time_stamp) AS ds", "y"
    )
    predictions = forecasts.filter("yhat IS NOT NULL").distinct()
    joined = predictions.join(actuals, ["report", *BY_APPLICATION, "ds"])
    return score(joined, [*RUN_KEYS, *BY_APPLICATION])
