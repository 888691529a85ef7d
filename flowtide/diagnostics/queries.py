"""Queries that run the time series diagnostics on the flows in a data directory."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from flowtide.diagnostics import baselines, dependence, order_search, tuning
from flowtide.operators.fits import FORECAST, VALIDATION, FitRules, prepare_fits
from flowtide.operators.forecasting import predict_linear_baseline
from flowtide.operators.scoring import score
from flowtide.operators.series import (
    ValueFilter,
    Metric,
    compute_daily_peaks,
    compute_hourly_points,
)
from flowtide.plans.catalog import HOURLY, REPORTS
from flowtide.plans.metrics import (
    BY_APPLICATION,
    BY_COMBINATION,
    BY_SOURCE,
    MEASURED_BANDWIDTH,
    MEASURED_RESPONSE,
    ROW_RESPONSE,
)
from flowtide.profiling.flows import count_roles
from flowtide.reports.inputs import hourly_table, get_report_points
from flowtide.reports.queries import publish_report, read_report_inputs
from flowtide.settings import Settings
from flowtide.sources.tables import read_table
from flowtide.sources.warehouse import Warehouse

_NEXT_DAY_FIT_RULES = FitRules(
    HOURLY.step_ms, HOURLY.horizon, min_points=HOURLY.length_gate + 1
)


def mask_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask outliers in each application's hourly bytes, with one column per outlier rule."""
    points = _read_hourly_points(spark, data_dir, BY_APPLICATION, MEASURED_BANDWIDTH)
    return baselines.compare_outlier_rules(points, BY_APPLICATION)


def trend_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 24 hours of bandwidth per application with linear trend, hour and weekday terms."""
    points = _read_hourly_points(spark, data_dir, BY_APPLICATION, MEASURED_BANDWIDTH)
    rules = replace(_NEXT_DAY_FIT_RULES, divisor=MEASURED_BANDWIDTH.divisor)
    fits = prepare_fits(points, BY_APPLICATION, rules, [FORECAST])
    forecast = predict_linear_baseline(fits, BY_APPLICATION, ["hour", "weekday"])
    return forecast.select(*BY_APPLICATION, "ds", "trend", "yhat")


def trend_season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a linear trend with weekday terms on 30 days of peak bandwidth per application."""
    report = REPORTS["daily_bandwidth_per_app"]
    peaks = compute_daily_peaks(
        _read_hourly_points(spark, data_dir, report.keys, report.metric), report.keys
    )
    fits = prepare_fits(peaks, report.keys, report.fit_rules(Settings()), [VALIDATION])
    holdout_predictions = predict_linear_baseline(fits, report.keys, ["weekday"])
    return score(holdout_predictions, [*report.keys, "n_points", "n_fit"]).selectExpr(
        *report.keys,
        "n_points AS series_length",
        "n_fit",
        "n_scored",
        "test_rmse",
        "test_mape",
        "median_error_rate",
    )


def mean_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the mean baseline on each combination's response time, as a benchmark for models."""
    points = _read_hourly_points(
        spark,
        data_dir,
        BY_COMBINATION,
        replace(ROW_RESPONSE, keep=ValueFilter.POSITIVE),
    )
    return baselines.score_mean_baseline(
        points, BY_COMBINATION, _NEXT_DAY_FIT_RULES
    ).selectExpr(
        *BY_COMBINATION,
        "series_length",
        "n_scored",
        "train_mean",
        "test_rmse AS mean_rmse",
        "test_mape AS mean_mape",
    )


def forecast_skill_by_role(
    spark: SparkSession, data_dir: str, name: str = "hourly_bandwidth_per_app_target"
) -> DataFrame:
    """Join each combination's model scores with its mean baseline scores and endpoint role counts.

    Shows whether the model beats the baseline enough to justify its cost, for servers or clients.
    """
    settings = Settings()
    tables = publish_report(spark, data_dir, name, settings)
    points = tables.data.read().select(*BY_COMBINATION, "time_stamp", "value")
    baseline_scores = baselines.score_mean_baseline(
        points, BY_COMBINATION, tables.report.fit_rules(settings)
    )
    skill_scores = baselines.compute_skill_scores(
        tables.scores.read(), baseline_scores, BY_COMBINATION
    )
    stores = (
        read_table(spark, data_dir, table)
        for table in ("datapoint", "target_attribute")
    )
    return skill_scores.join(count_roles(*stores), list(BY_COMBINATION))


def changepoint_forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each source's hourly users into the report model's trend and seasonality."""
    report = REPORTS["hourly_users_per_source"]
    points = _read_hourly_points(spark, data_dir, report.keys, report.metric)
    rules = report.fit_rules(Settings())
    return baselines.compute_model_components(points, report.keys, rules, report.model)


def tune_forecast_priors(
    spark: SparkSession, data_dir: str, name: str = "daily_bandwidth_per_app"
) -> DataFrame:
    """Backtest each series with all four pairs of prior scales and store the best pair."""
    report, settings = REPORTS[name], Settings()
    hourly = hourly_table(
        [report], read_report_inputs(spark, data_dir, [report]), settings
    )
    trials = tuning.backtest_priors(report, get_report_points(report, hourly), settings)
    tuning.store_best_priors(Warehouse.fresh(spark), report, trials)
    return trials


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-point rolling mean and standard deviation of response time per application."""
    return dependence.rolling_statistics(
        _read_hourly_points(spark, data_dir), BY_APPLICATION
    )


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each application's response time up to lag 40."""
    return dependence.autocorrelation(
        _read_hourly_points(spark, data_dir), BY_APPLICATION
    )


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial autocorrelation of each application's response time up to lag 40."""
    return dependence.partial_autocorrelation(
        _read_hourly_points(spark, data_dir), BY_APPLICATION
    )


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each application's response time for a unit root."""
    return dependence.run_adf_test(_read_hourly_points(spark, data_dir), BY_APPLICATION)


def stationarity_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each application's ADF statistic at the 1%, 5% and 10% significance levels."""
    return dependence.stationarity_by_level(
        _read_hourly_points(spark, data_dir), BY_APPLICATION
    )


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 32 ARIMA orders on each source's response time and flag the best."""
    return order_search.search_orders(
        _read_hourly_points(spark, data_dir, BY_SOURCE), BY_SOURCE
    )


def arima_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's response time with the fitted values from its best ARIMA order."""
    return order_search.fitted_values(
        _read_hourly_points(spark, data_dir, BY_SOURCE), BY_SOURCE
    )


def _read_hourly_points(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = BY_APPLICATION,
    metric: Metric = MEASURED_RESPONSE,
) -> DataFrame:
    return compute_hourly_points(read_table(spark, data_dir, "datapoint"), keys, metric)
