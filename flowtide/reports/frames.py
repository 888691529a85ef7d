"""Build a report's four outputs as lazy DataFrames: data, backtest, forecast and scores."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from flowtide.operators.fits import FORECAST, VALIDATION, prepare_fits, prepare_row_fits
from flowtide.operators.forecasting import predict_additive
from flowtide.operators.scoring import score, with_errors
from flowtide.operators.series import with_chart_columns
from flowtide.plans.report import Report
from flowtide.runtime import checkpoint
from flowtide.settings import Settings


class ReportFrames(NamedTuple):
    """A report's output DataFrames, each starting with the series key columns.

    Attributes:
        data: All points, including those of series too short to forecast.
        valid: The held-out validation points with their predictions and errors.
        forecast: The predictions after each series' last point.
        scores: One row per series with scored held-out points.
    """

    data: DataFrame
    valid: DataFrame
    forecast: DataFrame
    scores: DataFrame


def prepare_report_fits(
    report: Report,
    points: DataFrame,
    settings: Settings,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Prepare a report's fits, skipping series with a null key (flows without a location)."""
    prepare = prepare_row_fits if report.metric.per_row else prepare_fits
    keyed_points = points.dropna(subset=list(report.keys))
    return prepare(
        keyed_points, [*extra_keys, *report.keys], report.fit_rules(settings)
    )


def split_outputs(
    data: DataFrame, predictions: DataFrame, keys: Sequence[str]
) -> ReportFrames:
    """Split predictions into backtest and forecast outputs, and score the backtest."""
    validation = predictions.filter(f"kind = '{VALIDATION}'")
    scoring_input = validation.withColumnRenamed("n_points", "series_length")
    return ReportFrames(
        data=data,
        valid=with_errors(validation.select(*keys, "ds", "n_fit", "y", "yhat")),
        forecast=predictions.filter(f"kind = '{FORECAST}'").select(
            *keys, "ds", "n_fit", "yhat"
        ),
        scores=score(scoring_input, [*keys, "series_length"]),
    )


def report_frames(
    report: Report, points: DataFrame, settings: Settings
) -> ReportFrames:
    """Fit a report's series once and return its four outputs."""
    predictions = predict_additive(
        prepare_report_fits(report, points, settings), report.keys, report.model
    )
    data = with_chart_columns(points, report.metric.divisor)
    return split_outputs(
        data, checkpoint(predictions.hint("rebalance", *report.keys)), report.keys
    )
