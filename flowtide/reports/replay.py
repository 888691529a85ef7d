"""Replay forecasts as of past run dates to backtest model changes."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from flowtide.functions.epoch import date_to_millis, utc_date
from flowtide.operators.fits import FORECAST
from flowtide.operators.forecasting import predict_additive
from flowtide.plans.report import Report
from flowtide.reports.frames import prepare_report_fits
from flowtide.reports.inputs import ReportInputs, hourly_table, get_report_points
from flowtide.settings import Settings


def replay_forecasts(
    report: Report, run_dates: Sequence[date], inputs: ReportInputs, settings: Settings
) -> DataFrame:
    """Forecast for each run date using only flows before that date, without writing outputs.

    No point spans a day boundary, so the flows are aggregated once and the points are then
    filtered by each run's cutoff.
    """
    cut_offs = sorted({date_to_millis(run_date) for run_date in run_dates})
    settings = replace(settings, cut_off=max(cut_offs, default=0))
    points = (
        get_report_points(report, hourly_table([report], inputs, settings))
        .withColumn("cut_off", explode(lit(cut_offs).cast("array<bigint>")))
        .filter("time_stamp < cut_off")
    )
    fits = prepare_report_fits(report, points, settings, ["cut_off"]).filter(
        f"kind = '{FORECAST}'"
    )
    return predict_additive(fits, ["cut_off", *report.keys], report.model).select(
        utc_date("cut_off").alias("run_date"),
        *report.keys,
        "ds",
        "n_points",
        "n_fit",
        "yhat",
    )
