"""On-demand reports for specific series, requested individually or in a batch."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_json

from flowtide.operators.fits import FitRules, prepare_row_fits
from flowtide.operators.forecasting import predict_additive
from flowtide.operators.joins import lookup_join
from flowtide.operators.series import sort_series_within_partitions
from flowtide.plans.catalog import HOURLY_REPORTS
from flowtide.plans.report import Report
from flowtide.reports.combinations import SLASH_PLACEHOLDER
from flowtide.reports.frames import ReportFrames, report_frames, split_outputs
from flowtide.reports.inputs import (
    ReportInputs,
    group_by_scan,
    hourly_table,
    get_report_points,
    union_report_points,
)
from flowtide.runtime import (
    checkpoint,
    materialize,
    run_concurrently,
    union_all,
    materialize_unless_broadcastable,
)
from flowtide.settings import Settings
from flowtide.sources.formats import JSON, UTC_TEXT_OPTIONS
from flowtide.sources.schemas import SERIES_KEYS

_REQUEST_KEYS = ("report", *SERIES_KEYS)

# Null struct fields compare as equal, making joins null-safe for keys a report doesn't use.
_SERIES_STRUCT_EXPR = f"struct({', '.join(_REQUEST_KEYS)}) AS series"


def build_single_series_report(
    report: Report, keys: Mapping[str, str], inputs: ReportInputs, settings: Settings
) -> ReportFrames:
    """Build a report for the series matching ``keys``; the filters are pushed down to the scans."""
    if set(keys) != set(report.keys):
        raise ValueError(f"{report.name} takes the keys {', '.join(report.keys)}")
    if "location" in keys and inputs.attributes is not None:
        endpoints = inputs.attributes.filter(col("location") == keys["location"])
        endpoints = materialize_unless_broadcastable(
            endpoints.select("attribute_id", "location"), "site-endpoints"
        )
        inputs = replace(inputs, attributes=endpoints)
    hourly = hourly_table([report], inputs, settings)
    for key, value in keys.items():
        hourly = hourly.filter(col(key) == value)
    return report_frames(
        report, checkpoint(get_report_points(report, hourly)), settings
    )


def write_json(frames: ReportFrames, output_dir: str, gzip: bool = False) -> None:
    """Write each of the four outputs as JSON records to a subdirectory named after it.

    Every record repeats its field names and series keys, so use ``gzip`` for many series.
    """
    write = (JSON.gzipped() if gzip else JSON).write
    writes = [
        partial(write, df, f"{output_dir}/{name}")
        for name, df in frames._asdict().items()
    ]
    run_concurrently(frames.data.sparkSession, writes)


def process_requests(
    requests: DataFrame, inputs: ReportInputs, settings: Settings
) -> tuple[DataFrame, ReportFrames]:
    """Process hourly report requests, deduplicating series so each is fitted only once.

    Returns one response per request, with its ``status``, ``n_points``, ``last_ds`` and
    ``forecast_json``, and the four outputs for all requested series.
    """
    normalized = _normalize_request_keys(requests)
    requested_series = materialize(
        normalized.select(*_REQUEST_KEYS).distinct(), "requested-series"
    )
    points = materialize(
        _compute_requested_points(requested_series, inputs, settings),
        "requested-points",
    )
    predictions = materialize(_predict(points, settings), "requested-predictions")
    data = points.selectExpr(*_REQUEST_KEYS, "timestamp_millis(time_stamp) AS ds", "y")
    frames = split_outputs(data, predictions, _REQUEST_KEYS)

    series_key = expr(_SERIES_STRUCT_EXPR)
    series_stats = data.groupBy(series_key).agg(
        expr("count(*) AS found"), expr("max(ds) AS last_ds")
    )
    forecast_array = expr("sort_array(collect_list(struct(ds, yhat)))")
    forecasts = frames.forecast.groupBy(series_key).agg(
        to_json(forecast_array, UTC_TEXT_OPTIONS).alias("forecast")
    )
    results = materialize_unless_broadcastable(
        series_stats.join(forecasts, "series", "left"), "answers"
    )
    has_enough_points = f"found > {settings.combination_gate}"
    responses = lookup_join(
        normalized.select("request_id", series_key), results, ["series"]
    ).selectExpr(
        "request_id",
        f"""CASE WHEN series.report IS NULL THEN 'unknown_report'
                 WHEN {has_enough_points} THEN 'ok' ELSE 'too_short' END AS status""",
        "coalesce(found, 0) AS n_points",
        "last_ds",
        f"if({has_enough_points}, coalesce(forecast, '[]'), NULL) AS forecast_json",
    )
    return responses, frames


def _normalize_request_keys(requests: DataFrame) -> DataFrame:
    """Unescape address slashes, and null out unknown report codes and keys a report doesn't use."""

    def build_key_expr(column: str) -> str:
        codes = [f"'{r.code}'" for r in HOURLY_REPORTS if column in ("report", *r.keys)]
        return f"if(report IN ({', '.join(codes)}), {column}, NULL) AS {column}"

    address = expr(f"replace(target_address, '{SLASH_PLACEHOLDER}', '/')")
    unescaped = requests.withColumn("target_address", address)
    return unescaped.selectExpr("request_id", *map(build_key_expr, _REQUEST_KEYS))


def _compute_requested_points(
    requested_series: DataFrame, inputs: ReportInputs, settings: Settings
) -> DataFrame:
    """Compute points for the requested series, using one scan for reports that share keys."""
    requested_codes = {
        code for (code,) in requested_series.select("report").distinct().collect()
    }
    point_dfs = [
        requested_series.selectExpr(
            "*", "0L AS time_stamp", "0L AS value", "0D AS y"
        ).filter("false")
    ]
    for group in group_by_scan(
        report for report in HOURLY_REPORTS if report.code in requested_codes
    ):
        group_series = requested_series.filter(
            col("report").isin([report.code for report in group])
        )
        codes = expr("concat_ws(',', sort_array(collect_set(report))) AS asked_for")
        key_filter = group_series.groupBy(*group[0].keys).agg(codes)
        points = union_report_points(
            group, hourly_table(group, inputs, settings, key_filter)
        )
        point_dfs.append(
            points.filter("find_in_set(report, asked_for) > 0").drop("asked_for")
        )
    return sort_series_within_partitions(union_all(point_dfs), _REQUEST_KEYS)


def _predict(points: DataFrame, settings: Settings) -> DataFrame:
    """Fit and predict the series of all hourly reports in one pass, using per-report fit rules."""
    (model,) = {report.model for report in HOURLY_REPORTS}
    rules = {report.code: report.fit_rules(settings) for report in HOURLY_REPORTS}
    keyed_points = points.selectExpr(_SERIES_STRUCT_EXPR, "time_stamp", "value")
    fits = prepare_row_fits(
        keyed_points, ["series"], FitRules.chosen_by("series.report", rules)
    )
    predictions = predict_additive(fits, ["series"], model).hint("rebalance", "series")
    return predictions.select("series.*", "*").drop("series")
