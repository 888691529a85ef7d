"""Build report time series from source tables, sharing scans between reports where possible."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flowtide.functions.epoch import DAY_MS
from flowtide.operators.joins import lookup_join
from flowtide.operators.series import (
    get_attribute_locations,
    compute_daily_peaks,
    aggregate_hourly_metrics,
    filter_by_applications,
    select_metric_points,
    filter_flows_for_metrics,
    with_location,
)
from flowtide.plans.metrics import BY_LOCATION
from flowtide.plans.report import Report
from flowtide.runtime import materialize_unless_broadcastable
from flowtide.settings import Settings


@dataclass(frozen=True)
class ReportInputs:
    """Input DataFrames for reports.

    Attributes:
        flows: The flow records.
        attributes: The endpoint attributes, required only by location reports.
        combinations: The reference combinations to filter on, or None to skip that filter.
    """

    flows: DataFrame
    attributes: DataFrame | None = None
    combinations: DataFrame | None = None


def group_by_scan(reports: Iterable[Report]) -> list[list[Report]]:
    """Group the reports that aggregate the same flows by the same keys."""
    groups: dict[tuple, list[Report]] = {}
    for report in reports:
        scan_key = (
            report.keys,
            report.tracked_only,
            report.listed_by,
            report.metric.per_row,
        )
        groups.setdefault(scan_key, []).append(report)
    return list(groups.values())


def hourly_table(
    group: Sequence[Report],
    inputs: ReportInputs,
    settings: Settings,
    key_filter: DataFrame | None = None,
) -> DataFrame:
    """Aggregate metrics per series and hour for one report group from `group_by_scan`.

    ``key_filter`` holds distinct values of a subset of the key columns and restricts the result
    to matching series. Its other columns are passed through to the result.
    """
    first_report = group[0]
    metrics = list(dict.fromkeys(report.metric for report in group))
    input_columns = list(
        dict.fromkeys(column for metric in metrics for column in metric.reads)
    )
    if (
        key_filter is None
        and first_report.listed_by
        and inputs.combinations is not None
    ):
        key_filter = inputs.combinations.select(*first_report.listed_by).distinct()

    # Apply all filters first because Spark cannot push predicates through a salted join.
    flows = filter_flows_for_metrics(inputs.flows, metrics)
    if settings.cut_off is not None:
        flows = flows.filter(f"time_stamp < {settings.cut_off}")
    if first_report.tracked_only:
        flows = filter_by_applications(flows, settings.tracked_applications)

    if first_report.keys == BY_LOCATION:
        if inputs.attributes is None:
            raise ValueError(f"{first_report.name} needs the endpoint attributes")
        locations = get_attribute_locations(inputs.attributes)
        if key_filter is None:
            return aggregate_hourly_metrics(
                with_location(flows, locations, input_columns),
                first_report.keys,
                metrics,
            )
        endpoints = materialize_unless_broadcastable(
            locations.join(key_filter, "location"), "wanted-endpoints"
        )
        return aggregate_hourly_metrics(
            with_location(flows, endpoints, input_columns, "inner"),
            key_filter.columns,
            metrics,
        )

    flows = flows.select(
        *dict.fromkeys([*first_report.keys, "time_stamp", *input_columns])
    )
    if key_filter is None:
        return aggregate_hourly_metrics(flows, first_report.keys, metrics)
    join_keys = [column for column in key_filter.columns if column in first_report.keys]
    flows = lookup_join(
        flows,
        materialize_unless_broadcastable(key_filter, "wanted-series"),
        join_keys,
        "inner",
    )
    return aggregate_hourly_metrics(
        flows, list(dict.fromkeys([*first_report.keys, *key_filter.columns])), metrics
    )


def get_report_points(report: Report, hourly: DataFrame) -> DataFrame:
    """Select a report's points from its group's hourly table, using peaks for a daily grain."""
    points = select_metric_points(hourly, report.keys, report.metric)
    return (
        compute_daily_peaks(points, report.keys)
        if report.mode.step_ms == DAY_MS
        else points
    )


def union_report_points(group: Sequence[Report], hourly: DataFrame) -> DataFrame:
    """Unpivot a group's hourly metrics into rows of ``report`` code, ``value`` and scaled ``y``."""
    struct_exprs = ", ".join(
        f"if({r.metric.is_point}, named_struct('report', '{r.code}',"
        f" 'value', {r.metric.name}, 'y', {r.metric.name} / {r.metric.divisor}), NULL)"
        for r in group
    )
    unpivoted = hourly.selectExpr("*", f"inline(array({struct_exprs}))").filter(
        "report IS NOT NULL"
    )
    return unpivoted.drop(*(report.metric.name for report in group))
