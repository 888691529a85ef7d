"""Pure-Python reference implementation of the reports, computed per series with exact fractions."""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property
from math import ceil, floor
from typing import NamedTuple

import pyarrow.parquet as pq

HOUR, DAY = 3_600_000, 86_400_000
TRACKED_APPLICATIONS = {"DNS", "DHCP", "Radius", "LDAP", "Kerberos"}
KEYS = {
    "source": ("source",),
    "app": ("source", "application"),
    "target": ("source", "target_address"),
    "app_target": ("source", "application", "target_address"),
    "location": ("location",),
}
HORIZONS = {"hourly": 24, "tracked": 48, "daily": 30, "next48": 48}
MEDIAN, UPPER = Fraction(1, 2), Fraction(3, 4)

Point = tuple[int, Fraction]


class Fit(NamedTuple):
    series: tuple
    kind: str
    history: list[Point]
    targets: list[tuple[int, Fraction | None]]


def quantile(sorted_values: list, q: Fraction) -> Fraction:
    position = q * (len(sorted_values) - 1)
    low = sorted_values[floor(position)]
    high = sorted_values[ceil(position)]
    return low + (high - low) * (position - floor(position))


def remove_outliers(points: list[Point], q: Fraction | None) -> list[Point]:
    if q is None:
        return points
    sorted_values = sorted(y for _, y in points)
    threshold = 2 * quantile(sorted_values, q)
    if sorted_values[-1] - quantile(sorted_values, MEDIAN) < threshold:
        return points
    return [(ts, y) for ts, y in points if y < threshold]


def get_outlier_quantile(report: str, kind: str) -> Fraction | None:
    mode, metric_grouping = report.split("_", 1)
    if metric_grouping in ("apps_per_source", "users_per_app", "users_per_source"):
        return None
    if report == "hourly_bandwidth_per_source":
        return MEDIAN if kind == "valid" else None
    if metric_grouping in ("response_per_app_target", "bandwidth_per_source"):
        return MEDIAN
    return (
        MEDIAN
        if metric_grouping == "bandwidth_per_location" and mode != "hourly"
        else UPPER
    )


@dataclass(frozen=True)
class ReferenceDataset:
    """The input flows in a data directory and the expected results for each report."""

    path: str

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    @cached_property
    def flows(self) -> list[dict]:
        return self.table("datapoint")

    @cached_property
    def combinations(self) -> set[tuple]:
        excluded = {row["source"] for row in self.table("excluded_source")}
        series = self.series("hourly_response_per_app_target", restricted=False)
        return {
            k
            for k, points in series.items()
            if len(points) > 1400 and k[0] not in excluded
        }

    @cached_property
    def locations(self) -> dict[int, set[str]]:
        locations_by_id = defaultdict(set)
        for row in self.table("target_attribute"):
            if row["location"] is not None:
                locations_by_id[row["attribute_id"]].add(row["location"])
        return locations_by_id

    @cache
    def series(self, report: str, restricted: bool = True) -> dict[tuple, list[Point]]:
        mode, metric, _, grouping = report.split("_", 3)
        all_bytes = report in (
            "hourly_bandwidth_per_location",
            "hourly_bandwidth_per_source",
        )
        measured_only = grouping == "app_target" or (
            metric == "bandwidth" and not all_bytes
        )
        hourly_groups = defaultdict(list)
        for row in self.flows:
            if (
                mode != "hourly"
                and metric != "apps"
                and row["application"] not in TRACKED_APPLICATIONS
            ):
                continue
            if measured_only and row["app_rsp_time"] == 0:
                continue
            if grouping == "location":
                keys = [
                    (loc,)
                    for loc in self.locations.get(row["target_attribute_id"], [None])
                ]
            else:
                keys = [tuple(row[key] for key in KEYS[grouping])]
            for key in keys:
                hourly_groups[key, row["time_stamp"]].append(row)

        series = defaultdict(list)
        for (key, ts), rows in hourly_groups.items():
            for group in (
                [[row] for row in rows] if grouping == "app_target" else [rows]
            ):
                y = _compute_metric(metric, group)
                if y > 0 or (y < 0 and not all_bytes):
                    series[key].append((ts - ts % DAY if mode == "daily" else ts, y))
        for key, points in series.items():
            series[key] = sorted(
                dict(sorted(points)).items() if mode == "daily" else points
            )
        if mode == "hourly" and restricted and len(KEYS[grouping]) > 1:
            key_slice = {
                "app": slice(1, 2),
                "target": slice(0, 1),
                "app_target": slice(0, 3),
            }[grouping]
            allowed_keys = {combination[key_slice] for combination in self.combinations}
            return {
                key: points
                for key, points in series.items()
                if key[key_slice] in allowed_keys
            }
        return dict(series)

    def long_series(
        self, report: str, restricted: bool = True
    ) -> dict[tuple, list[Point]]:
        min_len = {"daily": 61, "next48": 90}.get(report.split("_")[0], 1401)
        series = self.series(report, restricted).items()
        return {
            key: points
            for key, points in series
            if len(points) >= min_len and None not in key
        }

    def fits(self, report: str, restricted: bool = True) -> list[Fit]:
        mode = report.split("_")[0]
        horizon = HORIZONS[mode]
        step_ms = DAY if mode == "daily" else HOUR
        fits = []
        for key, all_points in self.long_series(report, restricted).items():
            points = all_points[-90:] if mode == "next48" else all_points
            for kind, train_points in (
                ("forecast", points),
                ("valid", points[:-horizon]),
            ):
                history = remove_outliers(
                    train_points, get_outlier_quantile(report, kind)
                )
                forecast_times = [
                    train_points[-1][0] + step_ms * i for i in range(1, horizon + 1)
                ]
                holdout = [
                    point for point in points[-horizon:] if point[0] in forecast_times
                ]
                targets = (
                    holdout
                    if kind == "valid"
                    else [(ts, None) for ts in forecast_times]
                )
                if len(history) >= (10 if report.endswith("response_per_app") else 2):
                    fits.append(Fit(key, kind, history, targets))
        return fits


def _compute_metric(metric: str, rows: list[dict]) -> Fraction:
    if metric == "bandwidth":
        return Fraction(sum(row["byte_count"] for row in rows), 28800)
    if metric == "response":
        return Fraction(sum(row["app_rsp_time"] for row in rows), len(rows))
    distinct_col = "application" if metric == "apps" else "target_address"
    return Fraction(len({row[distinct_col] for row in rows}))
