"""Catalog of the 27 reports, grouped into four modes."""

from dataclasses import replace
from functools import partial

from flowtide.functions.epoch import DAY_MS, HOUR_MS
from flowtide.functions.quartiles import OutlierRule
from flowtide.models.additive import DAILY_SEASONALITY, WEEKLY_SEASONALITY
from flowtide.plans.metrics import (
    APPLICATIONS,
    BANDWIDTH,
    BY_APPLICATION,
    BY_COMBINATION,
    BY_LOCATION,
    BY_SOURCE,
    BY_TARGET,
    MEASURED_BANDWIDTH,
    RESPONSE,
    ROW_BANDWIDTH,
    ROW_RESPONSE,
    USERS,
)
from flowtide.plans.report import ReportMode, Report
from flowtide.settings import HOURLY_LENGTH_THRESHOLD

_ALL_SEASONALITIES = (DAILY_SEASONALITY, WEEKLY_SEASONALITY)

HOURLY = ReportMode(
    "hourly",
    HOUR_MS,
    24,
    HOURLY_LENGTH_THRESHOLD,
    _ALL_SEASONALITIES,
    dated=False,
    exports_csv=True,
)
TRACKED = ReportMode(
    "tracked", HOUR_MS, 48, HOURLY_LENGTH_THRESHOLD, _ALL_SEASONALITIES
)
DAILY = ReportMode("daily", DAY_MS, 30, 60, (WEEKLY_SEASONALITY,))
NEXT48 = ReportMode("next48", HOUR_MS, 48, 60, (DAILY_SEASONALITY,), last_points=90)

_MEDIAN = OutlierRule.MEDIAN
_QUARTILE = OutlierRule.UPPER_QUARTILE

_hourly_report = partial(Report, HOURLY)
_tracked_report = partial(Report, TRACKED, tracked_only=True)

# Prior scales (changepoint, seasonality): less trend flexibility for counts, weaker seasonality
# for traffic.
_daily_count_report = partial(Report, DAILY, priors=(0.03, 0.2), tracked_only=True)
_daily_traffic_report = partial(Report, DAILY, priors=(0.1, 0.05), tracked_only=True)
_NEXT48_PRIORS = {"p2": (0.2, 0.2)}

HOURLY_REPORTS = (
    _hourly_report(
        "p1",
        "response_per_app_target",
        BY_COMBINATION,
        ROW_RESPONSE,
        _MEDIAN,
        listed_by=BY_COMBINATION,
    ),
    _hourly_report("p2", "apps_per_source", BY_SOURCE, APPLICATIONS),
    _hourly_report(
        "p3", "users_per_app", BY_APPLICATION, USERS, listed_by=("application",)
    ),
    _hourly_report(
        "p4",
        "bandwidth_per_target",
        BY_TARGET,
        MEASURED_BANDWIDTH,
        _QUARTILE,
        listed_by=BY_SOURCE,
    ),
    _hourly_report(
        "p5",
        "bandwidth_per_app_target",
        BY_COMBINATION,
        ROW_BANDWIDTH,
        _QUARTILE,
        listed_by=BY_COMBINATION,
    ),
    _hourly_report("p6", "users_per_location", BY_LOCATION, USERS, _QUARTILE),
    _hourly_report("p7", "bandwidth_per_location", BY_LOCATION, BANDWIDTH, _QUARTILE),
    _hourly_report("p8", "users_per_source", BY_SOURCE, USERS),
    _hourly_report(
        "p9",
        "bandwidth_per_source",
        BY_SOURCE,
        BANDWIDTH,
        _MEDIAN,
        masks_forecast=False,
    ),
)

TRACKED_REPORTS = (
    _tracked_report("p3", "users_per_app", BY_APPLICATION, USERS),
    _tracked_report(
        "p10", "bandwidth_per_app", BY_APPLICATION, MEASURED_BANDWIDTH, _QUARTILE
    ),
)

DAILY_REPORTS = (
    _daily_traffic_report(
        "p1", "response_per_app", BY_APPLICATION, RESPONSE, _QUARTILE, min_fit_points=10
    ),
    _daily_count_report(
        "p2", "apps_per_source", BY_SOURCE, APPLICATIONS, tracked_only=False
    ),
    _daily_count_report("p3", "users_per_app", BY_APPLICATION, USERS),
    _daily_count_report("p6", "users_per_location", BY_LOCATION, USERS, _QUARTILE),
    _daily_traffic_report(
        "p7", "bandwidth_per_location", BY_LOCATION, MEASURED_BANDWIDTH, _MEDIAN
    ),
    _daily_count_report("p8", "users_per_source", BY_SOURCE, USERS),
    _daily_traffic_report(
        "p9", "bandwidth_per_source", BY_SOURCE, MEASURED_BANDWIDTH, _MEDIAN
    ),
    _daily_traffic_report(
        "p10", "bandwidth_per_app", BY_APPLICATION, MEASURED_BANDWIDTH, _QUARTILE
    ),
)

NEXT48_REPORTS = tuple(
    replace(report, mode=NEXT48, priors=_NEXT48_PRIORS.get(report.code, report.priors))
    for report in DAILY_REPORTS
)

NIGHTLY_REPORTS = (*DAILY_REPORTS, *NEXT48_REPORTS)

REPORTS = {
    report.name: report
    for report in (*HOURLY_REPORTS, *TRACKED_REPORTS, *NIGHTLY_REPORTS)
}
