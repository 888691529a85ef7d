"""Metrics and series keys used in report definitions."""

from flowtide.operators.series import ValueFilter, Metric, Aggregation

BY_SOURCE = ("source",)
BY_APPLICATION = ("source", "application")
BY_TARGET = ("source", "target_address")
BY_COMBINATION = ("source", "application", "target_address")
BY_LOCATION = ("location",)

# Reports express bandwidth as the hourly byte count divided by 8 and by the seconds in an hour.
BANDWIDTH_DIVISOR = 8 * 3600

APPLICATIONS = Metric("n_applications", "application", Aggregation.DISTINCT)
USERS = Metric("n_users", "target_address", Aggregation.DISTINCT)

# Hourly mean over all rows, with unmeasured rows counted as 0.
RESPONSE = Metric("mean_response", "app_rsp_time", Aggregation.MEAN)
MEASURED_RESPONSE = Metric(
    "measured_response",
    "app_rsp_time",
    Aggregation.MEAN,
    measured_only=True,
    keep=ValueFilter.ALL,
)
ROW_RESPONSE = Metric(
    "row_response", "app_rsp_time", Aggregation.EACH_ROW, measured_only=True
)

BANDWIDTH = Metric(
    "all_bytes",
    "byte_count",
    Aggregation.SUM,
    keep=ValueFilter.POSITIVE,
    divisor=BANDWIDTH_DIVISOR,
)
MEASURED_BANDWIDTH = Metric(
    "measured_bytes",
    "byte_count",
    Aggregation.SUM,
    measured_only=True,
    divisor=BANDWIDTH_DIVISOR,
)
ROW_BANDWIDTH = Metric(
    "row_bytes",
    "byte_count",
    Aggregation.EACH_ROW,
    measured_only=True,
    divisor=BANDWIDTH_DIVISOR,
)
