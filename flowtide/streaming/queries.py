"""Streaming queries that build each live table from all available flows in a data directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowtide.runtime import new_folder
from flowtide.sources.tables import read_table, stream_table
from flowtide.streaming.live_tables import (
    DailyPeakBandwidth,
    LiveTable,
    RecentResponsePoints,
    UsersPerLocation,
)

_EVENT_TIME_EXPR = "timestamp_millis(time_stamp)"


def stream_daily_peak_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the daily peak bandwidth per source."""
    peaks = _run_stream_to_completion(spark, data_dir, DailyPeakBandwidth)
    return peaks.selectExpr(
        "source", "day", "peak_bandwidth", f"{_EVENT_TIME_EXPR} AS peak_ds", "n_hours"
    )


def stream_users_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the hourly distinct user count per location."""
    attributes = read_table(spark, data_dir, "target_attribute")
    user_counts = _run_stream_to_completion(
        spark, data_dir, partial(UsersPerLocation, attributes=attributes)
    )
    return user_counts.selectExpr("location", f"{_EVENT_TIME_EXPR} AS ds", "user_count")


def stream_recent_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the latest 90 hourly response times per tracked series."""
    points = _run_stream_to_completion(spark, data_dir, RecentResponsePoints)
    return points.selectExpr(
        "source", "application", f"{_EVENT_TIME_EXPR} AS ds", "y", "recency", "ready"
    )


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, table_factory: Callable[..., LiveTable]
) -> DataFrame:
    table = table_factory(spark, new_folder(spark, "live-table"))
    table.follow(stream_table(spark, data_dir, "datapoint")).awaitTermination()
    return table.result.read()
