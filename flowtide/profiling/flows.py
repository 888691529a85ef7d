"""Data quality checks and rankings for the flow store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, percentile, xxhash64

from flowtide.functions.epoch import HOUR_MS
from flowtide.operators.ranking import get_top_n_per_group, with_rank
from flowtide.operators.series import (
    get_attribute_locations,
    compute_hourly_points,
    with_location,
)
from flowtide.plans.metrics import BY_LOCATION, BY_TARGET, MEASURED_BANDWIDTH, USERS
from flowtide.runtime import union_all
from flowtide.sources.schemas import COMBINATION_KEYS


def time_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the time range and missing hours for each table and source."""
    hourly_df = union_all(
        df.groupBy(lit(name).alias("table_name"), "source", "time_stamp").count()
        for name, df in tables.items()
    )
    prev_timestamp = (
        "lag(time_stamp) OVER (PARTITION BY table_name, source ORDER BY time_stamp)"
    )
    return (
        hourly_df.withColumn(
            "gap",
            expr(f"coalesce((time_stamp - {prev_timestamp}) div {HOUR_MS} - 1, 0)"),
        )
        .groupBy("table_name", "source")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("timestamp_millis(min(time_stamp)) AS first_ds"),
            expr("timestamp_millis(max(time_stamp)) AS last_ds"),
            expr("count(*) AS n_hours"),
            expr("sum(gap) AS missing_hours"),
            expr("max(gap) AS longest_gap"),
        )
    )


def count_duplicate_hours(flows_df: DataFrame) -> DataFrame:
    """Count the hours with multiple rows and the hours with conflicting rows per combination.

    Rows are compared by a 64-bit hash, so only their keys and three numbers are shuffled.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(
        *flows_df.columns, *(col(name).isNull() for name in flows_df.columns)
    )
    hashed_df = flows_df.select(
        *COMBINATION_KEYS, "time_stamp", row_hash.alias("content")
    )
    hourly_df = hashed_df.groupBy(*COMBINATION_KEYS, "time_stamp").agg(
        expr("count(*) AS in_hour"), expr("min(content) != max(content) AS conflicting")
    )
    return hourly_df.groupBy(*COMBINATION_KEYS).agg(
        expr("sum(in_hour) AS n_rows"),
        expr("count(*) AS n_hours"),
        expr("max(in_hour) AS max_rows_per_hour"),
        expr("count_if(in_hour > 1) AS n_repeated_hours"),
        expr("count_if(conflicting) AS n_conflicting_hours"),
    )


def count_roles(flows_df: DataFrame, attributes: DataFrame) -> DataFrame:
    """Count the server and client attribute records that match each combination.

    A role with no records has a null count.
    """
    endpoint_keys = ["source", "target_address", "target_attribute_id"]
    role_counts_df = (
        attributes.filter("target_type IN ('SERVER', 'CLIENT')")
        .withColumnRenamed("attribute_id", "target_attribute_id")
        .groupBy(endpoint_keys)
        .agg(
            expr("sum(if(target_type = 'SERVER', 1, NULL)) AS servers"),
            expr("sum(if(target_type = 'CLIENT', 1, NULL)) AS clients"),
        )
    )
    return (
        flows_df.select("application", *endpoint_keys)
        .distinct()
        .join(role_counts_df, endpoint_keys, "left")
        .groupBy(*COMBINATION_KEYS)
        .agg(expr("sum(servers) AS server_count"), expr("sum(clients) AS client_count"))
    )


def get_top_targets(flows_df: DataFrame, n: int = 100) -> DataFrame:
    """Return each source's top ``n`` endpoints by hours of measured traffic."""
    totals_df = (
        compute_hourly_points(flows_df, BY_TARGET, MEASURED_BANDWIDTH)
        .groupBy(*BY_TARGET)
        .agg(expr("count(*) AS n_points"), expr("sum(value) AS byte_sum"))
    )
    order_by = [desc("n_points"), "target_address"]
    ranked_df = get_top_n_per_group(totals_df, ["source"], order_by, n, "target_rank")
    return ranked_df.select(
        "source", "target_rank", "target_address", "n_points", "byte_sum"
    )


def get_earliest_rows(flows_df: DataFrame, n: int = 12) -> DataFrame:
    """Return the earliest ``n`` rows per application as a deterministic sample."""
    order_by = ["time_stamp", "source", "target_address", "byte_count", "app_rsp_time"]
    sample_df = get_top_n_per_group(
        flows_df, ["application"], order_by, n, "row_position"
    )
    return sample_df.select("application", "row_position", *order_by)


def rank_applications(flows_df: DataFrame) -> DataFrame:
    """Rank applications by row count, with exact counts of sources, endpoints and series."""
    series_df = flows_df.groupBy(*COMBINATION_KEYS).agg(
        expr("count(*) AS n_rows"), expr("count_if(app_rsp_time > 0) AS n_measured")
    )
    applications_df = series_df.groupBy("application").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_measured) AS n_measured"),
        expr("count(DISTINCT source) AS n_sources"),
        expr("count(DISTINCT target_address) AS n_targets"),
        expr("count(*) AS n_series"),
    )
    return with_rank(
        applications_df, [], [desc("n_rows"), "application"], "application_rank"
    )


def describe_location_load(flows_df: DataFrame, attributes: DataFrame) -> DataFrame:
    """Compute summary statistics of each location's user counts (one value per hour)."""
    located_df = with_location(
        flows_df, get_attribute_locations(attributes), USERS.reads
    )
    users_df = compute_hourly_points(
        located_df.filter("location IS NOT NULL"), BY_LOCATION, USERS
    )
    percentiles = (25, 50, 75, 95)
    stats_df = users_df.groupBy("location").agg(
        expr("count(*) AS n_hours"),
        expr("avg(value) AS mean_users"),
        expr("stddev_samp(value) AS std_users"),
        expr("min(value) AS min_users"),
        expr("max(value) AS max_users"),
        percentile("value", [percent / 100 for percent in percentiles]).alias(
            "percentiles"
        ),
    )
    percentile_exprs = (
        f"percentiles[{index}] AS q{percent}"
        for index, percent in enumerate(percentiles)
    )
    return stats_df.selectExpr("* EXCEPT (percentiles)", *percentile_exprs)
