"""Profiling jobs that run on the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flowtide.functions.epoch import calendar_columns
from flowtide.profiling import columns, flows, sketches, usage
from flowtide.runtime import new_folder
from flowtide.sources.schemas import TEXT, USAGE, USAGE_MEASURES
from flowtide.sources.tables import read_table


def usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each usage measure, excluding total rows."""
    return columns.profile_measures(
        _read_usage_details(spark, data_dir), USAGE_MEASURES
    )


def usage_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of each text column in the usage table."""
    text_columns = [field.name for field in USAGE if field.dataType == TEXT]
    return columns.compute_value_counts(
        read_table(spark, data_dir, "application_usage"), text_columns
    )


def usage_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the usage measures, hour of day and weekday."""
    calendar_exprs = calendar_columns()
    usage_df = _read_usage_details(spark, data_dir).withColumns(calendar_exprs)
    return columns.compute_correlations(usage_df, [*USAGE_MEASURES, *calendar_exprs])


def usage_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of each usage measure, including log-scaled counts."""
    return columns.compute_column_histograms(
        _read_usage_details(spark, data_dir), USAGE_MEASURES
    )


def usage_totals_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum every usage measure per hour across the network."""
    return usage.compute_hourly_totals(_read_usage_details(spark, data_dir))


def export_usage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the usage table's first 30 days and the rest as CSV, and read both back."""
    usage_df = read_table(spark, data_dir, "application_usage")
    return usage.export_periods(usage_df, new_folder(spark, "usage-export")).read()


def usage_page(
    spark: SparkSession, data_dir: str, offset: int | None = None, limit: int = 100
) -> DataFrame:
    """Fetch a page of the usage table in deterministic order, from its midpoint by default."""
    usage_df = read_table(spark, data_dir, "application_usage")
    tiebreakers = [
        "source",
        "target_type",
        "target",
        "subtarget",
        "byte_count",
        "app_rsp_time",
    ]
    return usage.get_page(
        usage_df,
        tiebreakers,
        usage_df.count() // 2 if offset is None else offset,
        limit,
    )


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time range and gaps for each source in the flow and usage tables."""
    table_names = ("datapoint", "application_usage")
    return flows.time_coverage(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def duplicate_hour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each combination for multiple rows in the same hour."""
    return flows.count_duplicate_hours(read_table(spark, data_dir, "datapoint"))


def target_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each combination's endpoint was recorded as a server and as a client."""
    attributes_df = read_table(spark, data_dir, "target_attribute")
    return flows.count_roles(read_table(spark, data_dir, "datapoint"), attributes_df)


def top_targets_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's top 100 endpoints by hours of measured traffic."""
    return flows.get_top_targets(read_table(spark, data_dir, "datapoint"))


def sample_per_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest 12 flow rows per application as a deterministic sample."""
    return flows.get_earliest_rows(read_table(spark, data_dir, "datapoint"))


def application_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank applications by row count to help choose which to track."""
    return flows.rank_applications(read_table(spark, data_dir, "datapoint"))


def location_user_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly user count statistics per location, including p95 for capacity planning."""
    attributes_df = read_table(spark, data_dir, "target_attribute")
    return flows.describe_location_load(
        read_table(spark, data_dir, "datapoint"), attributes_df
    )


def approx_users_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's distinct users per hour and per day."""
    return sketches.estimate_distinct_users(
        read_table(spark, data_dir, "datapoint"), ["source"]
    )


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of bytes and response times per application."""
    return sketches.estimate_positive_quantiles(
        read_table(spark, data_dir, "datapoint"),
        keys=["application"],
        measures=["byte_count", "tcp_rsp_time", "app_rsp_time"],
        percents=[25, 50, 75, 95, 98],
    )


def _read_usage_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.drop_total_rows(read_table(spark, data_dir, "application_usage"))
