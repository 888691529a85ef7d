"""Build time series from flow records.

A *points* DataFrame has the series key columns, ``time_stamp`` and ``value``. Sums and counts
remain integers in ``value`` so that threshold comparisons are exact. The charted ``y`` is
``value`` divided by the metric's divisor.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, expr, when

from flowtide.functions.epoch import period_start
from flowtide.operators.joins import lookup_join

# A response time of 0 means that the collector took no measurement.
MEASURED_CONDITION = "app_rsp_time != 0"


class Aggregation(Enum):
    """SQL templates for aggregating one flow column per series and hour."""

    DISTINCT = "count(DISTINCT {0})"
    SUM = "sum({0})"
    MEAN = "try_divide(sum({0}), count({0}))"
    EACH_ROW = "{0}"


class ValueFilter(Enum):
    """SQL predicate suffixes that select which values are kept as data points."""

    ALL = "IS NOT NULL"
    NONZERO = "!= 0"
    POSITIVE = "> 0"


@dataclass(frozen=True)
class Metric:
    """Definition of a time series metric.

    Attributes:
        name: Output column name in the hourly metrics table.
        column: Input flow column.
        rollup: Aggregation applied to each hour's rows.
        measured_only: Whether to use only rows with a response-time measurement.
        keep: Filter that selects which values are kept as data points.
        divisor: Divisor that converts a value to ``y``.
    """

    name: str
    column: str
    rollup: Aggregation
    measured_only: bool = False
    keep: ValueFilter = ValueFilter.NONZERO
    divisor: int = 1

    @property
    def per_row(self) -> bool:
        """Whether each flow row is a separate, unaggregated data point."""
        return self.rollup is Aggregation.EACH_ROW

    @property
    def reads(self) -> tuple[str, ...]:
        """Flow columns required to compute the metric."""
        return (self.column, "app_rsp_time") if self.measured_only else (self.column,)

    @property
    def operand(self) -> str:
        """SQL expression for the per-row input to the aggregation."""
        return (
            f"if({MEASURED_CONDITION}, {self.column}, NULL)"
            if self.measured_only
            else self.column
        )

    @property
    def formula(self) -> str:
        """Aliased SQL expression that computes the metric column."""
        return f"{self.rollup.value.format(self.operand)} AS {self.name}"

    @property
    def is_point(self) -> str:
        """SQL predicate that applies the value filter to the metric column."""
        return f"{self.name} {self.keep.value}"


def filter_by_applications(
    flows_df: DataFrame, applications: Iterable[str]
) -> DataFrame:
    """Filter flows to the given applications by exact match."""
    return flows_df.filter(col("application").isin(list(applications)))


def get_attribute_locations(attributes: DataFrame) -> DataFrame:
    """Return the distinct non-null locations per ``target_attribute_id``, the flow join key."""
    located_df = attributes.filter("location IS NOT NULL")
    return located_df.selectExpr(
        "attribute_id AS target_attribute_id", "location"
    ).distinct()


def with_location(
    flows_df: DataFrame,
    locations_df: DataFrame,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join flows to locations, returning each flow's timestamp and ``columns`` once per location.

    Unmatched flows appear once with a null location, or are dropped if ``how`` is ``inner``.
    """
    projected_df = flows_df.select("target_attribute_id", "time_stamp", *columns)
    return lookup_join(projected_df, locations_df, ["target_attribute_id"], how).drop(
        "target_attribute_id"
    )


def filter_flows_for_metrics(
    flows_df: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Drop flows without a response-time measurement if none of the metrics uses them."""
    return (
        flows_df.filter(MEASURED_CONDITION)
        if all(metric.measured_only for metric in metrics)
        else flows_df
    )


def aggregate_hourly_metrics(
    flows_df: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Compute several metrics for the same series in one pass, with one column per metric."""
    flows_df = filter_flows_for_metrics(flows_df, metrics)
    metric_exprs = [expr(metric.formula) for metric in metrics]
    if all(metric.per_row for metric in metrics):
        return flows_df.select(*keys, "time_stamp", *metric_exprs)
    if any(metric.rollup is Aggregation.DISTINCT for metric in metrics):
        return _aggregate_with_distinct_counts(flows_df, [*keys, "time_stamp"], metrics)
    return flows_df.groupBy(*keys, "time_stamp").agg(*metric_exprs)


def sort_series_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort each partition by series and time to improve file and shuffle compression."""
    return df.sortWithinPartitions(*keys, "time_stamp")


def select_metric_points(
    hourly_df: DataFrame, keys: Sequence[str], metric: Metric
) -> DataFrame:
    """Select one metric's data points from an hourly metrics table."""
    return hourly_df.filter(metric.is_point).selectExpr(
        *keys, "time_stamp", f"{metric.name} AS value"
    )


def compute_hourly_points(
    flows_df: DataFrame, keys: Sequence[str], metric: Metric
) -> DataFrame:
    """Compute one metric's data points. Hours without flows are omitted."""
    return select_metric_points(
        aggregate_hourly_metrics(flows_df, keys, [metric]), keys, metric
    )


def compute_daily_peaks(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Downsample hourly points to the maximum per UTC day, timestamped at midnight."""
    by_day = points_df.groupBy(*keys, period_start().alias("time_stamp"))
    return by_day.agg(expr("max(value) AS value"))


def with_chart_columns(points_df: DataFrame, divisor: int = 1) -> DataFrame:
    """Add ``ds`` (the time as a timestamp) and ``y`` (the value in chart units)."""
    return points_df.selectExpr(
        "*", "timestamp_millis(time_stamp) AS ds", f"value / {divisor} AS y"
    )


def with_date_recency_rank(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``date_age``, the dense rank of each point's date within its series, latest first."""
    recency_window = Window.partitionBy(*keys).orderBy(period_start().desc())
    return points_df.withColumn("date_age", dense_rank().over(recency_window))


def group_points_by_series(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series into one row with a ``points`` array sorted by time.

    A series of hourly aggregates has at most 8,784 points per year, regardless of flow volume.
    Callers with several points per hour must check the series size first.
    """
    return points_df.groupBy(*keys).agg(
        expr("sort_array(collect_list(struct(time_stamp, value))) AS points")
    )


def _aggregate_with_distinct_counts(
    flows_df: DataFrame, group_keys: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Aggregate in one shuffle, whereas Spark's default plan shuffles nearly all rows twice.

    With multiple distinct counts, Spark would expand the rows and shuffle them again, so counts
    after the first use dense ranks. Every step can spill, so no group has to fit in memory.
    """
    flows_df = flows_df.repartition(*group_keys)
    metric_exprs = {metric: expr(metric.formula) for metric in metrics}
    for metric in [
        metric for metric in metric_exprs if metric.rollup is Aggregation.DISTINCT
    ][1:]:
        operand = expr(metric.operand)
        rank = dense_rank().over(
            Window.partitionBy(*group_keys).orderBy(operand.asc_nulls_last())
        )
        flows_df = flows_df.withColumn(
            metric.name, when(operand.isNotNull(), rank).otherwise(0)
        )
        metric_exprs[metric] = F.max(metric.name).cast("bigint").alias(metric.name)
    return flows_df.groupBy(*group_keys).agg(
        *(metric_exprs[metric] for metric in metrics)
    )
