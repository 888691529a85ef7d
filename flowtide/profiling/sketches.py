"""Approximate aggregations using mergeable sketches, which shuffle only kilobytes per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, lit, timestamp_millis, xxhash64

from flowtide.functions.epoch import DAY_MS

# HyperLogLog with 2^13 registers has a standard error of about 1.2%.
_LOG2_REGISTERS = 13

# The KLL sketch is exact up to this many values, with a rank error within 0.04% beyond that.
_QUANTILE_SKETCH_SIZE = 8192

_SKETCHES_PER_MERGE = 1000


def estimate_distinct_users(flows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate distinct endpoints per hour, and per day by merging the hourly sketches."""
    # Hash the address first because the sketch ignores empty strings.
    hourly_sketches = flows.groupBy(*keys, "time_stamp").agg(
        hll_sketch_agg(xxhash64("target_address"), _LOG2_REGISTERS).alias("sketch")
    )
    grains_expr = (
        f"stack(2, 'hour', time_stamp, 'day', time_stamp - pmod(time_stamp, {DAY_MS}))"
    )
    return (
        hourly_sketches.selectExpr(*keys, "sketch", f"{grains_expr} AS (grain, start)")
        .groupBy(*keys, "grain", timestamp_millis("start").alias("ds"))
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS user_estimate"))
    )


def estimate_positive_quantiles(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of each measure's positive values, without interpolation.

    A large group gets one sketch from every scan task, so sketches are merged in two stages.
    """
    group_keys = [*keys, "measure"]
    sketches = (
        df.withColumn("bundle", expr(f"spark_partition_id() div {_SKETCHES_PER_MERGE}"))
        .unpivot([*keys, "bundle"], list(measures), "measure", "value")
        .filter("value > 0")
        .groupBy(*group_keys, "bundle")
        .agg(expr(f"kll_sketch_agg_bigint(value, {_QUANTILE_SKETCH_SIZE}) AS sketch"))
        .groupBy(group_keys)
        .agg(expr("kll_merge_agg_bigint(sketch) AS sketch"))
    )
    ranks = ", ".join(f"{percent} / 100" for percent in percents)
    estimates = sketches.select(
        *group_keys,
        lit(list(percents)).alias("percent"),
        expr("kll_sketch_get_n_bigint(sketch) AS n_values"),
        expr(f"kll_sketch_get_quantile_bigint(sketch, array({ranks})) AS estimate"),
    )
    by_percent = estimates.selectExpr(
        *group_keys, "n_values", "inline(arrays_zip(percent, estimate))"
    )
    return by_percent.select(*group_keys, "percent", "n_values", "estimate")
