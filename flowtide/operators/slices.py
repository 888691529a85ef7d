"""Date range partitioning that lets an aggregation and a date-partitioned write share a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    floor,
    pmod,
    xxhash64,
)

from flowtide.functions.epoch import period_start
from flowtide.runtime import create_literal_df, get_parallelism

SLICE_COLUMN = "_slice"

# Smaller partitions would produce more small files without reducing the memory reserved per task.
LEAST_ROWS_PER_SLICE = 50_000

# Each partition is buffered twice for the aggregation and once for the sort before the write, so
# it gets a third of the rows of a regular task.
_SLICES_PER_TASK = 3

# Hash buckets per period for skew detection. A hot key shows up as an oversized bucket.
_NUM_BUCKETS = 16


class DateRangePartitioner:
    """Split rows into balanced partitions covering adjacent periods or part of a large period.

    Rows with the same timestamp and ``keys`` are co-located. Unlike ``repartitionByRange``, which
    would run a join twice, boundaries are computed on the join's input and applied to its output.

    Attributes:
        worthwhile: Whether partitioning up front is cheaper than aggregating and then
            repartitioning. False if the input is small, most rows have duplicate keys, a hot key
            exceeds the partition size, or a partition would get more than half the rows of a
            regular task.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], days: int = 1) -> None:
        self._start = period_start(days=days)
        self._key = xxhash64(*keys, "time_stamp")
        period_stats = sorted(self._sizes(df).collect())
        self._periods, n_rows = [], 0
        for period in period_stats:
            self._periods.append((period.start, n_rows, period.n_rows))
            n_rows += period.n_rows

        spark = df.sparkSession
        min_partitions = _SLICES_PER_TASK * spark.sparkContext.defaultParallelism
        max_partitions = _get_max_slices(spark)
        self._share = max(n_rows // max_partitions + 1, LEAST_ROWS_PER_SLICE)
        self._n_slices = n_rows // self._share + 1

        is_small_input = n_rows < min_partitions * LEAST_ROWS_PER_SLICE
        is_mostly_duplicates = (
            2 * sum(period.n_keys for period in period_stats) < n_rows
        )
        has_hot_key = any(period.n_excess > self._share for period in period_stats)
        has_too_few_partitions = max_partitions < 2 * get_parallelism(spark)
        self.worthwhile = not (
            is_small_input
            or is_mostly_duplicates
            or has_hot_key
            or has_too_few_partitions
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Add and repartition by `SLICE_COLUMN`. Groupings that include it need no new shuffle."""
        # Safe to broadcast: this table has one row per period, regardless of input size.
        schema = "_start bigint, _n_before bigint, _n_rows bigint"
        periods_df = create_literal_df(df.sparkSession, self._periods, schema)
        position = col("_n_before") + pmod(self._key, "_n_rows")
        return (
            df.join(broadcast(periods_df), self._start == col("_start"), "left")
            .select(
                *df.columns,
                floor(position / self._share).cast("int").alias(SLICE_COLUMN),
            )
            .repartitionById(self._n_slices, SLICE_COLUMN)
        )

    def _sizes(self, df: DataFrame) -> DataFrame:
        """Count rows, approximate keys and the largest bucket's rows above the mean, per period."""
        return (
            df.filter("time_stamp IS NOT NULL")
            .groupBy(self._start.alias("start"), pmod(self._key, _NUM_BUCKETS))
            .agg(
                expr("count(*) AS n"),
                approx_count_distinct(self._key, 0.2).alias("keys"),
            )
            .groupBy("start")
            .agg(
                expr("sum(n) AS n_rows"),
                expr("sum(keys) AS n_keys"),
                expr(f"max(n) - sum(n) / {_NUM_BUCKETS} AS n_excess"),
            )
        )


def _get_max_slices(spark: SparkSession) -> int:
    """Return the maximum partition count.

    Spark buffers shuffles in memory above the bypass merge threshold, so the count is capped at
    that threshold unless the session's shuffle partition count already exceeds it.
    """
    target_partitions = _SLICES_PER_TASK * get_parallelism(spark)
    threshold = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    exceeds_threshold = int(spark.conf.get("spark.sql.shuffle.partitions")) > threshold
    return target_partitions if exceeds_threshold else min(target_partitions, threshold)
