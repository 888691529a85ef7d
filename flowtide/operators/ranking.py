"""Distributed ranking within arbitrarily large groups.

A window function sorts an entire group in one task. This module instead range-partitions each
group into balanced, ordered partitions. A row's position is the group's row count in preceding
partitions plus its position within its own partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id, struct

from flowtide.runtime import checkpoint

SortOrder = Sequence[Column | str]


def with_preceding_row_count(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    copies: str = "1",
    only_slices: str = "true",
) -> DataFrame:
    """Add ``rows_before`` (number of preceding rows in the group) and ``group_rows`` (group size).

    Args:
        df: Input rows, unique on ``keys`` and ``order_by``. Aggregate ties into counts first.
        keys: Grouping columns.
        order_by: Sort order within each group.
        copies: SQL expression for the number of rows that each input row represents.
        only_slices: SQL predicate on ``slice_start``, ``slice_end`` and ``group_rows`` selecting
            the partitions to return. Avoids sorting the rest when only a few ranks are needed.
    """
    group_key = struct(*keys) if keys else lit(0)
    # Range boundaries are sampled, so checkpoint to give both branches the same partitioning.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {
                "_group": group_key,
                "_slice": spark_partition_id(),
                "_copies": expr(copies),
            }
        )
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(F.sum("_copies").alias("slice_rows"))
        .selectExpr(
            "*",
            "sum(slice_rows) OVER (PARTITION BY _group ORDER BY _slice) AS slice_end",
            "sum(slice_rows) OVER (PARTITION BY _group) AS group_rows",
        )
        .withColumn("slice_start", expr("slice_end - slice_rows"))
        .filter(only_slices)
    )
    cumulative_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(offsets_df, ["_group", "_slice"])
        .withColumn("_so_far", F.sum("_copies").over(cumulative_window))
        .withColumn("rows_before", expr("slice_start + _so_far - _copies"))
        .select(*df.columns, "rows_before", "group_rows")
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    rank_column: str,
    copies: str = "1",
) -> DataFrame:
    """Add a bigint column with each row's 1-based rank within its group."""
    ranked_df = with_preceding_row_count(df, keys, order_by, copies)
    return ranked_df.select(*df.columns, expr(f"rows_before + 1 AS {rank_column}"))


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark pushes limits of up to 1,000 rows below the shuffle, so each task emits at most
    ``n`` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {n}")
