"""Multiset comparison of tables that may contain legitimate duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from flowtide.runtime import repartition_for_compute

COPIES_PER_TASK = 10_000


def find_missing_rows(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return the rows of ``expected_df`` missing from ``actual_df``, preserving duplicates.

    Equivalent to ``exceptAll``, but heavily duplicated rows are expanded across many tasks
    instead of one. The comparison is null-safe.
    """
    columns = expected_df.columns
    signed_df = expected_df.withColumn("_copies", lit(1)).unionByName(
        actual_df.withColumn("_copies", lit(-1))
    )
    batches_df = (
        signed_df.groupBy(*columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter("_copies > 0")
        # For very large counts, a batch size of sqrt(count) keeps both exploded arrays small.
        .withColumn("_lot", expr(f"greatest({COPIES_PER_TASK}, ceil(sqrt(_copies)))"))
        .withColumn("_first", expr("explode(sequence(1, _copies, _lot))"))
    )
    copy_index = expr("explode(sequence(_first, least(_copies, _first + _lot - 1)))")
    return (
        repartition_for_compute(batches_df, ["_first", *columns])
        .withColumn("_copy", copy_index)
        .select(columns)
    )
