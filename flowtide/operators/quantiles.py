"""Exact quartiles for arbitrarily large groups.

Spark's ``percentile`` collects a group's distinct values in one task. That works for a time
series with one value per hour, but does not scale to an entire table column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from flowtide.functions.quartiles import quartile, quartile_ranks
from flowtide.operators.ranking import with_preceding_row_count


def select_quartile_values(
    value_counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Select the values needed to compute each group's quartiles.

    ``value_counts_df`` has one row per group and non-null ``value``, with its count in ``copies``.
    The result has one row per group: ``n_values`` and ``ranked``, a map of at most eight ranks
    to their values.
    """
    ranks = quartile_ranks("group_rows")
    contains_rank = " OR ".join(
        f"{rank} BETWEEN slice_start AND slice_end - 1" for rank in ranks
    )
    return (
        with_preceding_row_count(
            value_counts_df, keys, ["value"], "copies", only_slices=contains_rank
        )
        .withColumn("rank", expr(f"explode(array({', '.join(ranks)}))"))
        .filter("rank >= rows_before AND rank < rows_before + copies")
        .groupBy(*keys, col("group_rows").alias("n_values"))
        .agg(expr("map_from_entries(collect_set(struct(rank, value))) AS ranked"))
    )


def describe_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute summary statistics of ``value`` for each group. The keys must not be null.

    Returns ``n_values``, ``n_nulls``, ``mean``, ``std`` (sample standard deviation),
    ``min_value``, ``q25``, ``q50``, ``q75`` and ``max_value``.
    """
    stats_df = df.groupBy(*keys).agg(
        expr("count(value) AS n_values"),
        expr("count_if(value IS NULL) AS n_nulls"),
        expr("avg(value) AS mean"),
        expr("stddev_samp(value) AS std"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )
    value_counts_df = (
        df.filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(expr("count(*) AS copies"))
    )
    quartiles_df = select_quartile_values(value_counts_df, keys).select(
        *keys,
        *(quartile("ranked", "n_values", k).alias(f"q{25 * k}") for k in (1, 2, 3)),
    )
    return stats_df.join(quartiles_df, list(keys), "left")
