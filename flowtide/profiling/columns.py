"""Column-level profiling for any table."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, desc, expr
from pyspark.sql.types import IntegralType

from flowtide.operators.quantiles import describe_groups
from flowtide.operators.ranking import with_rank
from flowtide.runtime import checkpoint, create_literal_df


def profile_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per measure: counts, mean, standard deviation, range and exact quartiles."""
    measures_df = create_literal_df(
        df.sparkSession, [(name,) for name in measures], "measure string"
    )
    stats_df = describe_groups(
        df.unpivot([], list(measures), "measure", "value"), ["measure"]
    )
    count_columns = ["n_values", "n_nulls"]
    return (
        measures_df.join(stats_df, "measure", "left")
        .fillna(0, count_columns)
        .select(
            "measure",
            *count_columns,
            "mean",
            "std",
            "min_value",
            "q25",
            "q50",
            "q75",
            "max_value",
        )
    )


def compute_value_counts(df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null values and rank them by frequency. Rank 1 is the mode."""
    counts_df = (
        df.unpivot([], list(text_columns), "column_name", "column_value")
        .filter("column_value IS NOT NULL")
        .groupBy("column_name", "column_value")
        .agg(expr("count(*) AS n_rows"))
    )
    return with_rank(
        counts_df, ["column_name"], [desc("n_rows"), "column_value"], "value_rank"
    )


def compute_correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over the rows where both columns are non-null.

    A single scan computes the upper triangle of the matrix, with each task emitting one row per
    cell. The correlation is null if either column is constant.
    """
    upper_triangle_df = (
        df.select(array(*variables).cast("array<double>").alias("row"))
        .selectExpr("row", "posexplode(row) AS (i, a)")
        .selectExpr("i", "a", "posexplode(row) AS (j, b)")
        .filter("i <= j AND a IS NOT NULL AND b IS NOT NULL")
        .groupBy("i", "j")
        .agg(
            expr("count(*) AS n_pairs"),
            expr("try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b))) AS ratio"),
        )
    )
    cells = [
        (a, b, *sorted([i, j]))
        for (i, a), (j, b) in product(enumerate(variables), repeat=2)
    ]
    schema = "variable_a string, variable_b string, i int, j int"
    matrix_df = create_literal_df(df.sparkSession, cells, schema)
    return matrix_df.join(broadcast(upper_triangle_df), ["i", "j"], "left").selectExpr(
        "variable_a",
        "variable_b",
        "coalesce(n_pairs, 0) AS n_pairs",
        "sign(ratio) * least(abs(ratio), 1) AS correlation",
    )


def compute_column_histograms(
    df: DataFrame, measures: Sequence[str], bins: int = 10
) -> DataFrame:
    """Apply `compute_grouped_histograms` to the given columns, identified by ``measure``."""
    unpivoted_df = df.unpivot([], list(measures), "measure", "value")
    return compute_grouped_histograms(unpivoted_df, ["measure"], bins)


def compute_grouped_histograms(
    df: DataFrame, keys: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute equal-width histograms of ``value``, grouped by low-cardinality ``keys``.

    Only the last bin includes its upper edge. The first scan computes the ranges, one row per
    histogram, which are broadcast. The second bins each value by comparing it with the lower bin
    edges. Integers are compared exactly.
    """
    keys = list(keys)
    df = df.filter("value IS NOT NULL")
    # Pad the range of a constant measure to a width of 1.
    padding = "if(min(value) = max(value), 0.5, 0.0)"
    ranges_df = df.groupBy(keys).agg(
        expr(f"min(value) - {padding} AS low"), expr(f"max(value) + {padding} AS high")
    )
    edge = f"if(k = {bins}, high, low + k * (high - low) / {bins})"
    edges = f"transform(sequence(0, {bins}), k -> {edge}) AS edges"
    is_integral = isinstance(df.schema["value"].dataType, IntegralType)
    bin_starts = (
        "transform(edges, edge -> try_cast(ceil(edge) AS bigint))"
        if is_integral
        else "edges"
    )
    ranges_df = checkpoint(
        ranges_df.selectExpr(*keys, edges).selectExpr("*", f"{bin_starts} AS starts")
    )
    bin_index = " + ".join(
        ["0", *(f"if(value >= starts[{k}], 1, 0)" for k in range(1, bins))]
    )
    binned_df = df.join(broadcast(ranges_df), keys).selectExpr(
        *keys, f"{bin_index} AS bin"
    )
    counts_df = binned_df.groupBy(*keys, "bin").agg(expr("count(*) AS n_values"))
    all_bins_df = ranges_df.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
    return all_bins_df.join(broadcast(counts_df), [*keys, "bin"], "left").selectExpr(
        *keys,
        "bin",
        "double(edges[bin]) AS lower_edge",
        "double(edges[bin + 1]) AS upper_edge",
        "coalesce(n_values, 0) AS n_values",
        "log10(n_values) AS log_count",
    )
