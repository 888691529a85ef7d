"""The combinations of source, application and endpoint that have enough history to forecast."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, desc, expr, lit, row_number

from flowtide.operators.joins import lookup_join
from flowtide.operators.series import MEASURED_CONDITION, filter_by_applications
from flowtide.settings import Settings
from flowtide.sources.schemas import COMBINATION_KEYS
from flowtide.sources.warehouse import Warehouse

# Callers replace the slash in an address with this character so it can be used in a path.
SLASH_PLACEHOLDER = "!"


def find_frequent_combinations(flows: DataFrame, threshold: int) -> DataFrame:
    """Return combinations with more than ``threshold`` rows, along with their ``row_count``."""
    counts = flows.groupBy(*COMBINATION_KEYS).agg(expr("count(*) AS row_count"))
    return counts.filter(f"row_count > {threshold}").withColumn("count_flag", lit(1))


def drop_excluded_sources(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows from excluded sources with an anti join; null join keys never match."""
    return lookup_join(df, excluded.select("source"), ["source"], "anti").select(
        df.columns
    )


def find_measured_combinations(
    flows: DataFrame, excluded: DataFrame, settings: Settings
) -> DataFrame:
    """Return combinations with enough measured rows, omitting excluded sources."""
    frequent = find_frequent_combinations(
        flows.filter(MEASURED_CONDITION), settings.combination_gate
    )
    return drop_excluded_sources(frequent, excluded)


def ensure_reference_combinations(
    warehouse: Warehouse, flows: DataFrame, excluded: DataFrame, settings: Settings
) -> DataFrame:
    """Return the reference table of series for hourly reports, creating it if it is missing.

    Reusing the existing table keeps the set of reported series stable across runs.
    """
    table = warehouse.reference_combinations
    if not table.exists():
        table.replace(find_measured_combinations(flows, excluded, settings))
    return table.read()


def rebuild_tracked_combinations(
    warehouse: Warehouse, flows: DataFrame, settings: Settings
) -> DataFrame:
    """Overwrite and return the table of frequent combinations for tracked applications."""
    tracked_flows = filter_by_applications(flows, settings.tracked_applications)
    warehouse.tracked_combinations.replace(
        find_frequent_combinations(tracked_flows, settings.combination_gate)
    )
    return warehouse.tracked_combinations.read()


def build_target_lists(combinations: DataFrame) -> DataFrame:
    """Build a comma-separated endpoint list per source and application, in request format."""
    targets_expr = "concat_ws(',', sort_array(collect_list(target_address)))"
    return combinations.groupBy("source", "application").agg(
        expr("count(*) AS n_targets"),
        expr("sum(row_count) AS n_rows"),
        expr(f"replace({targets_expr}, '/', '{SLASH_PLACEHOLDER}') AS target_list"),
    )


def select_top_combinations(
    combinations: DataFrame,
    limit: int = 100,
    n_applications: int = 10,
    n_sources: int = 2,
) -> DataFrame:
    """Rank the top combinations by row count and flag the top-ranked applications and sources.

    The window functions run after the limit, so they process at most ``limit`` rows.
    """
    sort_keys = [desc("row_count"), *COMBINATION_KEYS]
    rank = row_number().over(Window.orderBy(*sort_keys)).alias("combination_rank")
    ranked = (
        combinations.orderBy(*sort_keys)
        .limit(limit)
        .select(rank, *COMBINATION_KEYS, "row_count")
    )
    for column, top_n in (("application", n_applications), ("source", n_sources)):
        min_rank = F.min("combination_rank").over(Window.partitionBy(column))
        is_selected = dense_rank().over(Window.orderBy("first_met")) <= top_n
        ranked = ranked.withColumn("first_met", min_rank).withColumn(
            f"{column}_chosen", is_selected
        )
    return ranked.drop("first_met")
