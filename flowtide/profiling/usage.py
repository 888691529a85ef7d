"""Usage table helpers: total-row filtering, hourly aggregation, pagination and CSV export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from flowtide.functions.epoch import DAY_MS, calendar_columns
from flowtide.operators.ranking import with_preceding_row_count
from flowtide.sources.formats import CSV
from flowtide.sources.schemas import INT, USAGE, USAGE_MEASURES, columns
from flowtide.sources.snapshots import SnapshotTable

# Target values that mark pre-aggregated total rows, which would distort any statistic.
TOTAL_TARGETS = ("TOTAL", "FULL-TOTAL")

FIRST_PERIOD_DAYS = 30


def drop_total_rows(usage: DataFrame) -> DataFrame:
    """Drop pre-aggregated total rows, keeping rows with a null target."""
    return usage.filter(col("target").isNull() | ~col("target").isin(*TOTAL_TARGETS))


def with_period(usage: DataFrame, days: int = FIRST_PERIOD_DAYS) -> DataFrame:
    """Add a ``period`` column: 1 within ``days`` of the earliest timestamp, otherwise 2."""
    min_timestamp = usage.agg(F.min("time_stamp")).first()[0] or 0
    return usage.withColumn(
        "period", expr(f"if(time_stamp < {min_timestamp + days * DAY_MS}, 1, 2)")
    )


def compute_hourly_totals(usage: DataFrame) -> DataFrame:
    """Sum every measure for each hour that has rows."""
    sums = (expr(f"sum({name}) AS {name}") for name in USAGE_MEASURES)
    totals = usage.groupBy("time_stamp").agg(expr("count(*) AS n_rows"), *sums)
    return totals.withColumns(calendar_columns()).select(
        "time_stamp", "hour", "weekday", "n_rows", *USAGE_MEASURES
    )


def export_periods(usage: DataFrame, root: str) -> SnapshotTable:
    """Write usage and calendar columns as CSV partitioned by period, and return the table."""
    schema = StructType([*columns(INT, "period", "hour", "weekday"), *USAGE])
    table = SnapshotTable(usage.sparkSession, root, schema, CSV)
    table.replace(
        with_period(usage).withColumns(calendar_columns()), period=col("period")
    )
    return table


def get_page(
    df: DataFrame, tiebreakers: Sequence[str], offset: int, limit: int
) -> DataFrame:
    """Return ``limit`` rows after ``offset``, ordered by ``time_stamp`` and ``tiebreakers``.

    Spark's built-in offset sends every skipped row through a single task. To avoid that, hourly
    row counts identify the hours that overlap the page, and only those are re-read and sorted.
    """
    first_row, last_row = offset + 1, offset + limit
    slice_overlaps_page = f"slice_start < {last_row} AND slice_end >= {first_row}"
    overlaps_page = f"rows_before < {last_row} AND rows_before + count >= {first_row}"
    hourly_counts = with_preceding_row_count(
        df.groupBy("time_stamp").count(),
        [],
        ["time_stamp"],
        "count",
        slice_overlaps_page,
    )
    bounds = hourly_counts.filter(overlaps_page).selectExpr(
        "min(time_stamp)", "max(time_stamp)", "min(rows_before)"
    )
    start, end, n_skipped = bounds.first()

    sort_keys = ["time_stamp", *tiebreakers]
    candidates = df.filter(col("time_stamp").between(lit(start), lit(end)))
    positions_expr = f"sequence(greatest(rows_before + 1, {first_row}), least(rows_before + count, {last_row}))"
    return (
        with_preceding_row_count(
            candidates.groupBy(sort_keys).count(), [], sort_keys, "count"
        )
        .withColumn("rows_before", expr(f"rows_before + {n_skipped or 0}"))
        .filter(f"{overlaps_page} AND {limit} > 0")
        .selectExpr(f"explode({positions_expr}) AS row_position", *sort_keys)
    )
