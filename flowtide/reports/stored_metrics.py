"""Hourly metrics persisted between runs, so that only changed days are recomputed.

Store segments are immutable, so the paths of a day's segments identify its content. Each day's
metrics are stored under a digest of those paths and reused as long as the digest matches.

An endpoint update can change the location of flows on any day. Each day's attribute ids are
therefore cached the same way, and the digest for a day's location metrics also includes the
current locations of only those ids.
"""

from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, xxhash64

from flowtide.functions.epoch import period_start
from flowtide.operators.series import get_attribute_locations, filter_by_applications
from flowtide.plans.metrics import BY_LOCATION, MEASURED_BANDWIDTH, USERS
from flowtide.plans.report import Report
from flowtide.reports.inputs import ReportInputs, hourly_table
from flowtide.runtime import union_all
from flowtide.settings import Settings
from flowtide.sources.snapshots import SnapshotTable
from flowtide.sources.stores import Period
from flowtide.sources.warehouse import Warehouse


def refresh_hourly_table(
    group: Sequence[Report], warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Incrementally refresh a group's `hourly_table` from the warehouse stores and return it."""
    applications = (
        sorted(settings.tracked_applications) if group[0].tracked_only else None
    )
    params = [
        sorted({report.metric.formula for report in group}),
        settings.cut_off,
        applications,
    ]
    attributes, checksums = None, {}
    if group[0].keys == BY_LOCATION:
        attributes = warehouse.attributes.read()
        checksums = _compute_daily_location_checksums(
            warehouse, attributes, applications
        )

    def compute_metrics(flows: DataFrame) -> DataFrame:
        return hourly_table(group, ReportInputs(flows, attributes), settings)

    return _compute_incrementally(
        warehouse,
        compute_metrics,
        _index_periods_by_digest(warehouse, params, checksums),
    )


def diff_location_metrics(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two versions of the location metrics, with each hour's change type in ``outcome``."""
    bandwidth_expr = (
        f"nullif({MEASURED_BANDWIDTH.name}, 0) / {MEASURED_BANDWIDTH.divisor}"
    )
    union_df = union_all(
        metrics.selectExpr(
            "location",
            "timestamp_millis(time_stamp) AS ds",
            f"{USERS.name} AS {prefix}user_count",
            f"{bandwidth_expr} AS {prefix}bandwidth",
        )
        for prefix, metrics in (("old_", before_df), ("", after_df))
    )
    outcome_expr = """
        CASE WHEN old_user_count IS NULL THEN 'inserted' WHEN user_count IS NULL THEN 'deleted'
             WHEN user_count = old_user_count AND bandwidth <=> old_bandwidth THEN 'unchanged'
             ELSE 'updated' END"""
    diff_df = union_df.groupBy("location", "ds").agg(
        *(F.max(c).alias(c) for c in union_df.columns[2:])
    )
    return diff_df.withColumn("outcome", expr(outcome_expr))


def _compute_daily_location_checksums(
    warehouse: Warehouse, attributes: DataFrame, applications: Sequence[str] | None
) -> dict[int, int]:
    """Map each day to a checksum of its flows' attribute ids and their locations."""

    def get_daily_attribute_ids(flows: DataFrame) -> DataFrame:
        flows = (
            flows
            if applications is None
            else filter_by_applications(flows, applications)
        )
        return flows.select(
            "target_attribute_id", period_start().alias("time_stamp")
        ).distinct()

    ids_df = _compute_incrementally(
        warehouse,
        get_daily_attribute_ids,
        _index_periods_by_digest(warehouse, [applications], {}),
    )
    locations_df = ids_df.join(
        get_attribute_locations(attributes), "target_attribute_id"
    )
    checksum = bit_xor(xxhash64("target_attribute_id", "location"))
    return dict(locations_df.groupBy("time_stamp").agg(checksum).collect())


def _compute_incrementally(
    warehouse: Warehouse,
    transform: Callable[[DataFrame], DataFrame],
    periods: Mapping[str, Period],
) -> DataFrame:
    """Return ``transform`` applied to all flows, recomputing only periods with a new digest."""
    schema = transform(warehouse.flows.read([])).schema
    root = warehouse.path(f"metrics/{'-'.join(schema.names)}")
    table = SnapshotTable(warehouse.spark, root, schema)
    cached = {
        s.label("digest"): s for s in table.segments() if s.label("digest") in periods
    }
    missing = {
        digest: period for digest, period in periods.items() if digest not in cached
    }

    staged = []
    if missing:
        cases = " ".join(
            f"WHEN time_stamp < {p.end} THEN '{digest}'"
            for digest, p in missing.items()
        )
        flows = warehouse.flows.read(warehouse.flows.overlapping(missing.values()))
        result_df = transform(flows).withColumn("digest", expr(f"CASE {cases} END"))
        staged = table.stage(
            result_df.hint("rebalance", "digest"), digest=col("digest")
        )
    if staged or len(cached) < len(table.segments()):
        table.commit([*cached.values(), *staged])
    return table.read()


def _index_periods_by_digest(
    warehouse: Warehouse, params: Sequence, daily_checksums: Mapping[int, int]
) -> dict[str, Period]:
    """Key each flow store period by a digest of everything its result depends on, oldest first."""
    periods_by_digest = {}
    for period in warehouse.flows.periods():
        paths = sorted(
            segment.path for segment in warehouse.flows.overlapping([period])
        )
        checksums = sorted(
            item
            for item in daily_checksums.items()
            if period.start <= item[0] < period.end
        )
        periods_by_digest[
            sha256(repr([params, paths, checksums]).encode()).hexdigest()[:32]
        ] = period
    return periods_by_digest
