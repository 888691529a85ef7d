"""Result tables maintained incrementally from a stream of flows, without dropping late data.

Accepting all late data rules out a watermark, and without one executor state would grow unbounded.
Running sums are kept in a date-partitioned store instead: each micro-batch appends its partial
sums, and only the affected days are read and recomputed.
"""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowtide.functions.epoch import period_start, utc_date
from flowtide.operators.joins import lookup_join
from flowtide.operators.ranking import get_top_n_per_group
from flowtide.operators.series import (
    MEASURED_CONDITION,
    get_attribute_locations,
    filter_by_applications,
    with_location,
)
from flowtide.operators.slices import SLICE_COLUMN, DateRangePartitioner
from flowtide.plans.catalog import NEXT48
from flowtide.plans.metrics import BANDWIDTH_DIVISOR, BY_APPLICATION, BY_SOURCE
from flowtide.runtime import scratch_scope, materialize_unless_broadcastable
from flowtide.settings import TRACKED_APPLICATIONS
from flowtide.sources.schemas import BIGINT, TEXT, columns
from flowtide.sources.snapshots import Segment
from flowtide.sources.stores import TimePartitionedStore, period_of
from flowtide.streaming.sinks import (
    is_new_batch,
    get_last_batch_id,
    start_foreach_batch,
)

# Compact a period's partial sums once this many micro-batches have appended to it.
MAX_SEGMENTS_PER_PERIOD = 16


class LiveTable(ABC):
    """A materialized result maintained incrementally from running sums per ``keys`` and hour.

    Attributes:
        keys: The string columns that, with ``time_stamp``, form the grouping key.
        sums: The bigint columns to sum.
        layout: The result schema as a DDL string, which must include ``time_stamp``.
    """

    keys: tuple[str, ...]
    sums: tuple[str, ...]
    layout: str

    def __init__(
        self, spark: SparkSession, root: str, days_per_segment: int = 1
    ) -> None:
        schema = StructType(
            columns(TEXT, *self.keys) + columns(BIGINT, "time_stamp", *self.sums)
        )
        self.state = TimePartitionedStore(spark, f"{root}/state", schema)
        self.result = TimePartitionedStore(
            spark, f"{root}/result", StructType.fromDDL(self.layout)
        )
        self._days = self.state.snapshot().notes.get("days", days_per_segment)

    @abstractmethod
    def contributions(self, flows: DataFrame) -> DataFrame:
        """Return the per-flow values to add to the running sums."""

    @abstractmethod
    def derive(self, totals: DataFrame) -> DataFrame:
        """Compute result rows from the fully aggregated totals for a set of days."""

    def follow(
        self, flows: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query that updates this table from ``flows``."""
        return start_foreach_batch(flows, self.state, self.apply, trigger_interval)

    def apply(self, flows: DataFrame, batch_id: int) -> None:
        """Process a micro-batch idempotently; a retry completes any unfinished steps."""
        if is_new_batch(self.state, batch_id):
            self._store_batch(flows, batch_id)
        with scratch_scope(self.state.spark):
            self._update_result(batch_id)
        self._compact_sums(batch_id)

    def refresh(
        self, pending_segments: Sequence[Segment]
    ) -> tuple[DataFrame, Sequence[Segment]]:
        """Return recomputed rows for the pending state and the result segments they replace."""
        changed_periods = set(map(period_of, pending_segments))
        totals = self._read_totals(self.state.overlapping(changed_periods))
        return self.derive(totals), self.result.overlapping(changed_periods)

    def _store_batch(self, flows: DataFrame, batch_id: int) -> None:
        self._store_sums(self._add_up(self.contributions(flows)), batch_id)

    def _update_result(self, batch_id: int) -> None:
        applied_id = get_last_batch_id(self.result)
        pending_segments = [
            s for s in self.state.segments() if int(s.label("batch")) > applied_id
        ]
        if pending_segments:
            # Readers of the previous result snapshot have had a full micro-batch to finish.
            self.result.discard_superseded()
            df, stale = self.refresh(pending_segments)
            self.result.swap(
                stale, self.result.stage_by_date(df, self._days), batch=batch_id
            )

    def _compact_sums(self, batch_id: int) -> None:
        counts = Counter(map(period_of, self.state.segments()))
        segments = self.state.overlapping(
            p for p in counts if counts[p] >= MAX_SEGMENTS_PER_PERIOD
        )
        if segments:
            self._store_sums(
                self._add_up(self.state.read(segments)), batch_id, replacing=segments
            )
            self.state.discard_superseded()

    def _read_totals(self, segments: Sequence[Segment]) -> DataFrame:
        """Read totals, re-aggregating only multi-segment periods as keys are unique per segment."""
        counts = Counter(map(period_of, segments))
        totals = self.state.read(s for s in segments if counts[period_of(s)] == 1)
        partials = [s for s in segments if counts[period_of(s)] > 1]
        return (
            totals.unionByName(self._add_up(self.state.read(partials)))
            if partials
            else totals
        )

    def _add_up(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        sum_exprs = (expr(f"sum({name}) AS {name}") for name in self.sums)
        return df.groupBy(*extra_keys, *self.keys, "time_stamp").agg(*sum_exprs)

    def _store_sums(
        self,
        sums: DataFrame,
        batch_id: int,
        replacing: Iterable[Segment] = (),
        gather: bool = True,
    ) -> None:
        staged = self.state.stage_by_date(
            sums, self._days, gather=gather, batch=batch_id
        )
        self.state.swap(replacing, staged, batch=batch_id, days=self._days)


class _TrackedLiveTable(LiveTable):
    """A live table restricted to flows from the tracked applications."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        days_per_segment: int = 1,
        applications: Iterable[str] = TRACKED_APPLICATIONS,
    ) -> None:
        super().__init__(spark, root, days_per_segment)
        self.applications = tuple(applications)


class DailyPeakBandwidth(_TrackedLiveTable):
    """Peak hourly bandwidth per source and day; ties resolve to the earliest hour."""

    keys = BY_SOURCE
    sums = ("byte_count",)
    layout = "source string, day date, peak_bandwidth double, time_stamp bigint, n_hours bigint"

    def contributions(self, flows: DataFrame) -> DataFrame:
        return filter_by_applications(flows, self.applications).filter(
            MEASURED_CONDITION
        )

    def derive(self, totals: DataFrame) -> DataFrame:
        by_day = totals.filter("byte_count != 0").groupBy(
            "source", utc_date().alias("day")
        )
        return by_day.agg(
            expr(f"max(byte_count) / {BANDWIDTH_DIVISOR} AS peak_bandwidth"),
            expr("max_by(time_stamp, struct(byte_count, -time_stamp)) AS time_stamp"),
            expr("count(*) AS n_hours"),
        )


class UsersPerLocation(LiveTable):
    """The exact number of distinct endpoints per location and hour."""

    keys = ("location", "target_address")
    sums = ("n_rows",)
    layout = "location string, time_stamp bigint, user_count bigint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        attributes: DataFrame,
        days_per_segment: int = 1,
    ) -> None:
        super().__init__(spark, root, days_per_segment)
        self._locations = materialize_unless_broadcastable(
            get_attribute_locations(attributes), "locations"
        )

    def follow(
        self, flows: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Stream only the required columns, as Spark cannot prune through ``foreachBatch``."""
        projected_flows = flows.select(
            "time_stamp", "target_address", "target_attribute_id"
        )
        return super().follow(projected_flows, trigger_interval)

    def contributions(self, flows: DataFrame) -> DataFrame:
        enriched_flows = with_location(flows, self._locations, ["target_address"])
        return enriched_flows.withColumn("n_rows", lit(1))

    def derive(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy("location", "time_stamp").agg(
            expr("count(*) AS user_count")
        )

    def refresh(
        self, pending_segments: Sequence[Segment]
    ) -> tuple[DataFrame, Sequence[Segment]]:
        """Recompute only hours with new rows, since a day's state includes all its endpoints."""
        user_counts, stale_segments = super().refresh(pending_segments)
        if not stale_segments:
            return user_counts, stale_segments
        changed_hours = (
            self.state.read(pending_segments).select("time_stamp").distinct().collect()
        )
        is_changed = col("time_stamp").isin([hour for (hour,) in changed_hours])
        unchanged_counts = self.result.read(stale_segments).filter(~is_changed)
        return (
            user_counts.filter(is_changed).unionByName(unchanged_counts),
            stale_segments,
        )

    def _store_batch(self, flows: DataFrame, batch_id: int) -> None:
        """Aggregate and partition by date in one shuffle, since endpoints have high cardinality."""
        partitioner = DateRangePartitioner(flows, ["target_address"], self._days)
        if partitioner.worthwhile:
            sums = self._add_up(
                partitioner.deal(self.contributions(flows)), SLICE_COLUMN
            )
            self._store_sums(sums, batch_id, gather=False)
        else:
            super()._store_batch(flows, batch_id)


class RecentResponsePoints(_TrackedLiveTable):
    """The latest hourly mean response times per series, used as input to the 48-hour report."""

    keys = BY_APPLICATION
    sums = ("app_rsp_time", "n_rows")
    layout = "source string, application string, time_stamp bigint, y double, recency int, ready boolean"
    n_points = NEXT48.last_points

    def contributions(self, flows: DataFrame) -> DataFrame:
        return filter_by_applications(flows, self.applications).withColumn(
            "n_rows", lit(1)
        )

    def derive(self, totals: DataFrame) -> DataFrame:
        nonzero_totals = totals.filter("app_rsp_time != 0")
        return nonzero_totals.selectExpr(
            *self.keys, "time_stamp", "app_rsp_time / n_rows AS y"
        )

    def refresh(
        self, pending_segments: Sequence[Segment]
    ) -> tuple[DataFrame, Sequence[Segment]]:
        """Select the latest points per series from the changed days and the existing result.

        Older hours are needed only if an existing point is removed, which happens when late rows
        bring its mean to zero. That series is then re-aggregated over its full history.
        """
        is_changed = period_start(days=self._days).isin(
            [period_of(s).start for s in pending_segments]
        )
        points, _ = super().refresh(pending_segments)
        existing = self.result.read().select(points.columns)
        removed = existing.filter(is_changed).join(
            points, [*self.keys, "time_stamp"], "anti"
        )
        points = points.unionByName(existing.filter(~is_changed))
        if not removed.isEmpty():
            backfill_keys = materialize_unless_broadcastable(
                removed.select(*self.keys).distinct(), "short-series"
            )
            history = self._add_up(
                lookup_join(self.state.read(), backfill_keys, self.keys, "semi")
            )
            points = points.join(backfill_keys, list(self.keys), "anti").unionByName(
                self.derive(history)
            )
        latest = get_top_n_per_group(
            points, self.keys, [desc("time_stamp")], self.n_points, "recency"
        )
        is_ready = (
            f"count(*) OVER (PARTITION BY {', '.join(self.keys)}) = {self.n_points}"
        )
        return latest.withColumn("ready", expr(is_ready)), self.result.segments()
