"""Stores of timestamped rows, partitioned by date so that jobs access only the days they need."""

from collections.abc import Iterable
from datetime import date
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowtide.functions.epoch import DAY_MS, date_to_millis, period_start, utc_date
from flowtide.sources.schemas import conform_to_schema
from flowtide.sources.snapshots import Segment, SnapshotTable


class Period(NamedTuple):
    """The half-open time interval ``[start, end)``, in epoch milliseconds."""

    start: int
    end: int

    def overlaps(self, other: "Period") -> bool:
        """Return whether this period overlaps ``other``."""
        return self.start < other.end and other.start < self.end


@lru_cache(maxsize=1 << 16)
def period_of(segment: Segment) -> Period:
    """Return the period covered by a segment, based on its partition values."""
    start = date_to_millis(date.fromisoformat(segment.label("first_day")))
    return Period(start, start + int(segment.label("days")) * DAY_MS)


def get_max_timestamp(df: DataFrame) -> int | None:
    """Return the maximum ``time_stamp`` in ``df``, or ``None`` if it is empty."""
    return df.agg(F.max("time_stamp")).first()[0]


class TimePartitionedStore(SnapshotTable):
    """A snapshot table partitioned on ``time_stamp``, with each segment covering a known period.

    New segments span ``days_per_segment`` days. A longer span reduces the file count of a small
    store, but every retention trim, compaction and refresh then has to process that many days.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        days_per_segment: int = 1,
    ) -> None:
        if days_per_segment < 1:
            raise ValueError("days_per_segment must be at least 1")
        super().__init__(spark, root, schema)
        self.days_per_segment = days_per_segment

    def is_streamed(self) -> bool:
        """Return whether streaming ingestion handles all rows newer than `stream_mark`."""
        return "mark" in self.snapshot().notes

    def stream_mark(self) -> int | None:
        """Return the high-water mark recorded when the stream first started."""
        return self.snapshot().notes["mark"]

    def overlapping(self, periods: Iterable[Period]) -> list[Segment]:
        """Return the segments that overlap any of the given periods."""
        unique_periods = set(periods)
        return [
            s
            for s in self.segments()
            if any(map(period_of(s).overlaps, unique_periods))
        ]

    def periods(self) -> list[Period]:
        """Return the segment periods in chronological order, merging any that overlap."""
        merged: list[Period] = []
        for period in sorted(map(period_of, self.segments())):
            if merged and merged[-1].overlaps(period):
                merged[-1] = Period(merged[-1].start, max(merged[-1].end, period.end))
            else:
                merged.append(period)
        return merged

    def high_water_mark(self) -> int | None:
        """Return the maximum stored timestamp, scanning only the latest segments."""
        latest = max(map(period_of, self.segments()), default=None)
        return (
            get_max_timestamp(self.read(self.overlapping([latest]))) if latest else None
        )

    def stage_by_date(
        self,
        df: DataFrame,
        days: int | None = None,
        *,
        gather: bool = True,
        **partition_spec: object,
    ) -> list[Segment]:
        """Stage ``df`` in segments of ``days`` days each, defaulting to ``days_per_segment``.

        A rebalance shuffle groups rows by period and splits skewed partitions. Without it, every
        task would write a small file to each segment. Set ``gather=False`` to skip the shuffle
        when ``df`` is already partitioned by date.
        """
        days = days or self.days_per_segment
        df = conform_to_schema(df, self.schema).withColumn(
            "start", period_start(days=days)
        )
        output_df = df.hint("rebalance", "start") if gather else df
        return self.stage(
            output_df, **partition_spec, days=days, first_day=utc_date(days=days)
        )

    def append(self, df: DataFrame, **notes: int | None) -> None:
        """Append ``df`` atomically; a failed write adds no rows."""
        staged = self.stage_by_date(df)
        if staged or notes or not self.exists():
            self.swap([], staged, **notes)

    def read_after(self, cutoff_ms: int | None) -> DataFrame:
        """Read rows with a timestamp after ``cutoff_ms``, or all rows if it is ``None``."""
        if cutoff_ms is None:
            return self.read()
        segments = [
            segment for segment in self.segments() if period_of(segment).end > cutoff_ms
        ]
        return self.read(segments).filter(f"time_stamp > {cutoff_ms}")
