"""Incremental ingestion and maintenance for the flow and endpoint stores.

Each step is idempotent and updates a store in a single atomic commit, so it is safe to retry after
an interruption. A store fed by a stream must receive new rows only from that stream; otherwise the
batch and streaming writers would create duplicates.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from flowtide.functions.epoch import DAY_MS, period_start
from flowtide.operators.multiset import find_missing_rows
from flowtide.runtime import run_concurrently
from flowtide.settings import RETENTION_DAYS
from flowtide.sources.schemas import conform_to_schema
from flowtide.sources.snapshots import Segment
from flowtide.sources.stores import (
    Period,
    TimePartitionedStore,
    get_max_timestamp,
    period_of,
)
from flowtide.sources.warehouse import Warehouse


def import_stores(
    warehouse: Warehouse, flows: DataFrame, attributes: DataFrame
) -> None:
    """Initialize each store as a copy of an existing table, unless the store already exists."""
    store_inputs = ((warehouse.flows, flows), (warehouse.attributes, attributes))
    run_concurrently(
        warehouse.spark,
        [partial(store.append, df) for store, df in store_inputs if not store.exists()],
    )


def ingest(
    warehouse: Warehouse,
    flow_feed: DataFrame,
    attribute_feed: DataFrame,
    retention_days: int | None = RETENTION_DAYS,
) -> None:
    """Append to existing stores, backfill missing ones, then run flow store maintenance.

    A backfill covers only complete days before the date of the latest flow. Set
    ``retention_days`` to ``None`` to disable expiry.
    """
    flow_feed = conform_to_schema(flow_feed, warehouse.flows.schema)
    attribute_feed = conform_to_schema(attribute_feed, warehouse.attributes.schema)
    feeds = ((warehouse.flows, flow_feed), (warehouse.attributes, attribute_feed))
    window = None
    if not all(store.exists() for store, _ in feeds):
        window = backfill_window(flow_feed, retention_days or RETENTION_DAYS)
    steps = [
        (
            partial(catch_up, store, feed)
            if store.exists()
            else partial(backfill, store, feed, window)
        )
        for store, feed in feeds
    ]
    run_concurrently(warehouse.spark, steps)
    maintain_store(warehouse.flows, retention_days)


def catch_up(store: TimePartitionedStore, feed: DataFrame) -> None:
    """Append feed rows above the high-water mark, unless the store is fed by a stream."""
    if not store.is_streamed():
        append_newer(store, feed)


def maintain_store(
    store: TimePartitionedStore, retention_days: int | None = RETENTION_DAYS
) -> None:
    """Apply retention and compact the small files written by streaming micro-batches."""
    if retention_days is not None:
        apply_retention(store, retention_days)
    if store.is_streamed():
        compact_closed_periods(store)


def backfill_window(flows: DataFrame, days: int = RETENTION_DAYS) -> Period | None:
    """Return the ``days`` full days before the latest flow's date, or ``None`` for empty input."""
    max_timestamp = get_max_timestamp(flows)
    if max_timestamp is None:
        return None
    last_midnight = max_timestamp // DAY_MS * DAY_MS
    return Period(last_midnight - days * DAY_MS, last_midnight)


def backfill(
    store: TimePartitionedStore, upstream: DataFrame, window: Period | None
) -> None:
    """Create a store from the upstream rows in ``window``; no-op if the store already exists."""
    if window is not None and not store.exists():
        in_window = f"time_stamp >= {window.start} AND time_stamp < {window.end}"
        store.append(conform_to_schema(upstream, store.schema).filter(in_window))


def append_newer(store: TimePartitionedStore, feed: DataFrame) -> int | None:
    """Append feed rows above the store's high-water mark and return the pre-append mark."""
    feed = _prepare_batch_feed(store, feed)
    high_water_mark = store.high_water_mark()
    store.append(
        feed
        if high_water_mark is None
        else feed.filter(f"time_stamp > {high_water_mark}")
    )
    return high_water_mark


def resume(store: TimePartitionedStore, feed: DataFrame) -> None:
    """Resume ingestion after an interrupted writer left an hour partially written.

    Only the store's latest hour can be incomplete. Its missing rows are appended from the feed,
    preserving duplicate counts, and later hours are appended in full.
    """
    feed = _prepare_batch_feed(store, feed)
    high_water_mark = store.high_water_mark()
    if high_water_mark is not None:
        missing_rows = find_missing_rows(
            feed.filter(f"time_stamp = {high_water_mark}"),
            store.read_after(high_water_mark - 1),
        )
        feed = missing_rows.unionByName(feed.filter(f"time_stamp > {high_water_mark}"))
    store.append(feed)


def merge_late(store: TimePartitionedStore, feed: DataFrame) -> DataFrame:
    """Insert all feed rows missing from the store, regardless of age, preserving duplicate counts.

    Rows above the high-water mark are inserted without comparison; the rest are compared only with
    stored rows from the same days. Returns the inserted rows, with ``late`` set to true for
    late-arriving rows at or below the high-water mark.
    """
    feed = _prepare_batch_feed(store, feed)
    high_water_mark = store.high_water_mark()
    is_late = (
        lit(False) if high_water_mark is None else col("time_stamp") <= high_water_mark
    )
    overlapping_rows = feed.filter(is_late)
    days = [
        row[0] for row in overlapping_rows.select(period_start()).distinct().collect()
    ]
    existing_rows = store.read(
        store.overlapping(Period(day, day + DAY_MS) for day in days)
    )
    missing_rows = find_missing_rows(
        overlapping_rows, existing_rows.filter(period_start().isin(days))
    )
    new_rows = missing_rows.unionByName(feed.filter(~is_late))
    new_segments = store.stage_by_date(new_rows)
    if new_segments:
        store.swap([], new_segments)
    return store.read(new_segments).withColumn("late", is_late)


def apply_retention(store: TimePartitionedStore, days: int = RETENTION_DAYS) -> None:
    """Delete rows more than ``days`` days older than the store's high-water mark.

    Fully expired segments are dropped, and only segments that span the cutoff are rewritten.
    The rewritten row count is validated before the commit replaces the old segments.
    """
    high_water_mark = store.high_water_mark()
    if high_water_mark is None:
        return
    cutoff = high_water_mark - days * DAY_MS
    candidate_segments = [
        segment for segment in store.segments() if period_of(segment).start < cutoff
    ]
    candidate_rows = store.read(candidate_segments)
    is_retained = col("time_stamp") >= cutoff
    n_retained, n_expired = candidate_rows.agg(
        count_if(is_retained), count_if(~is_retained)
    ).first()
    if n_expired:
        _rewrite_segments(
            store, candidate_segments, candidate_rows.filter(is_retained), n_retained
        )


def compact_closed_periods(store: TimePartitionedStore) -> None:
    """Compact each period's segments into one, skipping the latest period, which is still open."""
    segment_counts = Counter(map(period_of, store.segments()))
    periods_to_compact = {
        period for period in segment_counts if segment_counts[period] > 1
    } - {max(segment_counts, default=None)}
    segments_to_compact = [
        segment
        for segment in store.segments()
        if period_of(segment) in periods_to_compact
    ]
    if segments_to_compact:
        df = store.read(segments_to_compact)
        _rewrite_segments(store, segments_to_compact, df, df.count())


def is_reserved_for_stream(store: TimePartitionedStore) -> Column:
    """Return a predicate matching feed rows that only the store's streaming writer may append."""
    if store.is_streamed() and store.stream_mark() is not None:
        return col("time_stamp") > store.stream_mark()
    return lit(store.is_streamed())


def _prepare_batch_feed(store: TimePartitionedStore, feed: DataFrame) -> DataFrame:
    """Conform a feed to the store's schema, raising if the stream would duplicate its rows."""
    feed = conform_to_schema(feed, store.schema)
    if store.is_streamed() and not feed.filter(is_reserved_for_stream(store)).isEmpty():
        raise RuntimeError(
            f"a stream feeds {store.folder.root}; deliver new rows to the stream"
        )
    return feed


def _rewrite_segments(
    store: TimePartitionedStore,
    old_segments: Sequence[Segment],
    df: DataFrame,
    n_expected: int,
) -> None:
    new_segments = store.stage_by_date(df)
    n_rewritten = store.read(new_segments).count()
    if n_rewritten != n_expected:
        raise RuntimeError(
            f"wrote {n_rewritten} of {n_expected} rows; the store is unchanged"
        )
    store.swap(old_segments, new_segments)
    store.discard_superseded()
