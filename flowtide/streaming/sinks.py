"""Streaming sinks with exactly-once writes to a store.

Spark may replay a micro-batch after a restart. Each commit records its batch ID, so a batch that
is already committed is skipped. The streaming checkpoint is stored inside the store's directory
so that it always stays with the data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowtide.sources.snapshots import SnapshotTable
from flowtide.sources.stores import TimePartitionedStore


def get_last_batch_id(table: SnapshotTable) -> int:
    """Return the ID of the last batch committed to the table, or -1 if there is none."""
    return table.snapshot().notes.get("batch", -1)


def is_new_batch(table: SnapshotTable, batch_id: int) -> bool:
    """Return whether a batch is not yet committed; only the latest batch may be replayed."""
    if batch_id < get_last_batch_id(table):
        raise RuntimeError(
            f"the saved progress of {table.folder.root} is older than its rows"
        )
    return batch_id > get_last_batch_id(table)


def start_foreach_batch(
    stream: DataFrame,
    table: SnapshotTable,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, using ``availableNow`` if no trigger interval is given."""
    writer = stream.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", table.folder.path("progress"))
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start()


def ingest_stream(
    store: TimePartitionedStore, feed: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append streamed rows newer than the store's high-water mark when the stream first started.

    That cutoff is persisted with the store and never advances, so rows may arrive out of order.
    Once it is set, the nightly ingest skips newer rows and compacts the files of completed days.
    """
    if not store.is_streamed():
        store.swap([], [], mark=store.high_water_mark())
    cutoff_ms = store.stream_mark()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(store, batch_id):
            store.append(batch_df, batch=batch_id)

    new_rows = feed if cutoff_ms is None else feed.filter(f"time_stamp > {cutoff_ms}")
    return start_foreach_batch(new_rows, store, append_batch, trigger_interval)
