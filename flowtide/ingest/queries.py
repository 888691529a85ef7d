"""Ingestion jobs that run on the input tables in a data directory.

Jobs write to a fresh warehouse in the cluster's shared directory, with stores initialized as copies
of the input tables. Results are read back from the written files.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from flowtide.functions.epoch import utc_date
from flowtide.ingest import attributes, dumps, incremental
from flowtide.runtime import new_folder, union_all
from flowtide.sources.schemas import FLOW
from flowtide.sources.stores import TimePartitionedStore
from flowtide.sources.tables import read_feed, read_table
from flowtide.sources.warehouse import Warehouse


def load_datapoint_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flow export and return each line's ``status``, with parsed values if ``ok``."""
    lines = read_table(spark, data_dir, "datapoint_dump")
    result = dumps.load_flow_dump(lines, new_folder(spark, "flow-dump"))
    all_lines = union_all(
        [result.stored.withColumn("status", lit("ok")), result.quarantined]
    )
    return all_lines.select("line_id", "status", *FLOW.names)


def load_attribute_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the endpoint export and return the typed values of its valid lines."""
    lines = read_table(spark, data_dir, "attribute_dump")
    return dumps.load_attribute_dump(lines, new_folder(spark, "attribute-dump")).stored


def backfill_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both stores with the last 90 complete days and return a daily summary."""
    warehouse = Warehouse.fresh(spark)
    source_tables = (
        read_table(spark, data_dir, name) for name in ("datapoint", "target_attribute")
    )
    incremental.ingest(warehouse, *source_tables, retention_days=None)
    time_range_aggs = [
        F.min("time_stamp").alias("first_time_stamp"),
        F.max("time_stamp").alias("last_time_stamp"),
    ]
    daily_summary = _summarize_stored_days(warehouse, lambda _: time_range_aggs)
    return daily_summary.select(
        "store",
        "day",
        "n_rows",
        "n_targets",
        "first_time_stamp",
        "last_time_stamp",
        "byte_sum",
    )


def nightly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both feeds, apply 90-day retention to the flow store and return a daily summary."""
    warehouse = Warehouse.fresh(spark)
    source_tables = (
        read_table(spark, data_dir, name) for name in ("datapoint", "target_attribute")
    )
    incremental.import_stores(warehouse, *source_tables)
    high_water_marks = {
        store: store.high_water_mark()
        for store in (warehouse.flows, warehouse.attributes)
    }
    feeds = (
        read_feed(spark, data_dir, name)
        for name in ("datapoint_feed", "attribute_feed")
    )
    incremental.ingest(warehouse, *feeds)

    def count_appended_rows(store: TimePartitionedStore) -> list[Column]:
        is_new = (
            "true"
            if high_water_marks[store] is None
            else f"time_stamp > {high_water_marks[store]}"
        )
        return [expr(f"count_if({is_new}) AS n_appended")]

    daily_summary = _summarize_stored_days(warehouse, count_appended_rows)
    return daily_summary.select(
        "store", "day", "n_rows", "n_appended", "n_targets", "byte_sum"
    )


def append_new_datapoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed rows above the flow store's high-water mark and read them back."""
    store = create_flow_store_copy(spark, data_dir)
    high_water_mark = incremental.append_newer(
        store, read_feed(spark, data_dir, "datapoint_feed")
    )
    return store.read_after(high_water_mark)


def trim_datapoint_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 90-day retention to the flow store and return before/after statistics per source."""
    store = create_flow_store_copy(spark, data_dir)
    incremental.apply_retention(store)
    original_flows = read_table(spark, data_dir, "datapoint")
    original_counts = original_flows.groupBy("source").agg(expr("count(*) AS n_before"))
    retained_by_source = store.read().groupBy("source")
    retained_stats = retained_by_source.agg(
        expr("count(*) AS n_kept"),
        expr("min(time_stamp) AS first_time_stamp"),
        expr("sum(byte_count) AS byte_sum"),
    )
    return original_counts.join(retained_stats, "source", "left").fillna(0, ["n_kept"])


def merge_late_datapoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping feed into the flow store and summarize inserts per source and hour."""
    store = create_flow_store_copy(spark, data_dir)
    inserted_rows = incremental.merge_late(
        store, read_feed(spark, data_dir, "datapoint_feed")
    )
    group_keys = ["source", "time_stamp"]
    insert_stats = inserted_rows.groupBy(*group_keys, "late").agg(
        expr("count(*) AS n_inserted"), expr("sum(byte_count) AS inserted_bytes")
    )
    lower_bound = inserted_rows.selectExpr("min(time_stamp) - 1").first()[0]
    stored_counts = (
        store.read_after(lower_bound)
        .groupBy(group_keys)
        .agg(expr("count(*) AS n_rows"))
    )
    return insert_stats.join(stored_counts, group_keys).select(
        *group_keys, "n_inserted", "inserted_bytes", "n_rows", "late"
    )


def upsert_current_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current attributes table, upsert the feed and return the outcome for each id."""
    table = Warehouse.fresh(spark).current_attributes
    attributes.upsert(table, read_table(spark, data_dir, "target_attribute"))
    return attributes.upsert(table, read_feed(spark, data_dir, "attribute_feed"))


def enrich_datapoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every flow row with its endpoint attributes."""
    flows = read_table(spark, data_dir, "datapoint")
    return attributes.enrich(flows, read_table(spark, data_dir, "target_attribute"))


def attribute_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per source, the flows that are unmatched or duplicated in the attribute join."""
    flows = read_table(spark, data_dir, "datapoint")
    return attributes.audit_join(flows, read_table(spark, data_dir, "target_attribute"))


def create_flow_store_copy(spark: SparkSession, data_dir: str) -> TimePartitionedStore:
    """Return a new flow store populated with the flows in ``data_dir``."""
    store = Warehouse.fresh(spark).flows
    store.append(read_table(spark, data_dir, "datapoint"))
    return store


def _summarize_stored_days(
    warehouse: Warehouse, extra_aggs: Callable[[TimePartitionedStore], list[Column]]
) -> DataFrame:
    """Aggregate row, distinct endpoint and byte counts, plus ``extra_aggs``, per store and day."""
    stores = (
        ("datapoint", warehouse.flows, "sum(byte_count)"),
        ("target_attribute", warehouse.attributes, "bigint(NULL)"),
    )
    return union_all(
        store.read()
        .groupBy(lit(name).alias("store"), utc_date().alias("day"))
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(DISTINCT target_address) AS n_targets"),
            expr(f"{byte_sum_sql} AS byte_sum"),
            *extra_aggs(store),
        )
        for name, store, byte_sum_sql in stores
    )
