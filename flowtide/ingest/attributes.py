"""Maintain the current endpoint attributes table and join attributes to flows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from flowtide.operators.joins import lookup_join
from flowtide.runtime import union_all
from flowtide.sources.schemas import ATTRIBUTE, conform_to_schema
from flowtide.sources.snapshots import SnapshotTable

OUTCOMES = ("inserted", "updated", "unchanged")

# Structs compare field by field, so versions sort by timestamp, then by text, with nulls first.
_VERSION_STRUCT_SQL = f"struct({', '.join(ATTRIBUTE.names[1:])})"


def upsert(table: SnapshotTable, feed: DataFrame) -> DataFrame:
    """Upsert the feed, keeping only the latest row per attribute id to prevent join fan-out.

    Feed rows take precedence on equal timestamps, but late-arriving rows never overwrite newer
    ones. Returns the updated table with the ``outcome`` for each id, one of `OUTCOMES`.
    """
    existing = table.read().selectExpr(
        "attribute_id", f"{_VERSION_STRUCT_SQL} AS stored"
    )
    incoming = conform_to_schema(feed, ATTRIBUTE).selectExpr(
        "attribute_id", f"{_VERSION_STRUCT_SQL} AS offered"
    )
    outcome_sql = """
        CASE WHEN stored IS NULL THEN 'inserted'
             WHEN offered.time_stamp >= stored.time_stamp AND offered != stored THEN 'updated'
             ELSE 'unchanged' END"""
    merged = (
        union_all([existing, incoming])
        .groupBy("attribute_id")
        .agg(expr("max(stored) AS stored"), expr("max(offered) AS offered"))
        .withColumn("outcome", expr(outcome_sql))
        .withColumn("winner", expr("if(outcome = 'unchanged', stored, offered)"))
        .select("attribute_id", "winner.*", "outcome")
    )
    staged_segments = table.stage(merged, outcome=col("outcome"))
    if (
        not table.read(staged_segments)
        .groupBy("attribute_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise RuntimeError("an attribute id is not unique; the table is unchanged")
    table.commit(staged_segments)
    return union_all(
        table.read_labelled("outcome", name).withColumn("outcome", lit(name))
        for name in OUTCOMES
    )


def enrich(flows: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left-join flows to attributes on attribute id; duplicate ids produce one row per match."""
    flow_columns = ["time_stamp", "source", "target_address", "application"]
    flow_columns += ["target_attribute_id", "byte_count", "app_rsp_time"]
    attribute_lookup = attributes.selectExpr(
        "attribute_id AS target_attribute_id",
        "time_stamp AS attribute_time_stamp",
        "source AS attribute_source",
        "target_address AS attribute_address",
        "target_type",
        "location",
        "device_type",
        "username",
    )
    joined = lookup_join(
        flows.select(flow_columns),
        attribute_lookup,
        ["target_attribute_id"],
        lookup_repeats=True,
    )
    return joined.select(*flow_columns, *attribute_lookup.columns[1:])


def audit_join(flows: DataFrame, attributes: DataFrame) -> DataFrame:
    """Count, per source, the flows that `enrich` duplicates or leaves without a location.

    Both sides are pre-aggregated to counts per id, which avoids computing the row-level join.
    """
    flows_per_id = flows.groupBy("source", "target_attribute_id").agg(
        expr("count(*) AS n")
    )
    matches_per_id = attributes.groupBy(
        col("attribute_id").alias("target_attribute_id")
    ).agg(expr("count(*) AS matches"), expr("count(DISTINCT location) AS locations"))
    conditions = {
        "n_rows": "true",
        "n_null_id": "target_attribute_id IS NULL",
        "n_unknown_id": "target_attribute_id IS NOT NULL AND matches IS NULL",
        "n_repeated_id": "matches > 1",
        "n_no_location": "locations = 0",
        "n_many_locations": "locations > 1",
    }
    return (
        flows_per_id.join(matches_per_id, "target_attribute_id", "left")
        .groupBy("source")
        .agg(
            *(
                expr(f"sum(if({condition}, n, 0)) AS {name}")
                for name, condition in conditions.items()
            ),
            expr("sum(n * coalesce(matches, 1)) AS n_joined"),
        )
    )
