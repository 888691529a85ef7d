"""Exact deduplication, using a Misra-Gries summary to handle heavy hitters separately.

A summary with k counters retains every digest found in more than 1/(k+1) of the rows. These heavy
hitters are counted exactly and the id to keep for each is broadcast, so their duplicates are
resolved map-side. Only the remaining digests are shuffled, and none of them can overload a task.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    sha2,
    struct,
    translate,
    unhex,
)

from flowtide.runtime import materialize, materialize_result

# Also caps the number of broadcast digests, at about 50 bytes each.
MAX_COUNTERS = 10_000


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of the ASCII-lowercased text. Null is treated as empty."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return unhex(sha2(coalesce(lowercased, lit("")), 256))


def find_copies(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for every row.

    The largest id in each duplicate group is kept, and null ids rank last. Null and empty texts
    are treated as equal. Repeated rows all count towards ``group_size`` and share a ``kept`` flag.
    """
    digests = _compute_digests(docs)
    heavy_hitters = broadcast(
        materialize(find_heavy_hitters(digests, counters), "frequent-texts")
    )
    digest_window = Window.partitionBy("digest")
    infrequent = digests.join(heavy_hitters, "digest", "anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    annotated = digests.join(heavy_hitters, "digest").unionByName(infrequent)
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return annotated.select("doc_id", "digest", "keep_id", "group_size", is_kept)


def drop_exact_duplicates(docs: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Deduplicate by text, returning exactly one unchanged row per group kept by `find_copies`."""
    heavy_hitters = materialize_result(
        docs.sparkSession,
        lambda: find_heavy_hitters(_compute_digests(docs), counters),
        "frequent-texts",
    )
    rows = docs.select(
        struct("*").alias("row"), text_digest(col("text")).alias("digest")
    )
    candidates = rows.join(broadcast(heavy_hitters), "digest", "left").filter(
        col("group_size").isNull() | col("row.doc_id").eqNullSafe(col("keep_id"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(desc("row.doc_id"))
    )
    return (
        candidates.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for repeated digests in over 1/(counters+1) of rows."""
    summaries = digests.select("digest").mapInArrow(
        lambda batches: build_misra_gries_summary(batches, counters),
        "digest binary, weight bigint",
    )
    # Merge summaries by summing their counters and keeping the largest (Agarwal et al., 2012).
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = merged.orderBy(desc("weight"), "digest").limit(counters)
    return (
        digests.join(broadcast(candidates), "digest", "semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") > max(digests.count() // (counters + 1), 1))
    )


def build_misra_gries_summary(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of digests to its Misra-Gries summary, one batch at a time."""
    summary = pa.schema({"digest": pa.binary(), "weight": pa.int64()}).empty_table()
    for batch in batches:
        increments = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], summary.schema
        )
        groups = pa.concat_tables([summary, increments]).group_by(
            "digest", use_threads=False
        )
        totals = groups.aggregate([("weight", "sum")])
        weights = totals["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table([totals["digest"], weights], summary.schema)
        summary = summary.filter(pc.greater(summary["weight"], 0))
    yield from summary.to_batches()


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select("doc_id", text_digest(col("text")).alias("digest")), "digests"
    )
