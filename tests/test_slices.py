"""Tests for date range partitioning: balance, date and key co-location, and when it is used."""

import pytest
from pyspark.sql.functions import spark_partition_id

from flowtide.functions.epoch import HOUR_MS, utc_date
from flowtide.operators.slices import DateRangePartitioner
from flowtide.runtime import get_parallelism
from tests.support import collect_sorted_rows


def make_visits_df(spark, hour: str = "id % 240", visitor: str = "id"):
    return spark.range(6_000 * get_parallelism(spark)).selectExpr(
        f"({hour}) * {HOUR_MS} AS time_stamp", f"string({visitor}) AS visitor"
    )


@pytest.mark.parametrize(
    "hour", ["id div 2 % 240 - 120", "if(id div 2 % 5 = 0, 7, id div 2 % 240)", "7L"]
)
def test_partitions_are_balanced_and_span_few_dates(spark, as_if_large, hour):
    df = make_visits_df(spark, hour, visitor="nullif(id div 2, 3)")
    partitioned_df = (
        DateRangePartitioner(df, ["visitor"])
        .deal(df)
        .withColumn("task", spark_partition_id())
    )
    assert collect_sorted_rows(
        partitioned_df.select(df.columns)
    ) == collect_sorted_rows(df)
    sizes = [n for _, n in collect_sorted_rows(partitioned_df.groupBy("task").count())]
    assert len(sizes) > get_parallelism(spark) and max(sizes) < 1.2 * sum(sizes) / len(
        sizes
    )
    assert (
        partitioned_df.select("task", utc_date()).distinct().count() < len(sizes) + 10
    )
    assert (
        partitioned_df.select("task", *df.columns).distinct().count()
        == df.distinct().count()
    )


@pytest.mark.parametrize(
    ("hour", "visitor", "worthwhile"),
    [
        ("id % 240", "id", True),
        ("if(id % 5 = 0, 7, id % 240)", "id", True),
        ("if(id % 5 = 0, 7, id % 240)", "if(id % 5 = 0, NULL, id)", False),
        ("id div 10 % 240", "id div 10", False),
    ],
)
def test_prefers_map_side_aggregation_for_duplicate_keys(
    spark, as_if_large, hour, visitor, worthwhile
):
    assert (
        DateRangePartitioner(
            make_visits_df(spark, hour, visitor), ["visitor"]
        ).worthwhile
        == worthwhile
    )


def test_small_inputs_are_not_repartitioned(spark):
    for df in (make_visits_df(spark), make_visits_df(spark).limit(0)):
        assert not DateRangePartitioner(df, ["visitor"]).worthwhile


@pytest.mark.parametrize(
    ("partitions", "n_slices", "worthwhile"),
    [(80, 200, True), (150, 200, False), (201, 603, True)],
)
def test_partition_count_does_not_cross_shuffle_bypass_threshold(
    spark, as_if_large, partitions, n_slices, worthwhile
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    df = make_visits_df(session)
    partitioner = DateRangePartitioner(df, ["visitor"])
    assert (partitioner.deal(df).rdd.getNumPartitions(), partitioner.worthwhile) == (
        n_slices,
        worthwhile,
    )
