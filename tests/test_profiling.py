"""Tests for profiling queries with no SQL equivalent and for profiling of extreme values."""

import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import lit

from flowtide.profiling import columns, queries, sketches, usage
from flowtide.runtime import create_literal_df
from flowtide.sources import schemas
from flowtide.sources.formats import CSV
from tests.support import make_df, collect_sorted_rows, run_sql, make_usage_row


@pytest.mark.parametrize("folder", ["odd_dir", "hostile_dir"])
def test_user_count_estimates_are_exact_at_low_cardinality(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reference_sql = """
        SELECT source, grain, date_trunc(grain, epoch_ms(time_stamp))::TIMESTAMP,
               count(DISTINCT target_address)
        FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM datapoint) GROUP BY ALL"""
    estimates_df = queries.approx_users_per_source(spark, data_dir)
    assert collect_sorted_rows(estimates_df) == collect_sorted_rows(
        run_sql(data_dir, reference_sql)
    )


def test_large_user_counts_are_within_tolerance_and_deduplicated_per_day(spark):
    flows_df = spark.range(240_000).selectExpr(
        "'s' AS source",
        "id div 80000 * 3600000 AS time_stamp",
        "id % 100000 AS target_address",
    )
    estimates = [
        row[-1]
        for row in collect_sorted_rows(
            sketches.estimate_distinct_users(flows_df, ["source"])
        )
    ]
    assert estimates == pytest.approx([100_000, 80_000, 80_000, 80_000], rel=0.04)


def test_quantile_estimates_are_input_values_within_rank_tolerance(spark, odd_dir):
    reference_sql = """
        SELECT application, measure, list(x ORDER BY x)
        FROM datapoint UNPIVOT (x FOR measure IN (byte_count, tcp_rsp_time, app_rsp_time))
        WHERE x > 0 GROUP BY ALL"""
    groups = {
        row[:2]: row[2] for row in collect_sorted_rows(run_sql(odd_dir, reference_sql))
    }
    rows = collect_sorted_rows(queries.approx_flow_quantiles(spark, odd_dir))
    assert [row[:3] for row in rows] == [
        (*g, p) for g in groups for p in (25, 50, 75, 95, 98)
    ]
    for application, measure, percentile, n, estimate in rows:
        values = groups[application, measure]
        n_below = bisect_left(values, estimate)
        n_at_or_below = bisect_right(values, estimate)
        rank = n * percentile / 100
        tolerance = 0.001 * n + 1
        assert n == len(values) and n_below < n_at_or_below
        assert n_below <= rank + tolerance and n_at_or_below >= rank - tolerance


def test_quantile_sketches_stay_accurate_through_two_stage_merge(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 6)
    df = spark.range(1, 2_000_001, 1, 40).withColumn("g", lit("all"))
    rows = collect_sorted_rows(
        sketches.estimate_positive_quantiles(df, ["g"], ["id"], [25, 50, 98])
    )
    assert [row[2:4] for row in rows] == [
        (percentile, 2_000_000) for percentile in (25, 50, 98)
    ]
    assert [row[4] for row in rows] == pytest.approx(
        [500_000, 1_000_000, 1_960_000], abs=2000
    )


def test_quantile_estimates_preserve_bigint_precision(spark):
    df = create_literal_df(
        spark, [("a", 2**60 + 1), ("b", 2**63 - 1)], "g string, x bigint"
    )
    estimates_df = sketches.estimate_positive_quantiles(df, ["g"], ["x"], [50]).select(
        "estimate"
    )
    assert collect_sorted_rows(estimates_df) == [(2**60 + 1,), (2**63 - 1,)]


def test_histogram_bins_are_exact_over_full_bigint_range(spark):
    values = [-(2**63), -1, 0, 2**63 - 1]
    df = create_literal_df(
        spark, [(v, None) for v in values], "wide bigint, empty bigint"
    )
    bins_df = columns.compute_column_histograms(df, ["wide", "empty"]).filter(
        "n_values > 0 OR measure = 'empty'"
    )
    assert collect_sorted_rows(bins_df.select("bin")) == [(0,), (4,), (5,), (9,)]


@pytest.mark.parametrize(
    ("offset", "limit"), [(0, 3), (98, 5), (150, 40), (295, 10), (300, 5)]
)
def test_pagination_handles_skewed_timestamps_and_duplicates(
    spark, as_if_large, offset, limit
):
    rows = sorted((n // 100 if n < 200 else n, n % 7) for n in range(300))
    df = create_literal_df(spark, rows[::-1], "time_stamp bigint, x int")
    expected = [(row_number, *row) for row_number, row in enumerate(rows, 1)][
        offset : offset + limit
    ]
    assert collect_sorted_rows(usage.get_page(df, ["x"], offset, limit)) == expected


def test_csv_export_round_trips_arbitrary_strings(spark, tmp_path):
    # Synthetic fragments chosen to trigger edge cases in CSV writers and readers.
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "null",
        "é",
        "'",
    ]
    rng = random.Random(0)

    def make_random_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(5)))] * 9]
        )

    rows = [
        make_usage_row(
            n,
            zone=make_random_text(),
            target=make_random_text(),
            user_data=make_random_text(),
        )
        for n in range(5000)
    ]
    df = make_df(
        spark, [*rows, make_usage_row(0, user_data="long" * 500_000)], schemas.USAGE
    )
    exported = usage.export_periods(df, str(tmp_path))
    assert len(exported.paths()) == 2
    assert collect_sorted_rows(
        exported.read().select(df.columns)
    ) == collect_sorted_rows(df)


def test_csv_schema_can_be_inferred(spark, tmp_path):
    (tmp_path / "flows.csv").write_text("source,byte_count\ns1,5000000000\n")
    inferred_df = CSV.read(spark, None, str(tmp_path))
    assert inferred_df.dtypes == [("source", "string"), ("byte_count", "bigint")]
