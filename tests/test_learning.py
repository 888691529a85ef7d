"""Tests for the train/test split and boosted models, covering holdout accuracy and data leakage."""

import math
import random
from collections import defaultdict
from dataclasses import replace
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from flowtide.learning import evaluation, queries
from flowtide.learning.boosting import BoostingParams, ResponseModel
from flowtide.learning.features import UNKNOWN_CODE, Codebook, drop_incomplete_rows
from flowtide.runtime import checkpoint, create_literal_df
from flowtide.sources import schemas
from flowtide.sources.tables import read_table
from tests.brute_force import ReferenceDataset
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    make_usage_row,
    write_tables,
)

SMALL_BOOSTING_CONFIG = BoostingParams(trees=3, max_depth=3)


def rmse(pairs) -> float:
    return math.sqrt(mean((actual - predicted) ** 2 for actual, predicted in pairs))


def make_usage_with_drift() -> list[dict]:
    """Build usage rows where response time tracks network time and shifts up after 30 days."""
    return [
        make_usage_row(
            hour,
            tcp_rsp_time=hour % 7,
            app_rsp_time=10 * (hour % 7) + 40 * (hour >= 720),
        )
        for hour in range(0, 1440, 3)
    ]


def test_split_is_unbiased_deterministic_and_keeps_duplicates_together(
    spark, odd_dir, tmp_path
):
    rows = collect_sorted_rows(queries.usage_train_test_split(spark, odd_dir))
    assert len({row[:-1] for row in rows}) == len(set(rows))
    groups = defaultdict(list)
    for timestamp, source, *_, split in set(rows):
        for group in ("all", source, timestamp // 86_400_000):
            groups[group].append(split == "test")
    assert all(
        abs(mean(test_flags) - 0.3) <= 2.5 / len(test_flags) ** 0.5
        for test_flags in groups.values()
    )

    usage_rows = ReferenceDataset(odd_dir).table("application_usage")
    shuffled_dir = write_tables(
        tmp_path, application_usage=random.Random(0).sample(usage_rows, len(usage_rows))
    )
    assert (
        collect_sorted_rows(queries.usage_train_test_split(spark, shuffled_dir)) == rows
    )
    assert (
        collect_sorted_rows(queries.usage_train_test_split(spark, odd_dir, seed=1))
        != rows
    )


def test_model_beats_mean_baseline_on_held_out_rows(spark, data_dir, tmp_path):
    result_df = queries.boosted_response_model(
        spark, data_dir, str(tmp_path), large_error=100
    )
    rows = collect_sorted_rows(result_df.select("split", "actual", "predicted"))
    train_mean = mean(actual for split, actual, _ in rows if split == "train")
    held_out = [row[1:] for row in rows if row[0] == "test"]
    assert rmse(held_out) <= 0.75 * rmse((actual, train_mean) for actual, _ in held_out)

    summary = (
        spark.read.json(str(tmp_path / "error_summary"))
        .filter("split = 'test'")
        .first()
    )
    assert (summary.n_rows, summary.rmse) == pytest.approx(
        (len(held_out), rmse(held_out))
    )
    n_large_errors = spark.read.json(str(tmp_path / "large_errors")).count()
    assert (
        n_large_errors
        == sum(abs(actual - predicted) > 100 for _, actual, predicted in rows)
        > 0
    )


def test_predictions_are_independent_of_test_labels_and_row_order(spark, tmp_path):
    def predict(name: str, rows: list[dict]) -> list[tuple]:
        input_dir = write_tables(tmp_path / name, application_usage=rows)
        result_df = queries.boosted_response_model(
            spark, input_dir, boosting=SMALL_BOOSTING_CONFIG
        )
        return collect_sorted_rows(result_df.select("time_stamp", "split", "predicted"))

    rows = make_usage_with_drift()
    original = predict("original", rows)
    for row, (_, split, _) in zip(rows, original, strict=True):
        row["app_rsp_time"] += 999 * (split == "test")
    assert predict("relabelled", rows[::-1]) == original


def test_continued_model_preserves_existing_trees_and_adapts_to_drift(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "data", application_usage=make_usage_with_drift()
    )
    result_df = queries.continue_boosted_model(
        spark, input_dir, str(tmp_path), SMALL_BOOSTING_CONFIG, SMALL_BOOSTING_CONFIG
    )
    rows = collect_sorted_rows(
        result_df.select("actual", "pred_first", "pred_continued", "pred_fresh")
    )
    first_rmse, continued_rmse, fresh_rmse = (
        rmse((row[0], row[n]) for row in rows) for n in (1, 2, 3)
    )
    assert (
        len(rows) == 240
        and first_rmse == pytest.approx(40, abs=1)
        and max(continued_rmse, fresh_rmse) < 3
    )

    first_model, continued_model = (
        ResponseModel.load(spark, str(tmp_path / name))
        for name in ("first", "continued")
    )
    assert [ensemble.getNumTrees for ensemble in continued_model.ensembles] == [3, 3]
    assert (
        continued_model.ensembles[0].toDebugString
        == first_model.ensembles[0].toDebugString
    )
    assert spark.read.json(str(tmp_path / "rmse")).filter("split = 'test'").count() == 3
    with pytest.raises(FileExistsError):
        continued_model.save(spark, str(tmp_path / "first"))


def test_production_settings_add_240_trees_to_30(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "data", application_usage=make_usage_with_drift()
    )
    result_df = queries.continue_boosted_model(spark, input_dir, str(tmp_path))
    continued = ResponseModel.load(spark, str(tmp_path / "continued"))
    assert [ensemble.getNumTrees for ensemble in continued.ensembles] == [30, 240]
    rows = collect_sorted_rows(
        result_df.select("actual", "pred_first", "pred_continued", "pred_fresh")
    )
    first, continued, fresh = (
        rmse((row[0], row[n]) for row in rows) for n in (1, 2, 3)
    )
    assert max(continued, fresh) < 0.01 * first


def test_second_tree_is_scaled_by_learning_rate(spark, tmp_path):
    rows = [
        make_usage_row(0, flow_count=a, byte_count=b, app_rsp_time=100 * a + 20 * b)
        for a in (0, 1)
        for b in (0, 1)
    ]
    df = make_df(spark, rows, schemas.USAGE)
    untrained_model = ResponseModel(Codebook.build(df, str(tmp_path)))
    encoded_df = untrained_model.with_features(df)
    model = untrained_model.boost(
        encoded_df, BoostingParams(trees=2, max_depth=1, learning_rate=0.3)
    )
    predicted = [
        value
        for (value,) in collect_sorted_rows(
            model.predict(encoded_df).select("predicted")
        )
    ]
    assert predicted == pytest.approx([10 - 3, 10 + 3, 110 - 3, 110 + 3])


def test_only_predictive_feature_has_nonzero_importance(spark, tmp_path):
    rows = [
        make_usage_row(0, tcp_rsp_time=n % 4, app_rsp_time=n % 4, zone=str(n))
        for n in range(100)
    ]
    input_dir = write_tables(tmp_path, application_usage=rows)
    result_df = queries.boosted_feature_importance(
        spark, input_dir, SMALL_BOOSTING_CONFIG
    )
    top_feature, *other_features = sorted(
        collect_sorted_rows(result_df), key=lambda row: row[3]
    )
    assert (top_feature[0], top_feature[2], top_feature[3]) == (
        "tcp_rsp_time",
        1.0,
        1,
    ) and top_feature[1] >= 3
    assert [row[1:] for row in sorted(other_features)] == [
        (0, 0.0, rank) for rank in range(2, 18)
    ]


def test_trees_split_on_feature_predictive_only_for_duplicate_rows(spark, tmp_path):
    distinct_rows = [
        make_usage_row(n, byte_count=n, tcp_rsp_time=0, app_rsp_time=10)
        for n in range(1000)
    ]
    duplicate_rows = [
        make_usage_row(500, app_rsp_time=1000, zone=str(n)) for n in range(300)
    ]
    input_dir = write_tables(tmp_path, application_usage=distinct_rows + duplicate_rows)
    result_df = queries.boosted_feature_importance(
        spark, input_dir, SMALL_BOOSTING_CONFIG
    )
    assert [row.feature for row in result_df.filter("n_splits > 0").collect()] == [
        "tcp_rsp_time"
    ]


def test_trees_are_independent_of_partition_count(spark, tmp_path):
    measures = {name: F.hash("id", lit(name)) % 5000 for name in schemas.USAGE_MEASURES}
    constants = {name: lit(value) for name, value in make_usage_row(0).items()}
    df = spark.range(45_000).withColumns(constants | measures)
    untrained_model = ResponseModel(Codebook.build(df, str(tmp_path)))
    trees = []
    for n_partitions in (1, 8):
        spark.conf.set("spark.sql.shuffle.partitions", n_partitions)
        model = untrained_model.boost(
            untrained_model.with_features(df.repartition(n_partitions)),
            SMALL_BOOSTING_CONFIG,
        )
        trees.append(model.ensembles[0].toDebugString.splitlines()[1:])
    assert trees[0] == trees[1]


@pytest.mark.parametrize(
    "settings", [queries.INITIAL_BOOSTING, queries.CONTINUED_BOOSTING]
)
def test_production_training_is_distributed_across_partitions(
    spark, tmp_path, monkeypatch, settings
):
    partition_sizes = []

    def checkpoint_spy(examples_df):
        checkpointed_df = checkpoint(examples_df)
        partition_sizes.extend(
            n
            for _, n in checkpointed_df.groupBy(spark_partition_id())
            .sum("count")
            .collect()
        )
        return checkpointed_df

    monkeypatch.setattr("flowtide.learning.boosting.checkpoint", checkpoint_spy)
    df = make_df(spark, make_usage_with_drift() * 2, schemas.USAGE)
    untrained_model = ResponseModel(Codebook.build(df, str(tmp_path)))
    untrained_model.boost(untrained_model.with_features(df), replace(settings, trees=1))
    assert (
        sum(partition_sizes) == df.count()
        and max(partition_sizes) < sum(partition_sizes) / 10
    )


def test_error_histograms_match_hand_computed_bins(spark):
    rows = [
        ("test", 10, 10.0),
        ("test", 10, 13.0),
        ("test", 0, 10.0),
        ("train", -1, 4.0),
    ]
    predictions_df = create_literal_df(
        spark, rows, "split string, actual bigint, predicted double"
    )
    histograms_df = evaluation.error_histograms(
        evaluation.with_errors(predictions_df), threshold=3
    )
    assert (
        histograms_df.count() == 50
        and histograms_df.filter("log_count IS NULL").count() == 42
    )
    assert_same_rows(
        collect_sorted_rows(
            histograms_df.filter("n_values > 0").drop("n_values", "log_count")
        ),
        [
            *[("test", "abs_error", k, k + 0.0, k + 1.0) for k in (0, 3, 9)],
            *[("test", "error_percent", k, 3.0 * k, 3.0 * k + 3) for k in (0, 9)],
            ("train", "abs_error", 5, 5.0, 5.1),
            ("train", "error_percent", 5, -500.0, -499.9),
            ("train", "large_error_percent", 5, -500.0, -499.9),
        ],
    )


def test_error_histograms_count_every_complete_row(spark, odd_dir):
    complete_df = drop_incomplete_rows(read_table(spark, odd_dir, "application_usage"))
    histograms_df = queries.boosted_error_histograms(
        spark, odd_dir, SMALL_BOOSTING_CONFIG
    )
    totals = dict(collect_sorted_rows(histograms_df.groupBy("measure").sum("n_values")))
    assert totals["abs_error"] == complete_df.count()
    assert totals["error_percent"] == complete_df.filter("app_rsp_time != 0").count()


def test_unseen_categories_are_encoded_as_unknown(spark, tmp_path):
    train_df = make_df(
        spark,
        [make_usage_row(0, source=source) for source in ("b", "", "a")],
        schemas.USAGE,
    )
    inference_df = make_df(
        spark,
        [make_usage_row(0, source=source) for source in ("b", "new")],
        schemas.USAGE,
    )
    encoded_df = Codebook.build(train_df, str(tmp_path)).encode(inference_df)
    assert collect_sorted_rows(encoded_df.select("source", "source_code")) == [
        ("b", 2),
        ("new", UNKNOWN_CODE),
    ]


def test_summarize_errors_skips_undefined_percentages(spark):
    rows = [(0, 1.0)] * 3 + [(10, 11.0)] * 2 + [(2, 1.0)] * 2 + [(1, 0.0)]
    predictions_df = create_literal_df(spark, rows, "actual bigint, predicted double")
    errors_df = evaluation.with_errors(
        predictions_df.selectExpr("*", "'test' AS split")
    )
    assert collect_sorted_rows(evaluation.error_summary(errors_df)) == [
        ("test", 8, 1.0, 100.0, 10.0)
    ]
