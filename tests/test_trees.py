"""Tests for histogram-based tree training: parity with MLlib and cost per tree level."""

import uuid
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, count, expr

from flowtide.learning import bins, trees
from flowtide.learning.boosting import BoostingParams, ResponseModel
from flowtide.learning.features import LABEL
from flowtide.runtime import checkpoint
from tests.support import collect_sorted_rows

FEATURE_EXPRESSIONS = (
    "7",
    "0",
    "hash(id) % 5000",
    "id % 3",
    "-(id % 3)",
    "pmod(hash(id, 1), 40)",
    "id",
)

# Each case is (number of rows, count expression, label expression, boosting parameters).
CASES = {
    "ties": (
        150,
        "1 + id % 3",
        "hash(id, 2) / 7",
        BoostingParams(trees=12, partitions=5),
    ),
    "sampled": (
        45_000,
        "1",
        "hash(id, 2) / 7 + id",
        BoostingParams(trees=3, partitions=3, seed=4),
    ),
    "copies": (
        12_000,
        "if(id % 3000 = 9, 99999, 1)",
        "sqrt(id)",
        BoostingParams(trees=2),
    ),
    "learned early": (40, "2", "id % 3 / 10", BoostingParams(trees=4, partitions=32)),
    "rounding only": (300, "1 + id % 4", "1e6 / (3 + id % 3)", BoostingParams(trees=2)),
    "one example": (1, "3", "5.5D", BoostingParams(trees=2)),
    "no depth": (20, "1", "id / 3", BoostingParams(trees=2, max_depth=0)),
}


def make_training_df(
    spark, n_rows: int, count_expr: str, label_expr: str, n_partitions: int
):
    features = array_to_vector(
        array(*map(expr, FEATURE_EXPRESSIONS)).cast("array<double>")
    )
    df = spark.range(n_rows, numPartitions=n_partitions).withColumn(
        "features", features
    )
    return checkpoint(
        df.selectExpr("features", f"{label_expr} AS residual", f"{count_expr} AS count")
    )


@pytest.mark.parametrize("name", CASES)
def test_trees_match_mllib_exactly(spark, side_by_side, name):
    def fit_both_models(case: str) -> list[tuple]:
        *data_args, params = CASES[case]
        train_df = make_training_df(spark, *data_args, params.partitions)
        estimator = params.estimator()
        return [
            (
                model.toDebugString.splitlines()[1:],
                model.featureImportances.toArray().tolist(),
                collect_sorted_rows(
                    model.transform(train_df).select("residual", "prediction")
                ),
            )
            for model in (trees.fit_trees(train_df, estimator), estimator.fit(train_df))
        ]

    actual, expected = side_by_side(fit_both_models)
    assert actual == expected


def test_trees_are_independent_of_task_count(spark, monkeypatch):
    train_df = make_training_df(spark, 300, "1", "hash(id, 2) / 7", 8)
    model_dumps = []
    for min_examples in (1, 300):
        monkeypatch.setattr(bins, "_LEAST_EXAMPLES_PER_TASK", min_examples)
        model = trees.fit_trees(train_df, BoostingParams(trees=2).estimator())
        model_dumps.append(model.toDebugString.splitlines()[1:])
    assert model_dumps[0] == model_dumps[1]


def test_each_tree_level_runs_one_stage_without_shuffle(spark):
    sc = spark.sparkContext
    train_df = make_training_df(
        spark, 200, "1", "hash(id, 2) / 7", 2
    ).withColumnRenamed("residual", LABEL)

    def count_stages(n_trees: int) -> int:
        job_group = uuid.uuid4().hex
        tracker = sc.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            ResponseModel(codebook=None).boost(
                train_df, BoostingParams(trees=n_trees, max_depth=2)
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        return sum(len(job.stageIds) for job in jobs)

    assert count_stages(4) - count_stages(1) == 3 * 2


def test_training_cleans_up_caches_and_checkpoints(spark, monkeypatch):
    monkeypatch.setattr(trees, "_TREES_PER_CHECKPOINT", 2)
    train_df = make_training_df(spark, 50, "1", "id / 3", 2)
    sc = spark.sparkContext

    def get_allocated_resources() -> set:
        checkpoint_dir = Path(urlparse(sc.getCheckpointDir()).path)
        dirs = [*checkpoint_dir.iterdir(), *checkpoint_dir.parent.glob("trees-*")]
        return {*dirs, *sc._jsc.getPersistentRDDs()}

    resources_before = get_allocated_resources()
    model = trees.fit_trees(train_df, BoostingParams(trees=5, max_depth=1).estimator())
    assert get_allocated_resources() <= resources_before
    assert model.transform(train_df).agg(count("prediction")).first()[0] == 50
