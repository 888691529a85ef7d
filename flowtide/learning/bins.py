"""Compute candidate split thresholds and pack training examples into blocks of bin indices.

Each example has a ``features`` vector, a ``residual`` target and a ``count`` of identical rows.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

# Matches MLlib's sample size. Only thresholds use the sample; training uses every example.
_BIN_SAMPLE_SIZE = 10_000

# Below this many examples, task startup overhead exceeds the processing time.
_LEAST_EXAMPLES_PER_TASK = 10_000


def bin_features(
    examples: DataFrame, max_bins: int, seed: int
) -> tuple[list[np.ndarray], RDD]:
    """Return per-feature split thresholds, identical to MLlib's, and an RDD of binned blocks.

    Each block is a dict with ``part`` (its partition ID in ``examples``) and the arrays ``bins``
    (one row per feature), ``count``, ``residual`` and ``predicted`` (initialized to 0). Input
    partitions keep their row order and are never split across tasks.
    """
    df = examples.select(
        vector_to_array("features").alias("features"), "residual", "count"
    )
    n_examples, n_rows = examples.agg(count("*"), F.sum("count")).first()
    fraction = min(_BIN_SAMPLE_SIZE / n_examples, 1.0)
    sample = (
        _sample_like_mllib(df, fraction, seed)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    counts = sample["count"].to_numpy()
    n_bins = min(max_bins, n_examples)
    thresholds = [
        _find_split_thresholds(values, counts, fraction * n_rows, n_bins)
        for values in _to_feature_matrix(sample)
    ]

    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(parallelism, math.ceil(n_examples / _LEAST_EXAMPLES_PER_TASK))
    coalesced = df.withColumn("part", spark_partition_id()).coalesce(n_tasks)
    serialized_blocks = coalesced.mapInArrow(
        partial(_pack_binned_blocks, thresholds), "block binary"
    )
    return thresholds, serialized_blocks.rdd.map(lambda row: pickle.loads(row.block))


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integer values to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _sample_like_mllib(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib's trees for ``seed``, which `DataFrame.sample` does not."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _find_split_thresholds(
    values: np.ndarray, counts: np.ndarray, total_weight: float, n_bins: int
) -> np.ndarray:
    """Choose thresholds between sampled values that give bins of roughly equal weight.

    As in MLlib, any of the expected ``total_weight`` not covered by nonzero values is assigned
    to the value zero.
    """
    values, counts = values[values != 0], counts[values != 0]
    zero_weight = total_weight - counts.sum()
    if zero_weight > np.finfo(float).eps * len(values) * 100:
        values = np.append(values, 0.0)
        counts = np.append(counts, zero_weight)
    distinct_values, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(distinct_values) <= n_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse_indices, counts).cumsum().tolist()
    thresholds = []
    target_weight = total_weight / n_bins
    for midpoint, (current_weight, next_weight) in zip(
        midpoints, pairwise(cumulative_weights), strict=True
    ):
        if abs(current_weight - target_weight) < abs(next_weight - target_weight):
            thresholds.append(midpoint)
            target_weight += total_weight / n_bins
    return np.array(thresholds)


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["features"].flatten().to_numpy().reshape(len(batch), -1).T


def _pack_binned_blocks(
    thresholds: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = _to_feature_matrix(batch)
        residual = batch["residual"].to_numpy(zero_copy_only=False)
        if not (np.isfinite(features).all() and np.isfinite(residual).all()):
            raise ValueError("features and labels must be finite numbers")
        bins = downcast_integers(
            np.stack(list(map(np.searchsorted, thresholds, features)))
        )
        partition_ids = batch["part"].to_numpy()
        counts = batch["count"].to_numpy()
        for partition_id in np.unique(partition_ids).tolist():
            in_partition = partition_ids == partition_id
            block = {
                "part": partition_id,
                "bins": np.ascontiguousarray(bins[:, in_partition]),
                "count": downcast_integers(counts[in_partition]),
                "residual": residual[in_partition],
                "predicted": np.zeros(in_partition.sum()),
            }
            yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})
