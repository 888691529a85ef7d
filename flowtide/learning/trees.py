"""Histogram-based gradient-boosted regression trees, grown level by level from binned blocks.

Produces the same trees as `GBTRegressor.fit`, which accesses several objects per example and
shuffles at every level of every tree. Here, each level is a single stage over cached arrays.

Floating-point rounding breaks ties between equally good splits, so the summation order is fixed
to match MLlib's in local mode: by example within a partition, then by partition, then by bin.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import DataFrame, SparkSession

from flowtide.learning.bins import bin_features, downcast_integers
from flowtide.runtime import create_literal_df, new_folder, get_checkpoint_dir
from flowtide.sources.folder import Folder

# Limits lineage growth: every task is serialized with all trees since the last checkpoint.
_TREES_PER_CHECKPOINT = 10

# Schemas that MLlib uses to save an ensemble.
_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_TREE_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
        gain double, leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>
    >
"""


@dataclass(frozen=True)
class _Node:
    """A node of a tree that is stored as a flat list.

    Attributes:
        sums: Row count, sum of targets and sum of squared targets.
        mean: Prediction when the node is a leaf.
        left: Index of the left child, or None for a leaf. The right child is at ``left + 1``.
        feature: Index of the split feature.
        cut: Highest bin index routed to the left child.
        gain: Variance reduction from the split.
    """

    sums: Sequence[float] = ()
    mean: float = 0.0
    left: int | None = None
    feature: int = 0
    cut: int = np.iinfo(np.int32).max
    gain: float = -1.0

    @classmethod
    def leaf(cls, sums: np.ndarray) -> "_Node":
        return cls(sums.tolist(), float(sums[1] / sums[0]))


def fit_trees(examples: DataFrame, estimator: GBTRegressor) -> GBTRegressionModel:
    """Fit boosted trees to all ``examples`` using squared-error loss.

    The partitioning of ``examples`` must be stable. ``estimator`` supplies the number of trees,
    maximum depth, step size, maximum number of bins and seed.
    """
    spark = examples.sparkSession
    get_checkpoint_dir(spark)
    thresholds, blocks = bin_features(
        examples, estimator.getMaxBins(), estimator.getSeed()
    )
    weights = [
        estimator.getStepSize() if i else 1.0 for i in range(estimator.getMaxIter())
    ]
    trees, cached_rdds, temp_paths = [], [], []
    try:
        for tree_id, weight in enumerate(weights):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if tree_id % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            # The first tree fits the residual; later trees fit the gradient (twice the residual).
            nodes, depth = _grow_tree(
                blocks, thresholds, estimator.getMaxDepth(), 2 if tree_id else 1
            )
            trees.append(_prune_tree(nodes))
            if tree_id % _TREES_PER_CHECKPOINT == 0:
                temp_paths.append(blocks.getCheckpointFile())
            _release_intermediates(spark, cached_rdds, temp_paths, keep=1)
            steps = np.array([node.mean * weight for node in nodes])
            blocks = blocks.map(
                partial(_update_predictions, _build_routing_table(nodes, depth), steps)
            )
        temp_paths.append(new_folder(spark, "trees"))
        _write(spark, temp_paths[-1], estimator, trees, weights, thresholds)
        return GBTRegressionModel.load(temp_paths[-1])
    finally:
        _release_intermediates(spark, cached_rdds, temp_paths, keep=0)


def _release_intermediates(
    spark: SparkSession, cached_rdds: list[RDD], temp_paths: list[str], keep: int
) -> None:
    """Unpersist cached RDDs and delete temporary folders, except the last ``keep`` of each."""
    while len(cached_rdds) > keep:
        cached_rdds.pop(0).unpersist()
    while len(temp_paths) > keep:
        parent, _, name = temp_paths.pop(0).rpartition("/")
        Folder(spark, parent).remove(name)


def _grow_tree(
    blocks: RDD, thresholds: Sequence[np.ndarray], max_depth: int, scale: int
) -> tuple[list[_Node], int]:
    """Fit a tree to ``scale`` times the current residuals and return its nodes and depth."""
    shape = (len(thresholds), max(map(len, thresholds)) + 1)
    nodes, active_ids, depth = [_Node()], [0], 0
    while active_ids:
        left_sums = _aggregate_histograms(
            blocks, _build_routing_table(nodes, depth), active_ids, shape, scale
        ).cumsum(axis=-1)
        right_sums = left_sums[..., -1:] - left_sums
        if depth == 0:
            splittable_feature = np.argmax(
                [len(candidates) > 0 for candidates in thresholds]
            )
            nodes[0] = _Node.leaf((left_sums + right_sums)[0, :, splittable_feature, 0])
        depth, first_child_id = depth + 1, len(nodes)
        for node_id, left, right in zip(active_ids, left_sums, right_sums, strict=True):
            node = nodes[node_id]
            gains = _compute_split_gains(node.sums, left, right)
            gain, (feature, split_bin) = float(gains.max()), divmod(
                int(gains.argmax()), shape[1]
            )
            if gain > 0 and depth <= max_depth:
                nodes[node_id] = replace(
                    node, left=len(nodes), feature=feature, cut=split_bin, gain=gain
                )
                nodes += [
                    _Node.leaf(child_sums[:, feature, split_bin])
                    for child_sums in (left, right)
                ]
        child_ids = range(first_child_id, len(nodes)) if depth < max_depth else ()
        active_ids = [
            i for i in child_ids if abs(_variance(nodes[i].sums)) >= np.finfo(float).eps
        ]
    return nodes, depth


def _prune_tree(tree: Sequence[_Node]) -> list[_Node]:
    """Merge sibling leaves with equal predictions, whose split gain is only rounding error."""
    nodes = list(tree)
    for node_id, node in reversed(list(enumerate(tree))):
        if node.left is not None:
            left, right = nodes[node.left : node.left + 2]
            if left.left is None and right.left is None and left.mean == right.mean:
                nodes[node_id] = _Node(node.sums, left.mean)
    reachable, node_id = nodes[:1], 0
    while node_id < len(reachable):
        if (child_id := reachable[node_id].left) is not None:
            reachable[node_id] = replace(reachable[node_id], left=len(reachable))
            reachable += nodes[child_id : child_id + 2]
        node_id += 1
    return reachable


def _variance(sums: Sequence[float] | np.ndarray) -> float | np.ndarray:
    count, total, sum_squares = sums
    return (sum_squares - total * total / count) / count


def _compute_split_gains(
    parent: Sequence[float], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the variance reduction per feature and split bin, or 0 where a child is empty."""
    count = left[0] + right[0]
    with np.errstate(divide="ignore", invalid="ignore"):
        weighted_variances = [
            child_sums[0] / count * _variance(child_sums)
            for child_sums in (left, right)
        ]
        gains = _variance(parent) - weighted_variances[0] - weighted_variances[1]
    return np.where((left[0] > 0) & (right[0] > 0), gains, 0.0)


def _build_routing_table(nodes: Sequence[_Node], depth: int) -> tuple[np.ndarray, int]:
    """Encode a tree as an array for traversal on executors, and return it with its depth.

    A leaf routes to itself because no bin index exceeds its ``cut``.
    """
    rows = [
        (node.feature, node.cut, node.left or node_id)
        for node_id, node in enumerate(nodes)
    ]
    return np.array(rows).T.copy(), depth


def _aggregate_histograms(
    blocks: RDD,
    routing_table: tuple,
    active_ids: Sequence[int],
    shape: tuple[int, int],
    scale: int,
) -> np.ndarray:
    """Aggregate all examples into an array indexed by active node, statistic, feature and bin."""
    n_features, n_bins = shape
    counts = np.zeros(n_features * len(active_ids) * n_bins)
    sums = np.zeros_like(counts, complex)
    histograms = blocks.mapPartitions(
        partial(_compute_partition_histograms, routing_table, active_ids, shape, scale)
    ).collect()
    for _, cell_indices, partition_counts, partition_sums in sorted(
        histograms, key=itemgetter(0)
    ):
        np.add.at(counts, cell_indices, partition_counts.astype(float))
        np.add.at(sums, cell_indices, partition_sums.astype(complex))
    stacked = np.stack([counts, sums.real, sums.imag]).reshape(
        3, n_features, -1, n_bins
    )
    return stacked.transpose(2, 0, 1, 3)


def _compute_partition_histograms(
    routing_table: tuple,
    active_ids: Sequence[int],
    shape: tuple[int, int],
    scale: int,
    blocks: Iterable[dict],
) -> Iterator[tuple]:
    """Yield a sparse histogram per input partition, bounded in size regardless of example count.

    Each target and its square are packed into a complex number to sum both in a single pass.
    """
    n_features, n_bins = shape
    width = len(active_ids) * n_bins
    # Finalized leaves share scratch cells located after those of the active nodes.
    node_offsets = np.full(routing_table[0].shape[1], width)
    node_offsets[active_ids] = range(0, width, n_bins)
    for partition_id, partition_blocks in groupby(blocks, itemgetter("part")):
        counts = np.zeros((n_features, width + n_bins))
        sums = np.zeros_like(counts, complex)
        for block in partition_blocks:
            count = block["count"].astype(float)
            target = scale * (block["residual"] - block["predicted"])
            terms = np.empty(len(count), complex)
            terms.real = count * target
            terms.imag = terms.real * target
            example_offsets = node_offsets.take(
                _find_leaf_nodes(routing_table, block["bins"])
            )
            for feature, bins in enumerate(block["bins"]):
                cell_indices = example_offsets + bins
                counts[feature] += np.bincount(cell_indices, count, width + n_bins)
                np.add.at(sums[feature], cell_indices, terms)
        counts = counts[:, :width].ravel()
        sums = sums[:, :width].ravel()
        nonempty = np.flatnonzero(counts > 0)
        yield partition_id, downcast_integers(nonempty), downcast_integers(
            counts[nonempty]
        ), sums[nonempty]


def _find_leaf_nodes(routing_table: tuple, bins: np.ndarray) -> np.ndarray:
    """Return the leaf node ID for each example in a block."""
    (feature, split_bin, left), depth = routing_table
    example_indices = np.arange(bins.shape[1])
    offsets = feature * bins.shape[1]
    node_ids = np.zeros_like(example_indices)
    for _ in range(depth):
        node_ids = left.take(node_ids) + (
            bins.take(offsets.take(node_ids) + example_indices)
            > split_bin.take(node_ids)
        )
    return node_ids


def _update_predictions(routing_table: tuple, steps: np.ndarray, block: dict) -> dict:
    return block | {
        "predicted": block["predicted"]
        + steps.take(_find_leaf_nodes(routing_table, block["bins"]))
    }


def _write(
    spark: SparkSession,
    root: str,
    estimator: GBTRegressor,
    trees: Sequence[Sequence[_Node]],
    weights: Sequence[float],
    thresholds: Sequence[np.ndarray],
) -> None:
    """Save trees in MLlib's format, since loading is the only public way to build such a model."""
    package = "org.apache.spark.ml.regression"
    model_metadata = {
        "class": f"{package}.GBTRegressionModel",
        "numFeatures": len(thresholds),
        "numTrees": len(trees),
    }
    tree_metadata = {
        "class": f"{package}.DecisionTreeRegressionModel",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": f"{estimator.uid}_tree",
        "paramMap": {},
        "defaultParamMap": {},
    }
    metadata_rows = [
        (tree_id, json.dumps(tree_metadata), weight)
        for tree_id, weight in enumerate(weights)
    ]
    node_rows = [
        (tree_id, _serialize_node(node_id, node, thresholds))
        for tree_id, nodes in enumerate(trees)
        for node_id, node in enumerate(nodes)
    ]
    DefaultParamsWriter.saveMetadata(estimator, root, spark, model_metadata)
    create_literal_df(spark, metadata_rows, _TREE_METADATA_SCHEMA).coalesce(
        1
    ).write.parquet(f"{root}/treesMetadata")
    create_literal_df(spark, node_rows, _TREE_NODE_SCHEMA).write.parquet(f"{root}/data")


def _serialize_node(
    node_id: int, node: _Node, thresholds: Sequence[np.ndarray]
) -> tuple:
    common_fields = (
        node_id,
        node.mean,
        _variance(node.sums),
        node.sums,
        int(node.sums[0]),
        node.gain,
    )
    if node.left is None:
        return (*common_fields, -1, -1, (-1, [], -1))
    split = (node.feature, [thresholds[node.feature][node.cut]], -1)
    return (*common_fields, node.left, node.left + 1, split)
