"""Toxicity scoring with a chain of linear classifiers (Read et al., 2011).

Categories are predicted in order, each from the text's words and the probabilities of the
preceding categories. Training uses out-of-fold probabilities, so each classifier weights the
earlier predictions according to how well they generalise to unseen text.

The chain is fitted on a bounded sample of the labelled rows and broadcast. Each text is then
scored in full, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    first,
    lit,
    make_valid_utf8,
    size,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from flowtide.llm.arrays import lengths_to_offsets, slice_batches
from flowtide.llm.broadcasting import make_model_udf
from flowtide.llm.logistic import LogisticModel, WordSets, fit_logistic
from flowtide.runtime import materialize, scratch_scope


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for a classifier chain.

    Attributes:
        max_rows: Maximum number of labelled training documents, sampled by a hash of their ids.
        max_features: Maximum total number of word features in the sample, at four bytes each.
        folds: Number of cross-validation folds used for the out-of-fold probabilities.
        evidence_levels: Candidate G-statistic thresholds for feature selection; 15 is a p-value of
            about 0.0001. Each category uses the one with the lowest out-of-fold loss.
        penalty: L2 (ridge) regularisation strength.
        seed: Seed for sampling and fold assignment.
    """

    max_rows: int = 20_000
    max_features: int = 12_000_000
    folds: int = 3
    evidence_levels: tuple[float, ...] = (15.0, 10.0, 6.0, 3.0)
    penalty: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.folds < 2 or self.penalty <= 0:
            raise ValueError("training needs two folds or more and a positive penalty")
        if not self.evidence_levels:
            raise ValueError("training needs an evidence level")


@dataclass(frozen=True)
class ClassifierChain:
    """One classifier per category, in prediction order."""

    categories: tuple[str, ...]
    links: tuple[LogisticModel, ...]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the per-category probabilities for each text."""
        words = WordSets.of(texts)
        probs = np.zeros((len(texts), 0))
        for classifier in self.links:
            probs = np.column_stack([probs, classifier.probabilities(words, probs)])
        probs[np.diff(words.borders) == 0] = 0
        return pa.StructArray.from_arrays(list(probs.T), self.categories)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a chain on ``categories``, which are 0/1 columns of ``labels``, joined on ``doc_id``.

    A null label excludes its row from that category only. Rows with a null id or text are dropped.
    Identical texts are deduplicated, and conflicting labels resolve to 1. A category with no
    positive examples is never predicted.
    """
    with scratch_scope(docs.sparkSession):
        sample = _collect_training_sample(docs, labels, categories, config).sort_by(
            "text_hash"
        )
    features = sample["features"].combine_chunks()
    feature_counts = pc.list_value_length(features).to_numpy()
    words = WordSets(features.flatten().to_numpy(), lengths_to_offsets(feature_counts))
    label_matrix = np.array(sample["labels"].to_pylist(), float).reshape(
        -1, len(categories)
    )
    fold_ids = sample["text_hash"].to_numpy() % config.folds
    return ClassifierChain(
        tuple(categories),
        tuple(fit_chain_classifiers(words, label_matrix, fold_ids, config)),
    )


def fit_chain_classifiers(
    words: WordSets,
    label_matrix: np.ndarray,
    fold_ids: np.ndarray,
    config: TrainingConfig,
) -> Iterator[LogisticModel]:
    """Yield a classifier per label column, using earlier out-of-fold probabilities as features."""
    previous_probs = np.zeros((len(words), 0))
    for labels in label_matrix.T:
        oof_probs = {
            threshold: _predict_out_of_fold(
                words, previous_probs, labels, fold_ids, threshold, config.penalty
            )
            for threshold in config.evidence_levels
        }
        losses = {
            threshold: _log_loss(probs, labels)
            for threshold, probs in oof_probs.items()
        }
        best_threshold = min(losses, key=losses.get)
        yield fit_logistic(
            words, previous_probs, labels, best_threshold, config.penalty
        )
        previous_probs = np.column_stack([previous_probs, oof_probs[best_threshold]])


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add or replace ``scores``, a struct with each category's probability for the whole ``text``.

    Text that is null or has no tokens scores 0 in every category. Rows are scored independently.
    """
    scores_schema = StructType(
        [StructField(name, DoubleType()) for name in chain.categories]
    )
    predict = make_model_udf(
        docs.sparkSession, lambda: chain, ClassifierChain.predict, scores_schema
    )
    return docs.withColumn("scores", predict(make_valid_utf8("text")))


def _predict_out_of_fold(
    words: WordSets,
    dense_features: np.ndarray,
    labels: np.ndarray,
    fold_ids: np.ndarray,
    *hyperparams: float,
) -> np.ndarray:
    """Return each row's probability from a model fitted with that row's fold held out."""
    oof_probs = np.zeros(len(words))
    for holdout_mask in (fold_ids == fold for fold in np.unique(fold_ids)):
        model = fit_logistic(
            words, dense_features, np.where(holdout_mask, np.nan, labels), *hyperparams
        )
        oof_probs[holdout_mask] = model.probabilities(words, dense_features)[
            holdout_mask
        ]
    return oof_probs


def _log_loss(probs: np.ndarray, labels: np.ndarray) -> float:
    true_class_probs = np.concatenate([probs[labels == 1], 1 - probs[labels == 0]])
    return -np.log(np.maximum(true_class_probs, 1e-15)).sum()


def _collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> pa.Table:
    """Collect ``text_hash``, ``labels`` and ``features``, within the row and feature limits."""
    label_names = [f"label_{position}" for position in range(len(categories))]
    binary_labels = [(labels[name].cast("int") != 0).cast("int") for name in categories]
    label_aggs = [F.max(name).alias(name) for name in label_names]
    sampled_labels = (
        labels.select("doc_id", *binary_labels)
        .toDF("doc_id", *label_names)
        .dropna("all", subset=label_names)
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(*label_aggs)
        .orderBy(xxhash64("doc_id", lit(config.seed)), "doc_id")
        .limit(config.max_rows)
    )

    @arrow_udf("array<int>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in map(WordSets.of, slice_batches(batches)):
            yield pa.ListArray.from_arrays(words.borders, words.features)

    examples = materialize(
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("features", extract_features(make_valid_utf8("text")))
        .groupBy(xxhash64("text", lit(config.seed)).alias("text_hash"))
        .agg(*label_aggs, first("features").alias("features"))
        .select("text_hash", array(*label_names).alias("labels"), "features"),
        "examples",
    )
    feature_counts = examples.select("text_hash", size("features")).orderBy("text_hash")
    feature_counts = feature_counts.take(config.max_rows)
    n_within_limit = sum(
        total <= config.max_features
        for total in accumulate(n for _, n in feature_counts)
    )
    cutoff_hash = (
        feature_counts[n_within_limit - 1].text_hash if n_within_limit else None
    )
    return examples.filter(col("text_hash") <= lit(cutoff_hash)).toArrow()
