"""Tests for the toxicity classifier chain. The "toxic" words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from flowtide.llm import toxicity
from flowtide.llm.logistic import WordSets, fit_logistic
from flowtide.llm.queries import toxicity as toxicity_query
from flowtide.llm.tables import read_documents, read_labels
from flowtide.llm.toxicity import (
    TrainingConfig,
    fit_chain,
    fit_chain_classifiers,
    score_toxicity,
)
from flowtide.runtime import create_literal_df
from tests.llm.corpus import make_documents_df, with_conflicting_columns, words
from tests.support import collect_sorted_rows

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def examples(spark):
    rng, texts, labels = random.Random(1), {}, []
    for n in range(400):
        insult, threat = n % 5 == 0, n % 7 == 0
        texts[n] = " ".join(words(rng, 30) + ["Zwurtz!"] * insult + ["qyrvs"] * threat)
        labels.append(
            (n, int(insult), None if n % 9 == 0 else int(threat), int(insult or threat))
        )
    edge_case_labels = [
        labels[0],
        (None, 1, 1, 1),
        (400, 1, 1, 1),
        (999, 1, 1, 1),
        (1, None, None, None),
    ]
    return make_documents_df(spark, {**texts, 400: None}), create_literal_df(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


def test_classifies_held_out_documents(spark, data_dir):
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir).withColumn("junk", 1 - col("quality"))
    chain = fit_chain(docs, labels.filter("doc_id % 4 != 0"), ["junk", "toxic"])
    held_out_rows = (
        score_toxicity(docs, chain)
        .join(labels.filter("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    flagged_ids = {row.doc_id for row in held_out_rows if row.scores.toxic >= 0.5}
    toxic_ids = {row.doc_id for row in held_out_rows if row.toxic}
    assert (
        len(flagged_ids & toxic_ids) >= 0.7 * len(toxic_ids) > 0
        and len(flagged_ids - toxic_ids) <= 1
    )


def test_detects_toxicity_in_languages_with_few_labels(spark, data_dir):
    toxic_ids_df = read_labels(spark, data_dir).filter("toxic = 1").select("doc_id")
    true_positives_df = (
        toxicity_query(spark, data_dir).filter("toxic").join(toxic_ids_df, "doc_id")
    )
    languages_df = (
        true_positives_df.join(read_documents(spark, data_dir), "doc_id")
        .select("lang")
        .distinct()
    )
    assert collect_sorted_rows(languages_df) == [("de",), ("en",), ("es",), ("fr",)]


def test_query_scores_every_document(spark, odd_dir):
    rows = toxicity_query(spark, odd_dir).collect()
    assert len(rows) == read_documents(spark, odd_dir).count()
    assert all(
        0 <= row.toxic_score <= 1 and row.toxic == (row.toxic_score >= 0.5)
        for row in rows
    )


def test_scores_each_category_on_edge_case_rows(spark, examples):
    chain = fit_chain(*examples, CATEGORIES)
    assert chain.links[2].weights[-3:-1].min() > 0
    long_text = " ".join(words(random.Random(2), 100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} QYRVS"),
        (None, "zwurtz qyrvs"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (5, "a zwurtz"), (5, "a zwurtz")])
    )
    flag_exprs = [f"int(scores.{name} >= 0.5)" for name in CATEGORIES]
    assert collect_sorted_rows(
        score_toxicity(docs, chain).selectExpr("doc_id", *flag_exprs)
    ) == [
        *[(None, 1, 1, 1), (1, 0, 0, 0), (2, 0, 0, 0), (3, 0, 0, 0), (4, 0, 1, 1)],
        *[(5, 1, 0, 1)] * 2,
    ]


def test_downstream_classifiers_train_on_out_of_fold_probabilities(monkeypatch):
    # Each fold has its own predictive word, so only a model trained on that fold can separate its classes.
    folds = np.arange(300) % 3
    labels = np.arange(300) % 2
    texts = [
        ["plain", "xyz"[fold] * 3][label]
        for fold, label in zip(folds, labels, strict=True)
    ]
    word_sets = WordSets.of(pa.array(texts))
    captured_inputs = []

    def fit_logistic_spy(features, upstream_probs, *args):
        captured_inputs.append(upstream_probs)
        return fit_logistic(features, upstream_probs, *args)

    monkeypatch.setattr(toxicity, "fit_logistic", fit_logistic_spy)
    first_classifier, _ = fit_chain_classifiers(
        word_sets, np.column_stack([labels, labels]) * 1.0, folds, TrainingConfig()
    )
    in_sample_probs = first_classifier.probabilities(word_sets, np.zeros((300, 0)))
    assert captured_inputs[-1].shape == (300, 1)
    assert (
        in_sample_probs[labels == 1].min()
        > 0.99
        > captured_inputs[-1][labels == 1].max()
    )


def test_training_sample_respects_limits_and_is_independent_of_partitioning(examples):
    docs, labels = examples
    assert (
        len(
            toxicity._collect_training_sample(
                docs, labels, CATEGORIES, TrainingConfig(max_rows=50)
            )
        )
        <= 50
    )
    config = TrainingConfig(max_features=5000)
    sample_a, sample_b = (
        toxicity._collect_training_sample(
            docs.repartition(n), labels, CATEGORIES, config
        )
        for n in (1, 5)
    )
    assert 4800 < sum(map(len, sample_a["features"])) <= 5000
    assert sample_a.sort_by("text_hash") == sample_b.sort_by("text_hash")


def test_empty_labels_yield_near_zero_toxicity_scores(spark, examples):
    chain = fit_chain(
        examples[0], create_literal_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert score_toxicity(examples[0], chain).filter("scores.toxic > 1e-6").count() == 0
