"""Shared tests for corpus operators: empty input, extra columns and physical plans."""

import re

import pytest
from pyspark.sql.functions import col, expr

from flowtide.llm import bpe
from flowtide.llm.exact_dedup import find_copies
from flowtide.llm.jaccard import near_duplicate_groups
from flowtide.llm.language import fit_language_model, identify_languages
from flowtide.llm.licenses import scan_licenses
from flowtide.llm.mixing import MixtureConfig, sample_mixture
from flowtide.llm.queries import load_production_vocabulary
from flowtide.llm.secret_scan import scan_secrets
from flowtide.llm.spot_signatures import signature_join, with_fingerprints
from flowtide.llm.suffix_dedup import remove_repeated_passages
from flowtide.llm.toxicity import fit_chain, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    capture_physical_plans,
    with_conflicting_columns,
)


def _run_language_identification(docs):
    return identify_languages(docs, fit_language_model(docs)).select(
        "doc_id", "lang_pred", "score"
    )


def _run_toxicity_scoring(docs):
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("toxic"))
    return score_toxicity(docs, fit_chain(docs, labels, ["toxic"])).select(
        "doc_id", "scores"
    )


NATIVE_OPERATORS = {
    "fingerprints": lambda docs: signature_join(with_fingerprints(docs)).components(),
    "mixing": lambda docs: sample_mixture(docs, MixtureConfig()).select(
        "doc_id", "domain", "n_tokens", "epoch"
    ),
    "secrets": scan_secrets,
    "licenses": lambda docs: scan_licenses(docs.withColumn("path", col("source"))),
}
OPERATORS = {
    **NATIVE_OPERATORS,
    "language": _run_language_identification,
    "jaccard": near_duplicate_groups,
    "copies": find_copies,
    "passages": remove_repeated_passages,
    "toxicity": _run_toxicity_scoring,
    "bpe": lambda docs: bpe.round_trip(docs, load_production_vocabulary()).select(
        "doc_id", "ids"
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, side_by_side, name):
    assert (
        side_by_side(
            lambda operator: OPERATORS[operator](make_documents_df(spark, [])).collect()
        )
        == []
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_null_rows_and_invalid_utf8(spark, side_by_side, name):
    # The second input deliberately contains invalid UTF-8.
    null_df = make_documents_df(spark, [(None, None, None, None)])
    invalid_utf8_df = make_documents_df(spark, {1: ""}).withColumn(
        "text", expr("string(X'61FF20C3')")
    )

    def count_output_rows(operator):
        return [
            len(OPERATORS[operator](docs).collect())
            for docs in (null_df, invalid_utf8_df)
        ]

    assert side_by_side(count_output_rows) == [name != "mixing", 1]


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_input_columns_do_not_change_results(spark, side_by_side, name):
    docs = make_documents_df(
        spark, dict(enumerate([*EDGE_CASE_TEXTS, "MIT License " * 9] * 2))
    )

    def collect_results(operator):
        inputs = docs, with_conflicting_columns(docs)
        return [OPERATORS[operator](df).orderBy("doc_id").collect() for df in inputs]

    baseline, with_conflicts = side_by_side(collect_results)
    assert baseline and baseline == with_conflicts


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch, name):
    docs = make_documents_df(spark, {1: "the MIT License", 2: "the MIT License"})
    plans = capture_physical_plans(monkeypatch, lambda: NATIVE_OPERATORS[name](docs))
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)
