"""Tests that each corpus pipeline stage applies its filter or transform and changes nothing else."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from flowtide.llm.tables import read_documents
from flowtide.runtime import materialize, get_checkpoint_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)
FILTERS = list(STAGES)[:-1]


def test_each_stage_drops_expected_documents(spark):
    rng = random.Random(1)
    texts = {n: " ".join(words(rng, 60)) for n in range(40)}
    texts |= {40: None, 41: "1234 !!", 42: texts[0].upper(), 43: f"{texts[1]} more"}
    docs, dropped_ids = make_documents_df(spark, texts), []
    for name in FILTERS:
        filtered_df = materialize(STAGES[name](spark, docs, ""), name)
        dropped_ids.append(
            {row.doc_id for row in docs.exceptAll(filtered_df).collect()}
        )
        assert (
            filtered_df.columns == docs.columns
            and filtered_df.exceptAll(docs).isEmpty()
        )
        docs = filtered_df
    assert dropped_ids[:3] == [{40, 41}, {0}, {43}] and len(dropped_ids[3]) == 8
    tokenized_df = corpus_pipeline.tokenize(spark, docs, "")
    assert tokenized_df.filter("lossless AND n_tokens > 60").count() == 32


def test_run_applies_all_stages_and_keeps_only_final_checkpoint(spark, odd_dir):
    docs = read_documents(spark, odd_dir)
    for name, stage in STAGES.items():
        docs = materialize(stage(spark, docs, odd_dir), name)
    existing_checkpoints = set(Path(get_checkpoint_dir(spark)).iterdir())
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, odd_dir))
        == collect_sorted_rows(docs)
        != []
    )
    assert (
        len(set(Path(get_checkpoint_dir(spark)).iterdir()) - existing_checkpoints) == 1
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, side_by_side, name):
    assert (
        side_by_side(
            lambda stage: STAGES[stage](spark, make_documents_df(spark, []), "").count()
        )
        == 0
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, side_by_side, name
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None, None, None),
        (None, "no id"),
        (8, "ab " * 300_000),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (9, "twice"), (9, "twice")])
    )
    result = side_by_side(lambda stage: STAGES[stage](spark, docs, "").toArrow())
    if name in FILTERS:
        assert result.column_names == docs.columns
        assert (
            set() < set(collect_sorted_rows(result)) <= set(collect_sorted_rows(docs))
        )
    else:
        assert result["lossless"].to_pylist() == [True] * docs.count()
