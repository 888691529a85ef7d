"""Test token budgets against hand-computed values and sampling against a per-leaf sort."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from flowtide.llm.mixing import (
    WILDCARD,
    LEVELS,
    MixtureConfig,
    compute_token_budgets,
    sample_mixture,
)
from flowtide.llm.queries import RECIPE, source_mixture
from flowtide.llm.tables import read_documents
from tests.llm.corpus import make_documents_df
from tests.support import collect_sorted_rows

AVAILABLE_TOKENS = {
    ("en", "a"): 100,
    ("en", "b"): 1000,
    ("de", "a"): 1000,
    ("en", "c"): 5000,
}
NESTED_RECIPE = MixtureConfig(
    weights={("web",): 3, ("web", "en"): 2, (WILDCARD, WILDCARD, "a"): 4},
    domains={"a": "web", "b": "web"},
    other_domain="books",
)


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(1), []
    for leaf, remaining_tokens in AVAILABLE_TOKENS.items():
        while remaining_tokens:
            n_tokens = min(rng.randint(1, 19), remaining_tokens)
            rows.append((len(rows), "w " * n_tokens, *leaf))
            remaining_tokens -= n_tokens
    return make_documents_df(spark, rows)


@pytest.mark.parametrize(
    ("total", "max_epochs", "expected"),
    [
        # No leaf is exhausted: web gets 3/4, English 2/3 of that, and source a 4/5 of that.
        (200, 1, [80, 20, 50, 50]),
        # English source a is 300 tokens short; the shortfall is reallocated to its sibling b.
        (1000, 1, [100, 400, 250, 250]),
        # English web is 100 tokens short; the shortfall is reallocated to German web, not books.
        (2400, 1, [100, 1000, 700, 600]),
        # The web domain is exhausted, so the remaining budget is reallocated to books.
        (4000, 1, [100, 1000, 1000, 1900]),
        (4000, 2.5, [250, 1750, 1000, 1000]),
        (10**6, 2, [200, 2000, 2000, 10_000]),
        (0, 1, [0, 0, 0, 0]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    docs, total, max_epochs, expected
):
    budgets = compute_token_budgets(
        docs, replace(NESTED_RECIPE, total_tokens=total, max_epochs=max_epochs)
    ).collect()
    assert {(leaf.lang, leaf.source): leaf.budget for leaf in budgets} == dict(
        zip(AVAILABLE_TOKENS, expected)
    )


def test_each_leaf_samples_a_prefix_of_its_seeded_epoch_order(docs, as_if_large):
    config = replace(NESTED_RECIPE, total_tokens=4003, max_epochs=2.5, seed=9)
    remaining_tokens = {
        (leaf.lang, leaf.source): leaf.budget
        for leaf in compute_token_budgets(docs, config).collect()
    }
    assert sum(remaining_tokens.values()) == 4003
    all_epochs_df = sample_mixture(
        docs, replace(config, total_tokens=10**6, max_epochs=3)
    )
    expected, ids_by_epoch = [], defaultdict(list)
    for row in all_epochs_df.orderBy("epoch", "order_key").collect():
        ids_by_epoch[row.epoch].append(row.doc_id)
        if remaining_tokens[row.lang, row.source] > 0:
            remaining_tokens[row.lang, row.source] -= row.n_tokens
            expected.append((row.doc_id, row.epoch))
    assert ids_by_epoch[0] != ids_by_epoch[1] and sorted(ids_by_epoch[0]) == sorted(
        ids_by_epoch[1]
    )
    assert collect_sorted_rows(
        sample_mixture(docs.repartition(7), config).select("doc_id", "epoch")
    ) == sorted(expected)
    assert collect_sorted_rows(
        sample_mixture(docs, replace(config, seed=1)).select("doc_id", "epoch")
    ) != sorted(expected)


def test_query_meets_every_budget_within_one_document(spark, odd_dir):
    budgets = compute_token_budgets(read_documents(spark, odd_dir), RECIPE).collect()
    assert sum(leaf.budget for leaf in budgets) == int(
        0.8 * sum(leaf.n_tokens for leaf in budgets)
    )
    sampled_tokens = defaultdict(list)
    for row in source_mixture(spark, odd_dir).fillna("unknown").collect():
        sampled_tokens[tuple(row[level] for level in LEVELS)].append(row.n_tokens)
    for leaf in budgets:
        assert (
            0
            <= sum(sampled_tokens[leaf[:3]]) - leaf.budget
            < max(sampled_tokens[leaf[:3]])
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (None, "x y"),
        (3, "x", None, None),
        (4, "x"),
        (4, "x"),
    ]
    rows += [(5, "w " * 500_000), (6, "x", "en", "banned")]
    config = MixtureConfig({(WILDCARD, WILDCARD, "banned"): 0}, share=2, max_epochs=2)
    sampled_df = sample_mixture(make_documents_df(spark, rows), config).select(
        "doc_id", "lang", "n_tokens"
    )
    expected = {
        (None, "en", 2): 2,
        (3, None, 1): 2,
        (4, "en", 1): 4,
        (5, "en", 500_000): 2,
    }
    assert Counter(collect_sorted_rows(sampled_df)) == expected


def test_supports_custom_token_count_column(spark):
    docs = make_documents_df(spark, {n: "four" for n in range(50)})
    assert (
        sample_mixture(docs, MixtureConfig(total_tokens=41), col("n_chars")).count()
        == 11
    )


@pytest.mark.parametrize(
    "setting", [{"weights": {("a",): -1}}, {"weights": {"a": 1}}, {"share": -1}]
)
def test_rejects_invalid_mixture_config(setting):
    with pytest.raises(ValueError):
        MixtureConfig(**setting)
