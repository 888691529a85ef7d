"""Test the shingle join and connected components against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowtide.llm import blocks
from flowtide.llm.components import connected_components
from flowtide.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    shingle_join,
    shingle_sets,
)
from flowtide.llm.prefix_join import PrefixJoin
from flowtide.llm.queries import jaccard_join
from flowtide.runtime import create_literal_df
from tests.llm.corpus import (
    find_similar_pairs,
    make_documents_df,
    apply_random_edits,
    find_connected_components,
    run_reference_sql,
    words,
)
from tests.support import collect_sorted_rows


def make_shingles(text: str | None, width: int = 5) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def make_near_duplicate_corpus(seed: int) -> dict[int, str]:
    """Build a shuffled corpus with edit chains, star clusters, boilerplate and short texts."""
    rng = random.Random(seed)
    boilerplate, texts = words(rng, 40), []
    for _ in range(10):
        variants = [words(rng, rng.randint(1, 60)) + boilerplate * rng.randint(0, 1)]
        for _ in range(rng.randint(0, 20)):
            variants.append(
                apply_random_edits(rng, rng.choice(variants[-3:]), rng.randint(0, 3))
            )
        texts += variants
    texts += [rng.choices("ab", k=rng.randint(0, 14)) for _ in range(60)]
    texts += [words(rng, rng.randint(1, 9)) + boilerplate for _ in range(20)]
    rng.shuffle(texts)
    return {3 * n - 50: " ".join(text) for n, text in enumerate(texts)}


def assert_join_is_exact(
    join: PrefixJoin, sets: dict[int, set], threshold_pct: int
) -> None:
    edges = find_similar_pairs(sets, threshold_pct)
    labels = find_connected_components(sets, edges)
    assert collect_sorted_rows(join.components()) == [
        (n, len(sets[n]), labels[n]) for n in sorted(sets)
    ]

    canonical_ids = {
        n: min(m for m in sets if sets[m] == sets[n]) if sets[n] else n for n in sets
    }
    canonical_edges = sorted(
        (a, b) for a, b in edges if (canonical_ids[a], canonical_ids[b]) == (a, b)
    )
    expected_edges = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in canonical_edges
    ]
    assert expected_edges and collect_sorted_rows(join.links()) == expected_edges
    degrees = Counter(node for edge in edges for node in edge)
    expected_counts = [
        (n, len(sets[n]), canonical_ids[n], degrees[n]) for n in sorted(sets)
    ]
    assert collect_sorted_rows(join.link_counts()) == expected_counts


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_query_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert collect_sorted_rows(jaccard_join(spark, data_dir)) == run_reference_sql(
        data_dir, "jaccard_join"
    )


@pytest.mark.parametrize(("seed", "width", "percent"), [(1, 5, 75), (2, 3, 50)])
def test_edges_and_components_match_brute_force(spark, seed, width, percent):
    texts = make_near_duplicate_corpus(seed)
    join = shingle_join(
        make_documents_df(spark, texts), width, percent, block_bytes=5000
    )
    assert_join_is_exact(
        join, {n: make_shingles(text, width) for n, text in texts.items()}, percent
    )


def test_query_counts_edges_for_duplicates_and_texts_with_unique_suffixes(
    spark, tmp_path
):
    rng = random.Random(9)
    base = words(rng, 44)
    texts = [" ".join(base + words(rng, n)) for n in (0, 0, 1, 1, 1, 9, 9, 9, 30)] + [
        None
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    edge_counts = collect_sorted_rows(
        jaccard_join(spark, str(tmp_path)).select("doc_id", "n_links")
    )
    assert edge_counts == list(enumerate([7, 7, 7, 7, 7, 5, 5, 5, 0, 0]))


def test_salted_joins_give_the_same_components(spark, as_if_large):
    texts = make_near_duplicate_corpus(3)
    labels = find_connected_components(
        texts, find_similar_pairs({n: make_shingles(t) for n, t in texts.items()}, 75)
    )
    groups = near_duplicate_groups(make_documents_df(spark, texts))
    assert collect_sorted_rows(groups.drop("n_shingles")) == sorted(labels.items())


def test_cluster_with_near_threshold_pairs_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    rng = random.Random(4)
    pair_counts = []
    original_verify = PrefixJoin._verified
    base = words(rng, 150)
    texts = {n: " ".join(apply_random_edits(rng, base, n % 11)) for n in range(600)}
    labels = find_connected_components(
        texts, find_similar_pairs({n: make_shingles(t) for n, t in texts.items()}, 75)
    )

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(PrefixJoin, "_verified", count_and_verify)
    groups = near_duplicate_groups(make_documents_df(spark, texts))
    assert collect_sorted_rows(groups.drop("n_shingles")) == sorted(labels.items())
    assert sum(pair_counts) < 3 * len(texts)


def test_counts_cluster_edges_without_materializing_all_pairs(spark, monkeypatch):
    rng = random.Random(10)
    pair_counts = []
    original_verify = PrefixJoin._verified
    base = words(rng, 500)
    texts = {n: " ".join(base[n : n + 300]) for n in range(40)}

    def count_and_verify(join, pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs, *args)

    monkeypatch.setattr(PrefixJoin, "_verified", count_and_verify)
    join = shingle_join(make_documents_df(spark, texts))
    join.components()
    baseline_pair_count = sum(pair_counts)
    edge_counts = collect_sorted_rows(
        join.components(count_links=True).select("doc_id", "n_links")
    )
    assert edge_counts == [(n, len(texts) - 1) for n in texts]
    assert sum(pair_counts) == 2 * baseline_pair_count


def test_counts_edges_once_across_component_tiles(spark, monkeypatch):
    monkeypatch.setattr("flowtide.llm.link_counts.TILE_ITEMS", 4000)
    base = words(random.Random(11), 6000)
    texts = make_near_duplicate_corpus(4)
    texts |= {10_000 + n: " ".join(base[100 * n : 100 * n + 3000]) for n in range(12)}
    edges = find_similar_pairs(
        {n: make_shingles(text) for n, text in texts.items()}, 75
    )
    degrees = Counter(node for edge in edges for node in edge)
    edge_counts = shingle_join(make_documents_df(spark, texts)).link_counts()
    assert collect_sorted_rows(edge_counts.select("doc_id", "n_links")) == [
        (n, degrees[n]) for n in sorted(texts)
    ]


def test_similarity_threshold_is_inclusive(spark):
    base = words(random.Random(5), 104)
    other = words(random.Random(6), 104)
    texts = {1: base, 2: base[:79], 3: other, 4: other[:78]}
    groups = near_duplicate_groups(
        make_documents_df(spark, {n: " ".join(t) for n, t in texts.items()})
    )
    assert collect_sorted_rows(groups) == [
        (1, 100, 1),
        (2, 75, 1),
        (3, 100, 3),
        (4, 74, 4),
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(120_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A  b"),
        (5, "a\tB"),
        (5, "a\tB"),
        (None, "a b"),
    ]
    rows += [(6, "É"), (7, "é"), (7, "é"), (8, long_text), (9, f"new {long_text}")]
    docs = make_documents_df(spark, rows)
    assert collect_sorted_rows(near_duplicate_groups(docs)) == [
        (None, 1, None),
        *[(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (5, 1, 4)],
        *[(6, 1, 6), (7, 1, 7), (7, 1, 7), (8, 119_996, 8), (9, 119_997, 8)],
    ]
    deduplicated_rows = collect_sorted_rows(drop_near_duplicates(docs).select("doc_id"))
    assert [doc_id for (doc_id,) in deduplicated_rows] == [None, 1, 2, 3, 4, 6, 7, 8]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAé\x00\x1c \t\r", max_size=40), min_size=2, max_size=4
    )
)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [set(s) for s in shingle_sets(pa.chunked_array([texts], pa.string()), 2)]
    raw = [make_shingles(text, 2) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


@pytest.mark.parametrize("n_blocks", [1, 7, 10**7])
@pytest.mark.parametrize("n_repeated", [0, 1, 60, 2000])
def test_frequency_lookup_handles_clustered_and_boundary_hashes(n_blocks, n_repeated):
    rng = random.Random(8)
    hashes = [2**64 - 1, *range(1, 99, 2), *(rng.getrandbits(64) for _ in range(3000))]
    hashes = np.array([*hashes, *range(0, 100, 2)], np.uint64)
    keys = blocks._truncate_hashes(hashes[:n_repeated], n_blocks)
    counts = 2 + np.arange(n_repeated)
    key_counts = blocks.build_records(blocks._KEY_COUNT_DTYPE, keys, counts, 0)
    packed_counts = blocks.Post.between(1, 1).pack(key_counts, key_counts["block"], 0)
    frequencies = blocks.Frequencies(packed_counts, n_blocks).of(hashes)
    assert frequencies.tolist() == [*counts, *[1] * (len(hashes) - n_repeated)]


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(7).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(500, 600)), (5000, 5000)]
    components = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert collect_sorted_rows(components) == expected
