"""Test that exact deduplication does not depend on which digests are treated as heavy hitters."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from flowtide.llm.exact_dedup import (
    drop_exact_duplicates,
    find_copies,
    find_heavy_hitters,
    build_misra_gries_summary,
)
from flowtide.llm.queries import exact_dedup
from tests.llm.corpus import make_documents_df, run_reference_sql
from tests.support import collect_sorted_rows

# One text accounts for a third of the rows, a few others are frequent, and the rest are unique.
SKEWED_TEXTS = {
    n: "hot" if n % 3 == 0 else f"warm {n % 4}" if n < 100 else f"t{n}"
    for n in range(600)
}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_query_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert collect_sorted_rows(exact_dedup(spark, data_dir)) == run_reference_sql(
        data_dir, "exact_dedup"
    )


@pytest.mark.parametrize("counters", [1, 4, 50, 10_000])
def test_result_is_independent_of_number_of_counters(spark, counters):
    max_ids = {text: n for n, text in SKEWED_TEXTS.items()}
    group_sizes = Counter(SKEWED_TEXTS.values())
    expected = [
        (n, max_ids[text], group_sizes[text], n == max_ids[text])
        for n, text in SKEWED_TEXTS.items()
    ]
    docs = make_documents_df(spark, SKEWED_TEXTS, partitions=5)
    assert collect_sorted_rows(find_copies(docs, counters).drop("digest")) == expected
    assert (
        dict(
            collect_sorted_rows(
                drop_exact_duplicates(docs, counters).select("text", "doc_id")
            )
        )
        == max_ids
    )
    assert drop_exact_duplicates(docs, counters).count() == len(max_ids)


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests = make_documents_df(spark, SKEWED_TEXTS).selectExpr(
        "doc_id", "binary(text) AS digest"
    )
    assert collect_sorted_rows(find_heavy_hitters(digests, 4)) == [(b"hot", 597, 200)]


def test_misra_gries_undercount_is_within_error_bound():
    rng = random.Random(2)
    stream = [b"%d" % int(rng.paretovariate(0.7)) for _ in range(5000)]
    batches = (
        pa.record_batch({"digest": stream[i : i + 70]}) for i in range(0, 5000, 70)
    )
    summary = pa.Table.from_batches(
        list(build_misra_gries_summary(batches, 9))
    ).to_pydict()
    weights = dict(zip(summary["digest"], summary["weight"], strict=True))
    assert len(weights) <= 9
    assert all(
        n - 500 <= weights.get(digest, 0) <= n for digest, n in Counter(stream).items()
    )


def test_handles_edge_case_rows(spark):
    long_text = "Long text " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "ÄB"),
        (4, "äb"),
        (5, "Äb"),
        (None, "äB"),
        (None, "alone"),
    ]
    docs = make_documents_df(
        spark,
        [*rows, (6, long_text), *[(7, long_text.upper())] * 2, (8, long_text + ".")],
    )
    assert collect_sorted_rows(find_copies(docs).drop("digest")) == [
        (None, None, 1, True),
        (None, 4, 2, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 5, 2, False),
        (4, 4, 2, True),
        (5, 5, 2, True),
        (6, 7, 3, False),
        (7, 7, 3, True),
        (7, 7, 3, True),
        (8, 8, 1, True),
    ]
    assert collect_sorted_rows(drop_exact_duplicates(docs).select("doc_id")) == [
        (None,),
        (2,),
        (4,),
        (5,),
        (7,),
        (8,),
    ]
