"""Near-duplicate detection by Jaccard similarity of word shingles, using a grouped prefix join.

All shingles are counted corpus-wide so that prefixes can be ordered by ascending frequency.
Comparing shingles by 64-bit hash is the only approximation; no candidates are dropped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowtide.llm import arrays
from flowtide.llm.blocks import BLOCK_BYTES, Frequencies, TextBlocks
from flowtide.llm.prefix_join import PrefixJoin
from flowtide.operators.joins import lookup_join
from flowtide.runtime import materialize_result

SHINGLE_WIDTH = 5
MIN_SIMILARITY_PERCENT = 75


def shingle_join(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> PrefixJoin:
    """Build a similarity self-join of the documents, which exposes links and components.

    Each document is represented by its distinct shingles of ``width`` words, after ASCII
    lowercasing and splitting on ASCII whitespace. Shorter texts yield a single shingle. Null and
    blank texts yield an empty set and never match, nor do rows with a null id. Repeated rows get
    the same result.
    """
    if width < 1:
        raise ValueError("width must be at least 1")

    def extract_shingles(block: pa.Table) -> np.ndarray:
        return np.concatenate(list(shingle_sets(block["text"], width)))

    def build_profiles(block: pa.Table, frequencies: Frequencies) -> pa.Table:
        sets = list(shingle_sets(block["text"], width))
        sizes, shared = list(map(len, sets)), []
        counts_per_doc = np.split(
            frequencies.of(np.concatenate(sets)), np.cumsum(sizes)[:-1]
        )
        for shingles, counts in zip(sets, counts_per_doc, strict=True):
            shared_idx = np.flatnonzero(counts > 1)
            if 100 * len(shared_idx) < percent * len(shingles):
                shared_idx = shared_idx[:0]
            shared.append(
                shingles[
                    shared_idx[np.argsort(counts[shared_idx], kind="stable")]
                ].view(np.int64)
            )
        columns = [block["doc_id"], sizes, pa.array(shared, pa.list_(pa.int64()))]
        return pa.table(columns, ["doc_id", "size", "shared"])

    profiles = TextBlocks.of(docs, block_bytes).map_with_frequencies(
        extract_shingles,
        build_profiles,
        "doc_id bigint, size bigint, shared array<bigint>",
    )
    return PrefixJoin(profiles, percent)


def near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WIDTH, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the smallest id reachable via `shingle_join` links, including the row's own.
    """
    components = materialize_result(
        docs.sparkSession,
        lambda: shingle_join(docs, width, percent).components(),
        "near-copies",
    )
    return components.toDF("doc_id", "n_shingles", "component_id")


def duplicate_groups_with_link_counts(
    docs: DataFrame, width: int = SHINGLE_WIDTH, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Return `near_duplicate_groups` plus ``n_links``, the count of other rows each row matches."""

    def compute_components() -> DataFrame:
        return shingle_join(docs, width, percent).components(count_links=True)

    components = materialize_result(
        docs.sparkSession, compute_components, "counted-near-copies"
    )
    return components.toDF("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WIDTH, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, unchanged.

    Rows with no words or a null id are retained. Rows with the same id and text are deduplicated.
    """
    groups = near_duplicate_groups(docs, width, percent)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    rows = docs.selectExpr("doc_id", "struct(*) AS row")
    retained_rows = lookup_join(rows, duplicate_ids, ["doc_id"], "anti")
    with_digest = retained_rows.selectExpr("*", "sha2(row.text, 256) AS digest")
    return with_digest.dropDuplicates(["doc_id", "digest"]).select("row.*")


def shingle_sets(texts: pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for batch in arrays.slice_batches(texts.chunks):
        data, text_offsets = arrays.flatten_bytes(pc.ascii_lower(batch))
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = arrays.find_true_runs(in_word, text_offsets)
        n_words = np.diff(np.searchsorted(starts, text_offsets))

        # Zero-pad each text so that one with fewer than `width` words still forms a shingle.
        padded_offsets = arrays.lengths_to_offsets(n_words + width)
        word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
        word_hashes[arrays.concat_ranges(padded_offsets[:-1], n_words)] = (
            arrays.hash_spans(data, starts, ends)
        )
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        for offset in range(width):
            hashes = arrays.mix64(hashes + word_hashes[offset : offset + len(hashes)])

        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        for start, count in zip(padded_offsets[:-1], n_shingles, strict=True):
            yield arrays.distinct(hashes[start : start + count])
