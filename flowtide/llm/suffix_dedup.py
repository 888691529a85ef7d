"""Exact substring deduplication across documents, using longest-previous-factor (LPF) arrays.

The corpus's suffix array is built in independent shards to bound the memory used by each task:

1. A *window* is the first ``min_bytes`` bytes of a suffix, and its *anchor* (minimizer) is the
   minimum hash of its shorter substrings. Identical windows have the same anchor, so a suffix whose
   anchor occurs once in the corpus has no previous factor that long and is skipped.
2. Consecutive windows with the same anchor are merged into one *piece* of text and shuffled to that
   anchor's shard. Each block deduplicates its pieces before the shuffle.
3. Each shard sorts its suffixes and computes their previous factors from the sorted order. It
   compares the actual bytes, so hashes only affect partitioning.
4. A frequent anchor would skew its shard. Its pieces are partitioned by content hash instead and
   deduplicated, then split into single windows and shuffled to a second set of shards.
5. Matches are sent back to their source blocks, which remove the duplicate spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from flowtide.llm import arrays
from flowtide.llm.blocks import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    Frequencies,
    Post,
    TextBlocks,
    build_records,
    unpack_records,
)
from flowtide.llm.previous_factors import longest_previous_factors

MIN_BYTES = 50

# An anchor with more pieces than this in the corpus is treated as frequent (a hot key).
MAX_PIECES_PER_ANCHOR = 1_000

# A sorted suffix takes far more memory than a byte of text, so each task splits its pieces into
# shards and sorts them sequentially. Pieces with frequent anchors use an extra, reserved shard id.
_SHARDS_PER_TASK = 16
_FREQUENT_SHARD = _SHARDS_PER_TASK
_PIECES_PER_BATCH = 20_000

# A run of ``count`` windows starting at byte ``start`` of a block. If ``like`` is `_FOUND`, they
# occur in an earlier document; otherwise they inherit the result of identical windows at that offset.
_MATCH_DTYPE = np.dtype(
    [("start", "i8"), ("count", "i4"), ("block", "u4"), ("like", "i8")]
)
_FOUND = -1

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a smaller id.

    Matches are computed on the original input and never cross document boundaries. Duplicates within
    a document, or between rows with the same id, are kept. Null text is treated as empty, and null
    ids sort last.

    Returns:
        One row per input row, with ``doc_id``; ``n_bytes``, the UTF-8 length; ``spans``, the maximal
        removed byte ranges (end exclusive); ``kept``, the remaining bytes; and ``kept_text``, those
        bytes decoded, with U+FFFD where a removal split a character.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    blocks = TextBlocks.of(docs, block_bytes)
    search = _DuplicateSearch(min_bytes, MAX_PIECES_PER_ANCHOR, blocks.post)
    pieces = blocks.map_with_frequencies(
        search.anchors, search.send_pieces, PACKET_SCHEMA
    )
    windows_and_matches = blocks.post.answer(pieces, search.sort_shards)
    matches = blocks.post.answer(windows_and_matches, search.sort_shards)
    result = blocks.map_with(matches, search.cut, _RESULT_SCHEMA)
    return result.withColumn("kept_text", make_valid_utf8(col("kept").cast("string")))


class _TextBlock:
    """A block's concatenated texts, sorted by id and text so the order is deterministic."""

    def __init__(self, docs: pa.Table) -> None:
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = docs["block"][0].as_py()
        self.ids = docs["doc_id"]
        self.data, self.borders = arrays.flatten_bytes(docs["text"].combine_chunks())

    def row_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.borders, offsets, side="right") - 1

    def id_at(self, offsets: np.ndarray) -> np.ndarray:
        return self.ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
            self.row_at(offsets)
        ]


@dataclass(frozen=True)
class _DuplicateSearch:
    """The per-block and per-shard deduplication steps that run on executors."""

    window: int
    most_pieces: int
    post: Post

    @property
    def anchor_bytes(self) -> int:
        return 8 * max(self.window // 16, 1)

    @property
    def most_windows(self) -> int:
        """The number of candidate anchors per window, and also the maximum windows per piece."""
        return self.window - self.anchor_bytes + 1

    @property
    def piece(self) -> np.dtype:
        text_field = ("text", "u1", self.window + self.most_windows - 1)
        location_fields = [("start", "i8"), ("count", "i4"), ("block", "u4")]
        return np.dtype(
            [*location_fields, ("doc_id", "i8"), ("shard", "u1"), text_field]
        )

    def anchors(self, docs: pa.Table) -> np.ndarray:
        """Return the anchor of each piece in a block."""
        return self._split(_TextBlock(docs))[2]

    def send_pieces(self, docs: pa.Table, frequencies: Frequencies) -> pa.Table:
        """Route a block's distinct pieces to their shards and emit match records for duplicates."""
        block = _TextBlock(docs)
        starts, counts, anchors = self._split(block)
        anchor_freq = frequencies.of(anchors)
        pieces = self._pieces(block, starts[anchor_freq > 1], counts[anchor_freq > 1])
        anchors = anchors[anchor_freq > 1]
        is_frequent = anchor_freq[anchor_freq > 1] > self.most_pieces
        anchors[is_frequent] = self._content_hashes(pieces[is_frequent])

        first_idx = _first_occurrence_indices(pieces)
        is_first = first_idx == np.arange(len(pieces))
        ref_offsets = np.where(
            pieces["doc_id"][first_idx] < pieces["doc_id"],
            _FOUND,
            pieces["start"][first_idx],
        )
        matches = _build_match_records(pieces[~is_first], ref_offsets[~is_first])
        packets = self._send(
            pieces[is_first], anchors[is_first], block.number, is_frequent[is_first]
        )
        return pa.concat_tables(
            [self.post.pack(matches, matches["block"], block.number), packets]
        )

    def sort_shards(self, packets: pa.Table, partition_id: int) -> pa.Table:
        """Find duplicates in one partition; emit all matches so far and any unresolved windows."""
        pieces = unpack_records(packets, self.piece)
        matches = [unpack_records(packets, _MATCH_DTYPE)]
        for shard in np.unique(pieces["shard"][pieces["shard"] != _FREQUENT_SHARD]):
            matches.append(self._with_previous_factor(pieces[pieces["shard"] == shard]))

        originals, duplicates = _split_originals_and_duplicates(
            pieces[pieces["shard"] == _FREQUENT_SHARD]
        )
        matches = [*matches, _build_match_records(duplicates)]
        window_packets = []
        for batch in _iter_batches(originals):
            windows, duplicates = _split_originals_and_duplicates(
                self._single_windows(batch)
            )
            matches.append(_build_match_records(duplicates))
            window_packets.append(
                self._send(windows, self._content_hashes(windows), partition_id)
            )
        matches = np.concatenate(matches)
        return pa.concat_tables(
            [self.post.pack(matches, matches["block"], partition_id), *window_packets]
        )

    def cut(self, docs: pa.Table, packets: pa.Table) -> pa.Table:
        """Remove the bytes of a block that are covered by windows found in an earlier document."""
        block = _TextBlock(docs)
        matches = unpack_records(packets, _MATCH_DTYPE)
        confirmed = matches[matches["like"] == _FOUND]
        deferred = matches[matches["like"] != _FOUND]
        is_duplicate = _coverage_mask(
            confirmed["start"], confirmed["start"] + confirmed["count"], len(block.data)
        )
        for batch in _iter_batches(deferred):
            ref_is_duplicate = is_duplicate[
                arrays.concat_ranges(batch["like"], batch["count"])
            ]
            is_duplicate[arrays.concat_ranges(batch["start"], batch["count"])] = (
                ref_is_duplicate
            )

        starts, ends = arrays.find_true_runs(is_duplicate, block.borders)
        is_removed = _coverage_mask(starts, ends + self.window - 1, len(block.data))
        starts, ends = arrays.find_true_runs(is_removed, block.borders)
        doc_starts = block.borders[block.row_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        span_offsets = np.searchsorted(starts, block.borders)
        output_offsets = (
            block.borders - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        )
        return pa.table(
            {
                "doc_id": block.ids,
                "n_bytes": np.diff(block.borders),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": arrays.to_binary_array(block.data[~is_removed], output_offsets),
            }
        )

    def _with_previous_factor(self, pieces: np.ndarray) -> np.ndarray:
        """Find the runs of windows in a shard whose longest previous factor is a full window."""
        piece_idx, _, suffixes = self._windows(pieces)
        lpf = longest_previous_factors(suffixes, pieces["doc_id"][piece_idx])
        piece_offsets = arrays.lengths_to_offsets(pieces["count"])
        starts, ends = arrays.find_true_runs(lpf == self.window, piece_offsets)
        piece_idx = piece_idx[starts]
        byte_offsets = pieces["start"][piece_idx] + starts - piece_offsets[piece_idx]
        return build_records(
            _MATCH_DTYPE,
            byte_offsets,
            ends - starts,
            pieces["block"][piece_idx],
            _FOUND,
        )

    def _send(
        self,
        pieces: np.ndarray,
        hashes: np.ndarray,
        source_id: int,
        is_frequent: ArrayLike = False,
    ) -> pa.Table:
        pieces["shard"] = np.where(
            is_frequent, _FREQUENT_SHARD, hashes % _SHARDS_PER_TASK
        )
        return self.post.pack(
            pieces, hashes // _SHARDS_PER_TASK % self.post.n_addresses, source_id
        )

    def _single_windows(self, pieces: np.ndarray) -> np.ndarray:
        """Explode pieces into one record per window."""
        piece_idx, offsets, texts = self._windows(pieces)
        windows = pieces[piece_idx]
        windows["start"], windows["count"] = windows["start"] + offsets, 1
        windows["text"] = np.pad(texts, ((0, 0), (0, self.most_windows - 1)))
        return windows

    def _windows(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's piece index, offset within that piece, and bytes."""
        piece_idx = np.repeat(np.arange(len(pieces)), pieces["count"])
        offsets = arrays.concat_ranges(0, pieces["count"])
        texts = sliding_window_view(pieces["text"], self.window, axis=1)[
            piece_idx, offsets
        ]
        return piece_idx, offsets, np.ascontiguousarray(texts)

    def _content_hashes(self, pieces: np.ndarray) -> np.ndarray:
        starts = np.arange(len(pieces)) * self.piece["text"].itemsize
        ends = starts + pieces["count"] + self.window - 1
        return arrays.hash_spans(pieces["text"].ravel(), starts, ends)

    def _split(self, block: _TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor of each piece."""
        is_boundary = np.zeros(len(block.data) + 1, bool)
        is_boundary[block.borders] = True
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for offset in range(0, len(block.data) - self.window + 1, arrays.SLICE_BYTES):
            chunk = block.data[offset : offset + arrays.SLICE_BYTES + self.window - 1]
            minimizers = self._least_hashes(chunk)
            run_starts = np.flatnonzero(
                arrays.is_run_start(minimizers)
                | is_boundary[offset : offset + len(minimizers)]
            )
            starts.append(offset + run_starts)
            anchors.append(minimizers[run_starts])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)

        last_starts = block.borders[block.row_at(starts) + 1] - self.window
        ends = np.minimum(np.append(starts[1:], len(block.data)), last_starts + 1)
        # In periodic text a run with one anchor can be arbitrarily long, so split it into bounded pieces.
        n_pieces = np.maximum(-((starts - ends) // self.most_windows), 0)
        starts = np.repeat(starts, n_pieces) + self.most_windows * arrays.concat_ranges(
            0, n_pieces
        )
        counts = np.minimum(np.repeat(ends, n_pieces) - starts, self.most_windows)
        return starts, counts, arrays.mix64(np.repeat(anchors, n_pieces))

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimizer: the minimum hash of its ``anchor_bytes``-byte substrings."""
        words = arrays.sliding_uint64(data).copy()
        hashes = np.zeros(len(data) - self.anchor_bytes + 1, np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            hashes += words[offset : offset + len(hashes)]
            hashes *= arrays.GOLDEN_GAMMA
            hashes ^= hashes >> 32
        width = 1
        while width < self.most_windows:
            step = min(width, self.most_windows - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes

    def _pieces(
        self, block: _TextBlock, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        (width,) = self.piece["text"].shape
        texts = sliding_window_view(np.pad(block.data, (0, width)), width)[starts]
        texts *= np.arange(width) < (counts + self.window - 1)[:, None]
        return build_records(
            self.piece, starts, counts, block.number, block.id_at(starts), 0, texts
        )


def _build_match_records(
    pieces: np.ndarray, ref_offsets: ArrayLike = _FOUND
) -> np.ndarray:
    return build_records(
        _MATCH_DTYPE, pieces["start"], pieces["count"], pieces["block"], ref_offsets
    )


def _first_occurrence_indices(pieces: np.ndarray) -> np.ndarray:
    """Return, for each piece, the index of the first piece with identical bytes."""
    contents = np.hstack(
        [pieces["text"], pieces["count"].copy().view(np.uint8).reshape(-1, 4)]
    )
    contents = contents.view(f"S{contents.shape[1]}").ravel()
    _, first_idx, inverse = np.unique(contents, return_index=True, return_inverse=True)
    return first_idx[inverse]


def _split_originals_and_duplicates(
    pieces: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Split pieces by whether an identical piece occurs in an earlier document.

    The sort is a total order, so a retried task emits the same records regardless of packet order.
    """
    pieces = pieces.take(
        np.lexsort([pieces["start"], pieces["block"], pieces["doc_id"]])
    )
    is_duplicate = (
        pieces["doc_id"][_first_occurrence_indices(pieces)] < pieces["doc_id"]
    )
    return pieces[~is_duplicate], pieces[is_duplicate]


def _iter_batches(records: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(records), _PIECES_PER_BATCH):
        yield records[start : start + _PIECES_PER_BATCH]


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by the given ranges, which may overlap."""
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))
