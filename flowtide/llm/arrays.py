"""NumPy views of the Arrow string arrays passed to tasks. Nulls are treated as empty strings."""

import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the text. This size keeps them in CPU cache.
SLICE_BYTES = 1 << 17

SPACE = ord(" ")

# Unicode general category prefixes: letters and marks; punctuation and symbols.
LETTERS, SIGNS = "LM", "PS"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_batches(
    batches: Iterable[pa.Array], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split text batches at row boundaries into slices of roughly ``target_bytes``."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(pc.binary_length(batch).fill_null(0).to_numpy() + 1)
        split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def flatten_code_points(
    texts: pa.Array, categories: str = LETTERS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of all texts and their boundary offsets.

    Characters outside the Unicode ``categories`` are replaced with spaces, and each text is padded
    with a space on both sides.
    """
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    translation_table = np.zeros(distinct_code_points[-1] + 1, np.uint32)
    translation_table[distinct_code_points] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else SPACE
        for char in map(chr, distinct_code_points)
    ]
    return translation_table[code_points], lengths_to_offsets(
        [len(text) for text in padded]
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of True in ``mask``, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; several times faster than `numpy.unique` for hashes."""
    values = np.sort(values)
    return values[is_run_start(values)]


def lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` found in ``sorted_values``, and their indices in that array."""
    indices = np.searchsorted(sorted_values, keys)
    found = (
        sorted_values.take(indices, mode="clip") == keys
        if len(sorted_values)
        else np.zeros(len(keys), bool)
    )
    return found, indices[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span of bytes to 64 bits, eight bytes at a time."""
    n_chunks = (ends - starts + 7) // 8
    chunk_offsets = np.repeat(starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
    remaining_bytes = (np.repeat(ends, n_chunks) - chunk_offsets).astype(np.uint64)
    chunks = sliding_uint64(data)[chunk_offsets] << 8 * (
        8 - np.minimum(remaining_bytes, 8)
    )
    return np.add.reduceat(
        mix64(mix64(chunks) + remaining_bytes), lengths_to_offsets(n_chunks)[:-1]
    )
