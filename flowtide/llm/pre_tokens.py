"""Pre-tokenization: splitting texts into the spans within which BPE merges are applied."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from flowtide.llm import arrays

# The split pattern used by public byte-level BPE vocabularies, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE_SPACE = range(4)
_UNASSIGNED_CODE_POINT = 0xFFFF


class PreTokenizer:
    """Splits texts into regex matches, with a vectorized fast path for `SPLIT_PATTERN`.

    The ``regex`` package adopts new Unicode versions earlier than the tokenizers used for model
    serving, whose tables match Arrow's (currently Unicode 16). Letters and numbers that Arrow does
    not yet recognize are therefore treated as unassigned.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN) -> None:
        self._pattern = regex.compile(pattern)
        all_chars = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
        all_chars = all_chars.decode("utf-32-le", "surrogatepass")
        self._classes = np.full(len(all_chars), _OTHER, np.uint8)
        for char_class, class_pattern in {
            _LETTER: r"\p{L}+",
            _NUMBER: r"\p{N}+",
            _WHITE_SPACE: r"\s+",
        }.items():
            for match in regex.finditer(class_pattern, all_chars):
                self._classes[match.start() : match.end()] = char_class

        alphanumeric = np.flatnonzero(np.isin(self._classes, [_LETTER, _NUMBER]))
        unsupported = alphanumeric[
            ~np.asarray(pc.utf8_is_printable(pa.array(map(chr, alphanumeric))))
        ]
        self._classes[unsupported] = _OTHER
        self._stand_ins = dict.fromkeys(unsupported.tolist(), _UNASSIGNED_CODE_POINT)

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's pre-tokens as bytes. A null text yields an empty list."""
        if self._pattern.pattern != SPLIT_PATTERN:
            matches = [self._matches(text or "") for text in texts.to_pylist()]
            return pa.array(matches, pa.list_(pa.binary()))
        data, text_offsets = arrays.flatten_bytes(texts)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        split_offsets = char_offsets[
            self._cuts(code_points, np.searchsorted(char_offsets, text_offsets))
        ]
        pre_tokens = arrays.to_binary_array(data, split_offsets)
        return pa.ListArray.from_arrays(
            np.searchsorted(split_offsets, text_offsets), pre_tokens
        )

    def _matches(self, text: str) -> list[str]:
        matches = self._pattern.finditer(text.translate(self._stand_ins))
        return [text[match.start() : match.end()] for match in matches]

    def _cuts(self, code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return `SPLIT_PATTERN` split offsets: character class changes, with two special cases."""
        classes = self._classes.take(code_points)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_split = is_text_boundary | np.append(arrays.is_run_start(classes), True)

        # Split off the last whitespace before another class; a space joins the next pre-token.
        last_whitespace = np.flatnonzero(
            (classes == _WHITE_SPACE) & is_split[1:] & ~is_text_boundary[1:]
        )
        is_split[last_whitespace] = True
        is_split[last_whitespace + 1] = code_points[last_whitespace] != arrays.SPACE

        # If a pre-token starts with an apostrophe and a contraction suffix, end it after the suffix.
        apostrophes = np.flatnonzero(is_split[:-1] & (code_points == ord("'")))
        text_ends = text_offsets[
            np.searchsorted(text_offsets, apostrophes, side="right")
        ]
        for suffix in _CONTRACTIONS:
            starts = apostrophes[apostrophes + len(suffix) < text_ends]
            for offset, letter in enumerate(suffix, 1):
                starts = starts[code_points[starts + offset] == ord(letter)]
            is_split[starts + 1] = False
            is_split[starts + 1 + len(suffix)] = True
        return np.flatnonzero(is_split)
