"""Byte-level byte-pair encoding using a SentencePiece model built directly from token ranks.

SentencePiece merges the highest-scoring adjacent pair first, taking the leftmost on ties. With
each byte mapped to one character, each token scored by its negated rank and normalisation
disabled, it reproduces the merges of the rank file exactly. No training is involved.

Token ids are returned as one binary value per text, packed as little-endian unsigned 32-bit
integers, the format that training jobs memory-map.
"""

import base64
import codecs
import struct
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, make_valid_utf8

from flowtide.llm import arrays
from flowtide.llm.broadcasting import make_model_udf
from flowtide.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer

# Scores are 32-bit floats, which are exact up to this rank. This also bounds the broadcast size.
MAX_RANK = 1 << 24

# Byte b maps to the character U+0100 + b; SentencePiece treats none of these specially.
_BYTE_TO_CHAR = "".join(map(chr, range(0x100, 0x200)))
_CACHED_PRE_TOKENS = 200_000
_MAX_CACHED_LENGTH = 64

# Pre-tokens are deduplicated within each slice of this size before lookup.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A serialised SentencePiece model, the token id of each piece, and the pre-tokenizer."""

    model: bytes
    ids: np.ndarray
    splitter: PreTokenizer

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a local file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build the model from token ranks. A token's rank is also its id; ranks may have gaps."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if len({rank for rank in ranks.values() if 0 <= rank <= MAX_RANK}) < len(ranks):
            raise ValueError(f"ranks must differ and lie from 0 to {MAX_RANK}")
        tokens = sorted(filter(None, ranks), key=ranks.get)
        model = _serialize_model_proto(
            {_token_to_piece(token): -ranks[token] for token in tokens}
        )
        return cls(
            model,
            np.array([ranks[token] for token in tokens], "<u4"),
            PreTokenizer(pattern),
        )


class Codec:
    """Per-task encoder and decoder with a bounded pre-token cache."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.model
        )
        self._splitter = vocabulary.splitter
        self._ids = vocabulary.ids
        # The last entry is a sentinel for all out-of-range ids.
        self._piece_of_id = np.full(self._ids[-1] + 2, -1, np.int32)
        self._piece_of_id[self._ids] = np.arange(len(self._ids))
        pieces = self._processor.id_to_piece(list(range(len(self._ids))))
        char_to_byte = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}
        tokens = [piece.translate(char_to_byte).encode("latin-1") for piece in pieces]
        self._bytes = pa.array(tokens)
        # A pre-token in the vocabulary is encoded as a single token, even if no merges produce it.
        self._whole_tokens = dict(
            zip(tokens, self._ids.view("V4").tolist(), strict=True)
        )
        self._cache = dict(self._whole_tokens)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        pre_tokens = self._splitter.split(texts)
        dict_encoded = pre_tokens.values.dictionary_encode()
        packed = self._packed_ids(np.asarray(dict_encoded.dictionary).tolist())
        data, offsets = arrays.flatten_bytes(packed.take(dict_encoded.indices))
        return arrays.to_binary_array(data, offsets[pre_tokens.offsets.to_numpy()])

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each value's packed token ids to bytes."""
        data, offsets = arrays.flatten_bytes(packed)
        if (offsets % 4).any():
            raise ValueError("packed ids must have four bytes each")
        pieces = self._piece_of_id.take(data.view("<u4"), mode="clip")
        if (pieces < 0).any():
            raise ValueError(
                f"id {data.view('<u4')[pieces < 0][0]} is not in the vocabulary"
            )
        decoded, token_offsets = arrays.flatten_bytes(self._bytes.take(pieces))
        return arrays.to_binary_array(decoded, token_offsets[offsets // 4])

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode the texts and return both the token ids and their decoded bytes."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _packed_ids(self, pre_tokens: list[bytes]) -> pa.Array:
        """Return the packed ids of distinct pre-tokens, running merges only on cache misses."""
        if len(self._cache) > len(self._whole_tokens) + _CACHED_PRE_TOKENS:
            self._cache = dict(self._whole_tokens)
        cache_misses = [
            pre_token for pre_token in pre_tokens if pre_token not in self._cache
        ]
        self._cache.update(
            zip(cache_misses, np.asarray(self._merge(cache_misses)), strict=True)
        )
        packed = pa.array(list(map(self._cache.__getitem__, pre_tokens)), pa.binary())
        for pre_token in cache_misses:
            if len(pre_token) > _MAX_CACHED_LENGTH:
                del self._cache[pre_token]
        return packed

    def _merge(self, pre_tokens: list[bytes]) -> pa.Array:
        """Apply BPE merges to each pre-token with SentencePiece and pack the resulting ids."""
        inputs = list(map(_token_to_piece, pre_tokens))
        merged = self._processor.encode(inputs, num_threads=1) if inputs else []
        pieces = pa.array(merged, pa.list_(pa.int32()))
        ids = self._ids[pieces.values.to_numpy()]
        return arrays.to_binary_array(ids.view(np.uint8), 4 * pieces.offsets.to_numpy())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each row's full ``text``, adding or replacing ``ids`` and ``n_tokens``.

    Null and empty texts yield no tokens. There are no special tokens, so their names are encoded
    as plain text. Invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently.
    """
    ids = _make_codec_udf(docs, vocabulary, Codec.encode, "binary")(
        make_valid_utf8("text")
    )
    return _with_token_count(docs.withColumn("ids", ids))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` to bytes, adding or replacing ``decoded``.

    Null decodes to empty bytes, and unknown ids raise an error.
    """
    decoded = _make_codec_udf(encoded, vocabulary, Codec.decode, "binary")("ids")
    return encoded.withColumn("decoded", decoded)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the columns of `encode` and `decode` in a single pass, so the ids can be verified."""
    round_trip_udf = _make_codec_udf(
        docs, vocabulary, Codec.round_trip, "ids binary, decoded binary"
    )
    encoded = docs.withColumn("ids", round_trip_udf(make_valid_utf8("text")))
    return _with_token_count(
        encoded.withColumns({name: col("ids")[name] for name in ("ids", "decoded")})
    )


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("n_tokens", expr("length(ids) div 4"))


def _make_codec_udf(
    df: DataFrame, vocabulary: Vocabulary, method: Callable, schema: str
) -> Callable:
    """Wrap a `Codec` method in a UDF."""
    return make_model_udf(
        df.sparkSession, lambda: Codec(vocabulary), method, schema, _SLICE_BYTES
    )


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def _serialize_model_proto(scores: Mapping[str, float]) -> bytes:
    """Serialise a ``ModelProto``; field and enum numbers follow SentencePiece's public schema."""
    normal_type, unknown_type, bpe_type = 1, 2, 2
    pieces = [
        _serialize_message({1: piece, 2: float(score), 3: normal_type})
        for piece, score in scores.items()
    ]
    pieces.append(_serialize_message({1: "<unk>", 2: 0.0, 3: unknown_type}))
    # Fields: model type, vocabulary size, id of the unknown piece.
    trainer = _serialize_message({3: bpe_type, 4: len(pieces), 40: len(pieces) - 1})
    # Fields: name, then dummy prefix, whitespace removal and whitespace escaping (all disabled).
    normalizer = _serialize_message({1: "identity", 3: 0, 4: 0, 5: 0})
    return b"".join(_serialize_message({1: p}) for p in pieces) + _serialize_message(
        {2: trainer, 3: normalizer}
    )


def _serialize_message(fields: Mapping[int, int | float | str | bytes]) -> bytes:
    """Serialise numbered fields in the Protocol Buffers wire format."""
    buffer = bytearray()
    for field_number, value in fields.items():
        if isinstance(value, int):
            buffer += _encode_varint(field_number << 3) + _encode_varint(value)
        elif isinstance(value, float):
            buffer += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            buffer += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return bytes(buffer)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
