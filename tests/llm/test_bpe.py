"""Test byte-pair encoding for parity with tiktoken and lossless round trips."""

import base64
import os
import random
import struct
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from flowtide.llm import bpe
from flowtide.llm.bpe import Codec, Vocabulary
from flowtide.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from flowtide.llm.queries import RANK_FILE, bpe_round_trip, load_production_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    ids = encoding.encode_ordinary(text or "")
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def expected() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    return make_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@pytest.fixture(scope="module")
def codec() -> Codec:
    return Codec(load_production_vocabulary())


def test_query_matches_tiktoken(spark, odd_dir, expected):
    rows = []
    for doc_id, text in sorted(read_document_texts(odd_dir).items()):
        ids = pack_token_ids(expected, text)
        text_bytes = (text or "").encode()
        rows.append(
            (
                doc_id,
                len(ids) // 4,
                sha256(ids).hexdigest(),
                sha256(text_bytes).hexdigest(),
            )
        )
    assert collect_sorted_rows(bpe_round_trip(spark, odd_dir)) == rows


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text("ab'stl \n\x1c\x85▁Ā1é", max_size=60), max_size=4))
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, expected, texts):
    result = codec.round_trip(pa.array(texts, pa.string())).to_pylist()
    assert result == [
        {"ids": pack_token_ids(expected, text), "decoded": text.encode()}
        for text in texts
    ]


def test_encoding_matches_tiktoken_for_all_tokens_and_code_points(codec, expected):
    texts = [token.decode(errors="ignore") for token in expected.token_byte_values()]
    characters = list(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    texts += ["'s ".join(characters[i : i + 64]) for i in range(0, len(characters), 63)]
    encoded = zip(texts, codec.encode(pa.array(texts)).to_pylist(), strict=True)
    assert [
        text[0] for text, ids in encoded if ids != pack_token_ids(expected, text)
    ] == []


def test_pre_tokenizer_matches_regex_on_short_texts():
    texts = [
        "".join(text)
        for size in range(6)
        for text in product("'sle \n1é!", repeat=size)
    ]
    texts += [f"we'{a}{b}{c}" for a, b, c in product("strevmldS", repeat=3)]
    actual = (
        PreTokenizer().split(pa.array(texts)).cast(pa.list_(pa.string())).to_pylist()
    )
    matches = map(regex.compile(SPLIT_PATTERN).findall, texts)
    assert [
        pair for pair in zip(actual, matches, strict=True) if pair[0] != pair[1]
    ] == []


def test_supports_custom_split_pattern():
    pattern = r"\p{N}{1,2}|\p{L}+|[^\p{L}\p{N}]"
    ranks = BYTE_RANKS | {b"11": 256, b"a\xf0": 257}
    texts = [None, "", "2111 a1", "a\U00020000 a\U000323b0"]
    encoded = Codec(Vocabulary.from_ranks(ranks, pattern)).encode(pa.array(texts))
    assert encoded.to_pylist() == [
        pack_token_ids(make_encoding(ranks, pattern), text) for text in texts
    ]


def test_unicode_code_points_round_trip(codec):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000, 7)]))
    assert codec.round_trip(pa.array([text]))[0]["decoded"].as_py() == text.encode()


@pytest.mark.parametrize("seed", range(5))
def test_arbitrary_ranks_with_gaps_and_unreachable_tokens(seed, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_PRE_TOKENS", 5)
    rng = random.Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)}
    )
    ranks = BYTE_RANKS | dict(
        zip(tokens, rng.sample(range(300, 900), len(tokens)), strict=True)
    )
    codec = Codec(Vocabulary.from_ranks(ranks))
    encoding = make_encoding(ranks)
    for _ in range(200):
        text = "".join(rng.choices("abc ", [5, 5, 5, 1], k=rng.randint(0, 40)))
        result = codec.round_trip(pa.array([text]))[0].as_py()
        assert result == {
            "ids": pack_token_ids(encoding, text),
            "decoded": text.encode(),
        }


def test_handles_edge_case_rows(spark, expected):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> <unk>",
        "ab" * 40_000,
        "many words " * 100_000,
    ]
    rows = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    vocabulary = load_production_vocabulary()
    encoded = bpe.encode(
        with_conflicting_columns(make_documents_df(spark, rows)), vocabulary
    )
    result = bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id", "ids", "4 * n_tokens", "decoded"
    )
    assert collect_sorted_rows(result) == [
        (
            doc_id,
            pack_token_ids(expected, text),
            len(pack_token_ids(expected, text)),
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]


def test_rejects_invalid_vocabularies_and_token_ids(codec):
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.from_ranks({b"a": 0})
    with pytest.raises(ValueError, match="must differ"):
        Vocabulary.from_ranks(BYTE_RANKS | {b"ab": 7})
    with pytest.raises(ValueError, match="id 60000"):
        codec.decode(pa.array([struct.pack("<I", 60_000)]))
