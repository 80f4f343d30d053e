import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from airside.llm import queries
from airside.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    read_ranks,
    build_sentencepiece_model,
)
from airside.llm.corpus import resolve_tokenizer_path
from tests.llm.texts import prose

RANKS_PATH = resolve_tokenizer_path(queries.BYTE_BPE_RANKS)
RANKS = read_ranks(RANKS_PATH)
TIKTOKEN = tiktoken.Encoding(
    "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
ENCODER = ByteBpe(build_sentencepiece_model(RANKS))
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(st.text() | st.text("ab '\n1s.é"))
@example("\u0558's")
@example("a" * 999 + " " * 500 + "\n")
def test_encoding_matches_tiktoken_and_round_trips(text):
    ids = ENCODER.encode(pa.array([text]))
    assert ids.to_pylist() == [TIKTOKEN.encode_ordinary(text)]
    assert ENCODER.decode(ids).to_pylist() == [text.encode()]


def test_pre_tokenization_matches_tiktoken_for_every_code_point():
    # Each merge pairs a letter, digit or punctuation mark with any following byte, so the token
    # ids reveal the pre-token boundaries.
    merges = [prefix + byte for prefix in (b"a", b"1", b"!") for byte in BYTE_RANKS]
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(merges, 256)}
    chars = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    texts = [
        f"{prefix}{prefix.join(chars[i::99])}" for prefix in "a1!" for i in range(99)
    ]
    oracle = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for text, ids in zip(
        texts, ByteBpe(build_sentencepiece_model(ranks)).encode(pa.array(texts))
    ):
        assert ids.values.equals(pa.array(oracle.encode_ordinary(text), pa.int32()))


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("airside.llm.byte_bpe.CACHED_PIECES", 40)
    encoder = ByteBpe(build_sentencepiece_model(RANKS))
    text = prose("many words", 600)
    assert encoder.encode(pa.array([text])).to_pylist() == [
        TIKTOKEN.encode_ordinary(text)
    ]
    assert len(encoder) <= 40


def test_token_unreachable_by_merges_matches_only_whole_pre_token():
    encoder = ByteBpe(build_sentencepiece_model(BYTE_RANKS | {b"abc": 256}))
    assert encoder.encode(pa.array(["abc", "abcd"])).to_pylist() == [
        [256],
        list(b"abcd"),
    ]


@pytest.mark.parametrize("ranks", [BYTE_RANKS | {b"ab": 300}, {b"a": 0}])
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError):
        build_sentencepiece_model(ranks)
