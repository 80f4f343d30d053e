import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airside.llm import queries, token_files, word_bpe
from airside.llm.corpus import resolve_tokenizer_path
from airside.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tests.llm.texts import prose

TOKENIZER_JSON = resolve_tokenizer_path(queries.WORD_BPE).read_text(encoding="utf-8")
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = word_bpe.load_encoder(TOKENIZER_JSON)
TEXT_FRAGMENTS = "ab The É ß × J 's ' . ,) 12 <|endoftext|> <|ENDOFTEXT|> Σ İ".split()
TEXT_FRAGMENTS += list(" \n\x1c\xa0\u030c")
RNG = np.random.default_rng(0)


def plain_ids(text):
    return TOKENIZER.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "ids",
    [
        [0],
        [MAX_ID, 0, MAX_ID],
        [7] * 100_000,
        *(RNG.integers(0, 50_000, size) for size in (2, 399, 400, 401, 801)),
        RNG.integers(0, 2, 300_000),
        RNG.zipf(1.3, 1_000_000) % 50_000,
        RNG.permutation(MAX_ID + 1),
    ],
    ids=lambda ids: str(len(ids)),
)
def test_block_encoding_round_trips(ids):
    assert np.array_equal(decode_block(encode_block(np.array(ids))), ids)


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(encode_block(np.array(ids))) / len(ids)

    skewed_ids = RNG.choice(4096, 200_000, p=[0.9, *[0.1 / 4095] * 4095])
    first_order_ids = np.arange(200_000) % 251
    # In this cycle, each id has many successors, but each pair of ids has only one.
    cycle = [step * i % 31 for step in range(1, 30) for i in range(31)]
    second_order_ids = cycle * 222
    assert bits_per_id(skewed_ids) < 2.2 and bits_per_id(first_order_ids) < 0.6
    assert bits_per_id(second_order_ids) < 0.6


def test_detects_corrupt_blocks():
    # Simulate corruption with truncation and single-bit flips.
    block = encode_block(np.arange(50))
    flipped = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [b"", block[:-4], *flipped]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


@pytest.mark.parametrize("ids", [[], [-1], [MAX_ID + 1]])
def test_rejects_empty_or_out_of_range_ids(ids):
    with pytest.raises(ValueError):
        encode_block(np.array(ids))


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=4
    )
)
@example(["", " ", ""])
@example([" ".join(f"a{chr(code)} {chr(code)}." for code in range(0x80, 0x180))])
def test_cached_word_encoding_matches_full_text_encoding(texts):
    assert isinstance(ENCODER, word_bpe.WordEncoder)
    encoded = ENCODER.encode(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == list(map(plain_ids, texts))


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(word_bpe, "MEMO_BYTES", 500)
    for text in map(prose, range(5)):
        assert ENCODER.encode(pa.array([text])).to_pylist() == [plain_ids(text)]


def test_whitespace_preserving_tokenizer_encodes_full_text(spark, frame, tmp_path):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    output_dir = str(tmp_path / "tokens")
    token_files.write_token_files(
        frame([(1, "Two  words.\n")]), output_dir, tokenizer_path, end_id=50256
    )
    ids = np.frombuffer(
        token_files.read_token_files(spark, output_dir).first().packed_ids, "<u4"
    )
    assert ids.tolist() == [
        *Tokenizer.from_file(str(tokenizer_path)).encode("Two  words.\n").ids,
        50256,
    ]
