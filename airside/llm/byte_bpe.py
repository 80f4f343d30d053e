"""Byte-level BPE using a sentencepiece model built from a rank file.

Each byte maps to one character, and each token to a piece of those characters, scored by its
negative rank. With normalisation off, sentencepiece merges the lowest rank first, leftmost on ties,
which matches byte-level BPE. Decoding maps the pieces' characters back to bytes.
"""

import base64
from array import array
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from airside.functions.names import quoted
from airside.llm.batches import (
    map_text_slices,
    broadcast_with_worker_cache,
    with_struct_fields,
)
from airside.llm.corpus import whole_text

# Pre-tokenizer regex for the rank files: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, which the reference tokenizer for the rank files
# treats as symbols.
NEWER_UNICODE_RANGES = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_PATTERN = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_UNICODE_RANGES
    )
    + "]"
)

# Per-worker token id cache limits: number of pre-tokens, and characters per pre-token.
CACHED_PIECES = 150_000
MAX_CACHED_LENGTH = 32

# Map bytes to U+0100 and above to avoid whitespace and sentencepiece's reserved characters.
_BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialised BPE model that uses token ranks as piece ids."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("The ranks must count from 0 without gaps")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("Every single byte must be a token")
    model = ModelProto()
    for token in sorted(ranks, key=ranks.get):
        model.pieces.add(piece=_token_to_piece(token), score=-ranks[token])
    # sentencepiece requires an unknown token. It is never emitted, as every byte is a token.
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = TrainerSpec.BPE
    model.trainer_spec.unk_id = len(ranks)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe(dict):
    """Codec for a model from :func:`build_sentencepiece_model`. Also caches ids by pre-token."""

    def __init__(self, model: bytes):
        super().__init__()
        self._processor = SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        tokens = [
            piece.translate(_CHARACTER_TO_BYTE).encode("latin-1") for piece in pieces
        ]
        self._tokens = pa.array(tokens, pa.binary())
        self._piece_ids = {piece: [rank] for rank, piece in enumerate(pieces)}

    def __missing__(self, pre_token: str) -> bytes:
        piece = _token_to_piece(pre_token.encode())
        # A pre-token in the vocabulary encodes as one token, even if no merges produce it.
        ids = array(
            "i", self._piece_ids.get(piece) or self._processor.encode(piece)
        ).tobytes()
        if len(pre_token) <= MAX_CACHED_LENGTH:
            if len(self) == CACHED_PIECES:
                # Evict the newest entries, as the earliest pre-tokens tend to be the most frequent.
                for _ in range(CACHED_PIECES // 4):
                    self.popitem()
            self[pre_token] = ids
        return ids

    def encode(self, texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
        """Encode each match of ``pattern`` independently and concatenate the ids per text."""
        compiled = regex.compile(pattern)

        def split(text: str, has_newer_unicode: bool) -> list[str]:
            if not has_newer_unicode:
                return compiled.findall(text)
            masked = regex.sub(
                _NEWER_UNICODE_PATTERN, "\N{REPLACEMENT CHARACTER}", text
            )
            return [
                text[match.start() : match.end()] for match in compiled.finditer(masked)
            ]

        split_texts = map(
            split,
            texts.to_pylist(),
            pc.match_substring_regex(texts, _NEWER_UNICODE_PATTERN).to_pylist(),
        )
        id_buffers = (
            b"".join(map(self.__getitem__, pre_tokens)) for pre_tokens in split_texts
        )
        return pa.array(
            [np.frombuffer(ids, np.int32) for ids in id_buffers], pa.list_(pa.int32())
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
        tokens = self._tokens.take(ids.flatten())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


def broadcast_codec(
    spark: SparkSession, ranks_path: str | Path
) -> Callable[[], ByteBpe]:
    """Broadcast the model for a rank file and return a getter for the worker's cached codec."""
    return broadcast_with_worker_cache(
        spark, ByteBpe, build_sentencepiece_model(read_ranks(ranks_path))
    )


def encode_documents(
    docs: DataFrame,
    ranks_path: str | Path,
    pattern: str = SPLIT_PATTERN,
    decode_as: str | None = None,
) -> DataFrame:
    """Add a ``token_ids`` column. No special tokens are added, and empty text has no ids.

    If ``decode_as`` is set, the ids are decoded to bytes in that column in the same pass.
    """
    get_codec = broadcast_codec(docs.sparkSession, ranks_path)

    def encode_slice(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts, pattern)
        fields = {"token_ids": ids} | (
            {decode_as: get_codec().decode(ids)} if decode_as else {}
        )
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    result_type = "token_ids array<int>" + (
        f", {quoted(decode_as)} binary" if decode_as else ""
    )
    return with_struct_fields(
        docs, map_text_slices(encode_slice, result_type, whole_text())
    )


def decode_documents(encoded_df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may end mid-character.

    A null list, or one containing a null id, decodes to null. Out-of-vocabulary ids raise an error.
    """
    get_codec = broadcast_codec(encoded_df.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(get_codec().decode, batches)

    return encoded_df.withColumn("decoded", decode_batches("token_ids"))


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)
