"""Fingerprint texts with content-defined chunking and measure containment between them.

A rolling gear hash determines chunk boundaries, so an edit changes only nearby chunks. Chunking is
normalised: a boundary is less likely before the target chunk size and more likely after it
(Xia et al., "FastCDC", 2016). A fingerprint lists a text's distinct chunks in ascending order,
each as 16 hex digits: a 52-bit digest followed by the chunk length in bytes.
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from airside.llm.batches import map_texts, with_struct_fields
from airside.llm.corpus import whole_text

# The target chunk size is 2 ** SIZE_BITS bytes. Chunks range from a quarter to eight times that.
SIZE_BITS = 5

_LENGTH_BITS = 12
_LENGTH_MASK = (1 << _LENGTH_BITS) - 1
_GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)


def find_chunk_boundaries(data: bytes, size_bits: int = SIZE_BITS) -> list[int]:
    """Return the end offset of each chunk in ``data``."""
    # The rolling hash h = 2 * h + gear[byte] depends only on the last 16 bytes. Doubling the span
    # four times computes it for all positions at once.
    hashes = _GEAR_TABLE[np.frombuffer(data, np.uint8)]
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << span
    strict_matches = (hashes < 1 << (16 - size_bits - 1)).tobytes()
    lenient_matches = (hashes < 1 << (16 - size_bits + 1)).tobytes()

    target_size = 1 << size_bits
    min_size = target_size // 4
    max_size = target_size * 8
    boundaries, start = [], 0
    while start < len(data):
        start = (
            strict_matches.find(1, start + min_size - 1, start + target_size) + 1
            or lenient_matches.find(1, start + target_size, start + max_size) + 1
            or min(start + max_size, len(data))
        )
        boundaries.append(start)
    return boundaries


def with_fingerprints(docs: DataFrame, size_bits: int = SIZE_BITS) -> DataFrame:
    """Add a deterministic ``fingerprint`` of each text. Empty text has the fingerprint ''."""
    _validate_size_bits(size_bits)
    fingerprint = map_texts(
        lambda text: _to_hex(_hash_chunks(text, size_bits)), "string", whole_text()
    )
    return docs.withColumn("fingerprint", fingerprint)


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the length-weighted fraction of the ``query`` fingerprint's chunks in ``reference``.

    Null fingerprints are treated as empty. An empty one scores 1 against another empty one, else 0.
    """
    return map_texts(
        lambda query_hex, ref_hex: _containment(
            _from_hex(query_hex), _from_hex(ref_hex)
        ),
        "double",
        whole_text(query),
        whole_text(reference),
    )


def compare_texts(
    docs: DataFrame, *other_cols: str, size_bits: int = SIZE_BITS
) -> DataFrame:
    """Fingerprint ``text`` and other text columns of the same row, such as later versions.

    Adds ``fingerprint`` and, for each other column, ``<name>_fingerprint`` and ``near_<name>``, the
    :func:`containment` of ``text`` in that column.
    """
    _validate_size_bits(size_bits)

    def compare(text: str, *other_texts: str) -> tuple:
        chunks = _hash_chunks(text, size_bits)
        fields = [_to_hex(chunks)]
        for other_text in other_texts:
            other_chunks = _hash_chunks(other_text, size_bits)
            fields += [_to_hex(other_chunks), _containment(chunks, other_chunks)]
        return tuple(fields)

    result_type = "fingerprint string" + "".join(
        f", `{name}_fingerprint` string, `near_{name}` double" for name in other_cols
    )
    return with_struct_fields(
        docs, map_texts(compare, result_type, *map(whole_text, ["text", *other_cols]))
    )


def _hash_chunks(text: str, size_bits: int) -> np.ndarray:
    data = text.encode()
    boundaries = [0, *find_chunk_boundaries(data, size_bits)]
    digests = [
        xxh3_64_intdigest(data[start:end]) for start, end in pairwise(boundaries)
    ]
    lengths = np.diff(np.array(boundaries, np.uint64))
    return np.unique(np.array(digests, np.uint64) << _LENGTH_BITS | lengths)


def _containment(query_chunks: np.ndarray, ref_chunks: np.ndarray) -> float:
    if not len(query_chunks):
        return float(not len(ref_chunks))
    shared_chunks = np.intersect1d(query_chunks, ref_chunks, assume_unique=True)
    return float(
        (shared_chunks & _LENGTH_MASK).sum() / (query_chunks & _LENGTH_MASK).sum()
    )


def _to_hex(chunks: np.ndarray) -> str:
    return chunks.astype(">u8").tobytes().hex()


def _from_hex(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8")


def _validate_size_bits(size_bits: int) -> None:
    if not 3 <= size_bits <= 8:
        raise ValueError("size_bits must be from 3 to 8")
