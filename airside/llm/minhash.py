"""Shingling, MinHash signatures, and approximate and exact Jaccard similarity checks."""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# Number of shingles passed through all hash functions at once, sized to fit in the CPU cache.
_SHINGLES_PER_BATCH = 256

# Approximate number of 64-bit words per batch when comparing pairs of bitsets.
_WORDS_PER_BATCH = 1 << 16


class MinHash:
    """MinHash LSH for finding word shingle sets with a Jaccard similarity of at least ``percent``.

    The band count and signature agreement threshold are chosen so that each step has a false
    negative rate of at most ``miss_rate`` for pairs exactly at that similarity.
    """

    def __init__(
        self,
        percent: int = 80,
        shingle_words: int = 5,
        band_rows: int = 6,
        miss_rate: float = 1e-6,
    ):
        if not 50 <= percent <= 99:
            raise ValueError("The similarity must be from 50 to 99 percent")
        self.percent = percent
        self.shingle_words = shingle_words
        self.band_rows = band_rows
        similarity = percent / 100
        self.bands = math.ceil(
            math.log(miss_rate) / math.log1p(-(similarity**band_rows))
        )
        self.size = self.bands * band_rows
        self.min_agreement = _binomial_quantile(self.size, similarity, miss_rate)
        self._factors, self._addends = (
            _generate_hash_constants(self.size, seed)[:, None] for seed in (1, 2)
        )
        self._word_factors = _generate_hash_constants(shingle_words, 3) | 1

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace, and only ASCII letters are lower-cased. A text with
        fewer than ``shingle_words`` words yields one shingle, and a text with no words yields none.
        """
        words = text.encode().lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return word_hashes
        shingle_hashes = np.sort(
            np.correlate(word_hashes, self._word_factors[: len(words)])
        )
        return shingle_hashes[
            np.append(True, shingle_hashes[1:] != shingle_hashes[:-1])
        ]

    def sketch(self, text: str) -> tuple[int, bytes, bytes]:
        """Return the size, digest and MinHash signature of a text's shingle set."""
        shingles = self.shingles(text)
        return len(shingles), xxh3_128_digest(shingles), self.signature(shingles)

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the lowest byte of each hash function's minimum over a shingle set.

        Uses 32-bit multiply-add-shift hashing, a strongly universal family. Byte collisions can
        only add candidate pairs.
        """
        keys = shingles >> 32
        min_hashes = np.full(self.size, np.iinfo(np.uint64).max)
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            hashes = self._factors * keys[start : start + _SHINGLES_PER_BATCH]
            hashes += self._addends
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        return (min_hashes >> 32).astype(np.uint8).tobytes()

    def verified_pairs(
        self,
        signatures: Sequence[bytes],
        candidate_mask: np.ndarray,
        current_band: int = 0,
    ) -> np.ndarray:
        """Return a matrix of pairwise signature match counts, with 0 for pairs that can be skipped.

        A pair is skipped if it is not set in ``candidate_mask``, shares a bucket in a band before
        ``current_band``, or has fewer than ``min_agreement`` matches.
        """
        signature_matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            -1, self.size
        )
        for band in signature_matrix.view(f"V{self.band_rows}").T[:current_band]:
            bucket_ids = np.unique(band, return_inverse=True)[1]
            candidate_mask = candidate_mask & (bucket_ids != bucket_ids[:, None])
        match_counts = np.zeros(candidate_mask.shape, np.int16)
        for i in np.flatnonzero(candidate_mask.any(axis=1)):
            agreement = np.count_nonzero(
                signature_matrix[candidate_mask[i]] == signature_matrix[i], axis=1
            )
            match_counts[i, candidate_mask[i]] = agreement * (
                agreement >= self.min_agreement
            )
        return match_counts

    def links(
        self,
        shingle_sets: Sequence[np.ndarray],
        left_indices: np.ndarray,
        right_indices: np.ndarray,
    ) -> np.ndarray:
        """Return whether each indexed pair's exact Jaccard similarity meets the threshold."""
        sizes = np.array(list(map(len, shingle_sets)))
        intersection_sizes = np.zeros(len(left_indices), np.int64)
        if len(shingle_sets) == 2:
            intersection_sizes += len(np.intersect1d(*shingle_sets, assume_unique=True))
        else:
            bitsets = _to_bitsets(shingle_sets)
            batch_size = 1 + _WORDS_PER_BATCH // bitsets.shape[1]
            for start in range(0, len(left_indices), batch_size):
                batch = slice(start, start + batch_size)
                intersection_sizes[batch] = np.bitwise_count(
                    bitsets[left_indices[batch]] & bitsets[right_indices[batch]]
                ).sum(axis=1)
        return self._is_link(
            intersection_sizes, sizes[left_indices] + sizes[right_indices]
        )

    def _is_link(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        return (intersection_sizes > 0) & (
            100 * intersection_sizes >= self.percent * (size_sums - intersection_sizes)
        )


def _to_bitsets(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per shingle found in multiple sets."""
    shingle_ids = np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]
    is_shared = np.bincount(shingle_ids) > 1
    set_indices = np.arange(len(shingle_sets)).repeat(list(map(len, shingle_sets)))[
        is_shared[shingle_ids]
    ]
    bit_positions = np.cumsum(is_shared, dtype=np.uint64)[shingle_ids][
        is_shared[shingle_ids]
    ]
    bitsets = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(bitsets, (set_indices, bit_positions >> 6), 1 << (bit_positions & 63))
    return bitsets


def _generate_hash_constants(count: int, seed: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(b"%d" % n, seed) for n in range(count)], np.uint64
    )


def _binomial_quantile(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) <= tail_prob`` for a binomial ``X``."""
    pmf = (
        math.exp(
            math.log(math.comb(trials, n))
            + n * math.log(success_prob)
            + (trials - n) * math.log1p(-success_prob)
        )
        for n in range(trials + 1)
    )
    return sum(cumulative_prob <= tail_prob for cumulative_prob in accumulate(pmf))
