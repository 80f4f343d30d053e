import random
import uuid
from itertools import combinations

import duckdb
import numpy as np
import pytest

from airside.llm import near_duplicates, queries
from airside.llm.minhash import MinHash
from airside.llm.sql import NEAR_DUPLICATES
from tests.llm.texts import words


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} - {()}


def brute_force(rows, threshold_percent):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets, 2
    ):
        intersection = len(left_shingles & right_shingles)
        union = len(left_shingles) + len(right_shingles) - intersection
        if (
            None not in (left_id, right_id)
            and intersection
            and 100 * intersection >= threshold_percent * union
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(doc_shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, doc_shingles in shingle_sets
    ]


def make_near_duplicates(seed, n_docs, n_words=150):
    """Derive each text from an earlier one by changing up to four words, and assign random ids."""
    rng = random.Random(seed)
    variants = [words(seed, n_words)]
    for i in range(n_docs - 1):
        variants.append(list(rng.choice(variants)))
        for _ in range(rng.randint(0, 4)):
            variants[-1][rng.randrange(n_words)] = f"edit{i}"
    return list(zip(rng.sample(range(10**6), n_docs), map(" ".join, variants)))


def make_empty_trials(members_df, minhash):
    return members_df.selectExpr("bucket AS trial", "doc_id", "component").limit(0)


def make_templated_docs(n_docs):
    """Fill a nine-slot template so that most pairs fall just below the similarity threshold."""
    rng, rows = random.Random(n_docs), []
    for doc_id in range(n_docs):
        tokens = [
            f"w{i}" if i % 30 != 29 else f"v{i}.{rng.randrange(8)}" for i in range(290)
        ]
        rows.append((doc_id, " ".join(tokens)))
    return rows


def test_signature_agreement_estimates_jaccard_similarity():
    minhash, agreement_rates = MinHash(80), []
    for seed in range(300):
        tokens = [f"{seed}-{n}" for n in range(104)]
        left_sig, right_sig = (
            minhash.sketch(" ".join(part))[2] for part in (tokens, tokens[:84])
        )
        agreement_rates.append(
            np.mean(
                np.frombuffer(left_sig, np.uint8) == np.frombuffer(right_sig, np.uint8)
            )
        )
    assert np.mean(agreement_rates) == pytest.approx(0.8, abs=0.005)
    assert np.std(agreement_rates) == pytest.approx(
        (0.8 * 0.2 / minhash.size) ** 0.5, rel=0.15
    )
    assert min(agreement_rates) * minhash.size > minhash.min_agreement
