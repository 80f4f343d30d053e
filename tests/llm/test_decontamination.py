import random
import re
from itertools import combinations

import numpy as np
import pytest

from airside.llm import queries
from airside.llm.decontamination import (
    SEED_MASKS,
    MAX_MISMATCHES_BY_WINDOW,
    drop_contaminated,
)
from tests.llm.texts import BENCHMARK_SCHEMA, prose, words


def split(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def overlaps(text, benchmark_item):
    """Check for a fuzzy match by brute force over every offset and every 16-word window."""
    doc_words = split(text)
    item_words = split(benchmark_item)
    if len(item_words) < 3 or not doc_words:
        return False
    window_size = min(len(item_words), 16)
    min_matches = (
        window_size - (window_size >= 9) - (window_size >= 12) - (window_size >= 16)
    )
    matches = np.array(doc_words)[:, None] == np.array(item_words)
    diagonals = (
        matches.diagonal(offset)
        for offset in range(1 - len(doc_words), len(item_words))
    )
    return any(
        np.convolve(diagonal, np.ones(16)).max() >= min_matches
        for diagonal in diagonals
    )


@pytest.mark.parametrize(("length", "changes"), MAX_MISMATCHES_BY_WINDOW.items())
def test_seed_masks_cover_every_allowed_mismatch_pattern(length, changes):
    seed_regex = "|".join(mask.replace("0", ".") for mask in SEED_MASKS)
    for mismatches in combinations(range(length), changes):
        assert re.search(
            seed_regex, "".join("0" if i in mismatches else "1" for i in range(length))
        )


def test_empty_benchmark_drops_no_documents(frame):
    assert (
        drop_contaminated(frame([(1, prose(1))]), frame([], BENCHMARK_SCHEMA)).count()
        == 1
    )
