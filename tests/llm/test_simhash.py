import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from airside.llm import pivot_tables, queries
from airside.llm.forests import spanning_edges
from airside.llm.pivot_tables import (
    PIVOTS,
    partition_into_cells,
    find_candidate_pairs,
    with_pivot_distances,
)
from airside.llm.simhash import drop_simhash_duplicates, simhash

FINGERPRINT_SCHEMA = pa.schema({"doc_id": pa.int64(), "fingerprint": pa.int64()})


def reference_simhash(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2)) if tokens
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def distances(left, right):
    left, right = (
        np.array([int(n) % 2**64 for n in side], np.uint64) for side in (left, right)
    )
    return np.bitwise_count(left[:, None] ^ right)


def propagate_min_labels(labels, adjacency):
    """Propagate the minimum label along all edges until convergence. Null labels sort last."""
    sorted_labels = sorted(set(labels), key=lambda label: (label is None, label))
    ranks, (src, dst) = np.array(
        list(map(sorted_labels.index, labels)), int
    ), np.nonzero(adjacency)
    while (ranks[src] != ranks[dst]).any():
        np.minimum.at(ranks, src, ranks[dst])
    return [sorted_labels[rank] for rank in ranks]


def brute_force(rows, max_distance):
    ids, fingerprints = zip(*rows)
    return list(
        zip(
            ids,
            fingerprints,
            propagate_min_labels(
                ids, distances(fingerprints, fingerprints) <= max_distance
            ),
        )
    )


def make_similar_fingerprints(seed, count, n_variable_bits):
    """Generate fingerprints that differ in only a few bits, like those of templated documents."""
    rng = random.Random(seed)
    base = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), n_variable_bits)
    flip_masks = (
        sum(rng.getrandbits(1) << bit for bit in variable_bits) for _ in range(count)
    )
    return [(base ^ mask) - 2**63 for mask in flip_masks]


def test_simhash_clears_tied_bits_and_counts_repeated_shingles():
    hash_a, hash_b = (xxh64_intdigest(word, 42) for word in (b"a", b"b"))
    assert simhash("a B", 1) % 2**64 == hash_a & hash_b
    assert simhash("a\x0bB\r\nb", 1) % 2**64 == hash_b


def test_large_cluster_is_partitioned_into_small_cells_with_bounded_replication(frame):
    fingerprints = set(make_similar_fingerprints(5, 60_000, 22))
    cells_df = partition_into_cells(
        with_pivot_distances(frame(enumerate(fingerprints), FINGERPRINT_SCHEMA)), 2
    )
    max_cell_rows, total_rows = (
        cells_df.groupBy("cell").count().selectExpr("max(count)", "sum(count)").first()
    )
    assert max_cell_rows <= pivot_tables.TARGET_CELL_ROWS and total_rows <= 27 * len(
        fingerprints
    )


def test_pivot_filter_keeps_all_matches_and_prunes_most_other_pairs():
    fingerprints = sorted(set(make_similar_fingerprints(6, 1500, 24)))
    pivot_distances = distances(fingerprints, PIVOTS).astype(np.int8)
    candidates = {
        frozenset(pair)
        for pair in find_candidate_pairs(
            np.zeros(len(fingerprints)), pivot_distances, 2
        ).T
    }
    matches = {
        frozenset(pair)
        for pair in np.argwhere(np.triu(distances(fingerprints, fingerprints) <= 2, 1))
    }
    assert (
        matches
        and matches <= candidates
        and len(candidates) < 0.01 * len(fingerprints) ** 2 / 2
    )


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_spanning_edges_link_each_node_to_its_component_minimum(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    adjacency = np.zeros((20, 20), bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    roots = enumerate(propagate_min_labels(range(20), adjacency))
    assert list(zip(*spanning_edges(src, dst))) == [
        (n, root) for n, root in roots if n != root
    ]


def test_deduplication_handles_empty_input(frame):
    assert drop_simhash_duplicates(frame([])).isEmpty()
