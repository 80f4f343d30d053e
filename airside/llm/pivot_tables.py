"""Find 64-bit fingerprints within a small Hamming distance, using distances to fixed pivots.

Each fingerprint gets a vector of its Hamming distances to the pivots. By the triangle inequality,
the difference between two vectors in any coordinate is a lower bound on the distance between their
fingerprints. Pairs whose largest difference exceeds the threshold are pruned, and the exact
distance is computed only for the remaining candidates.

The vectors also partition the fingerprints. The pivots lie on walks that flip two bits per step,
and each bit once. Over a step, two fingerprints have the same distance delta unless they differ in
one of its bits. If the steps are split into more groups than the allowed number of differing bits,
a matching pair has equal deltas in at least one whole group, so those deltas serve as a cell key.
Oversized cells are split recursively in the same way, with the steps regrouped, until none remain.
This bounds the cell size without losing any match.
"""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airside.llm.batches import map_group_batches
from airside.llm.forests import spanning_edges
from airside.operators.joins import adaptive_lookup, union_by_name
from airside.storage import materialize

# A cell with more fingerprints than this is split.
TARGET_CELL_ROWS = 512

# Above this Hamming distance, splitting would replicate rows faster than it shrinks the cells.
MAX_SUPPORTED_BITS = 3

NUM_WALKS = 2
STEPS_PER_WALK = 32


def _seeded_permutation(size: int, seed: int) -> list[int]:
    return sorted(
        range(size), key=lambda index: xxh64_intdigest(b"%d/%d" % (index, size), seed)
    )


def _generate_pivot_walk(seed: int) -> list[int]:
    pivots = [xxh64_intdigest(b"start", seed)]
    bits = _seeded_permutation(2 * STEPS_PER_WALK, seed)
    for first_bit, second_bit in zip(bits[::2], bits[1::2]):
        pivots.append(pivots[-1] ^ (1 << first_bit) ^ (1 << second_bit))
    return pivots


PIVOTS = (
    np.array([_generate_pivot_walk(seed) for seed in range(NUM_WALKS)], np.uint64)
    .view(np.int64)
    .ravel()
)


def with_pivot_distances(fingerprints: DataFrame) -> DataFrame:
    """Add the Hamming ``distances`` from each bigint ``fingerprint`` to the ``PIVOTS``."""
    distance_exprs = (
        f"tinyint(bit_count(fingerprint ^ ({pivot}L)))" for pivot in PIVOTS
    )
    return fingerprints.withColumn(
        "distances", F.expr(f"array({', '.join(distance_exprs)})")
    )


def find_hamming_edges(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Return edges (``node``, ``neighbour``) spanning matches within Hamming distance ``max_bits``.

    The nodes are the values of ``fingerprint``, which must be distinct and non-null. A task emits
    fewer edges than it has input fingerprints, regardless of how many pairs match.
    """

    def find_cell_edges(cell, fingerprint, distances):
        left, right = find_candidate_pairs(cell, np.stack(distances), max_bits)
        left = fingerprint[left]
        right = fingerprint[right]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_bits
        return spanning_edges(left[is_match], right[is_match])

    cells = partition_into_cells(
        with_pivot_distances(fingerprints.select("fingerprint")), max_bits
    )
    return map_group_batches(cells, "cell", find_cell_edges, "node", "neighbour")


def partition_into_cells(pivot_distances: DataFrame, max_bits: int) -> DataFrame:
    """Replicate each row under one or more ``cell`` keys so that every matching pair shares one."""
    if not 0 <= max_bits <= MAX_SUPPORTED_BITS:
        raise ValueError(
            f"Fingerprints can be linked at 0 to {MAX_SUPPORTED_BITS} differing bits"
        )
    pending = pivot_distances.withColumn("cell", F.lit(0))
    completed = []
    for depth in count():
        pending = pending.withColumn(
            "cell", F.explode(_subcell_keys(depth, max_bits + 1))
        )
        oversized = materialize(
            pending.groupBy("cell").count().filter(f"count > {TARGET_CELL_ROWS}"),
            "crowded",
        )
        if oversized.isEmpty():
            return union_by_name(*completed, pending)
        with_counts = materialize(
            adaptive_lookup(pending, oversized, ["cell"], "fingerprint"), "cells"
        )
        completed.append(with_counts.filter("count IS NULL").drop("count"))
        pending = with_counts.filter("count IS NOT NULL").drop("count")


def find_candidate_pairs(
    cells: np.ndarray, distances: np.ndarray, max_bits: int
) -> np.ndarray:
    """Return indices of same-cell pairs whose pivot distances all differ by at most ``max_bits``.

    Each cell is swept in order of the first pivot distance, so only nearby rows are compared.
    """
    order = np.lexsort((distances[:, 0], cells))
    cells, distances = cells[order], distances[order]
    active = np.arange(len(order))
    pairs = [np.empty((2, 0), np.int64)]
    for offset in count(1):
        active = active[active + offset < len(order)]
        is_close = distances[active + offset, 0] - distances[active, 0] <= max_bits
        active = active[is_close & (cells[active + offset] == cells[active])]
        if not len(active):
            return order[np.hstack(pairs)]
        candidates = active[
            np.abs(distances[active + offset] - distances[active]).max(axis=1)
            <= max_bits
        ]
        pairs.append(np.stack([candidates, candidates + offset]))


def _subcell_keys(depth: int, n_groups: int) -> Column:
    """Build one subcell key per group of steps by hashing the row's cell and distance deltas."""
    walk_start = depth % NUM_WALKS * (STEPS_PER_WALK + 1)
    steps = [walk_start + step for step in _seeded_permutation(STEPS_PER_WALK, depth)]
    deltas = [f"distances[{step + 1}] - distances[{step}]" for step in steps]
    keys = (
        f"xxhash64(cell, {i}, {', '.join(deltas[i::n_groups])})"
        for i in range(n_groups)
    )
    return F.expr(f"array({', '.join(keys)})")
