import itertools
import random

from airside.operators.components import connected_components
from tests.support.compare import as_tuples


def test_connected_components_merges_long_chains_and_large_stars_across_partitions(
    spark, many_partitions
):
    chain = [(n, n + 1) for n in range(1500)]
    star = [(n, 2000) for n in range(2001, 3000)]
    pairs = [(n, n + 5000) for n in range(4000, 4050)]
    edges = chain + star + pairs + pairs + [(-1, -1)]
    edges_df = spark.createDataFrame(edges, "node int, neighbour int")
    labels = as_tuples(connected_components(edges_df))
    nodes_by_component = {}
    for node, component in sorted(labels):
        nodes_by_component.setdefault(component, []).append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    expected = [[-1], range(1501), range(2000, 3000), *pairs]
    assert sorted(nodes_by_component.values()) == [list(nodes) for nodes in expected]


def generate_single_edits(word):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {
        head + inserted + tail[n_deleted:]
        for head, tail in splits
        for inserted in ("", *"ab")
        for n_deleted in (0, 1)
    }
