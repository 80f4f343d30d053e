"""Connected components by alternating large-star and small-star steps.

Both steps reconnect edges to smaller nodes without changing connectivity or adding edges. After a
logarithmic number of iterations, every component is a star around its smallest node (Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014). Adjacency lists are never collected:
each node's minimum neighbour is aggregated and attached with a salted join, so a component can be
arbitrarily large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.operators.joins import with_group_stats
from airside.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in an edge list (``node``, ``neighbour``) with its ``component``.

    The label is the component's smallest node. A self-loop only adds its node to the output.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    distinct_edges = materialize(oriented_edges.distinct(), "edges")
    current_edges = distinct_edges.filter("node != neighbour")
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)), "edges")
    self_loops = distinct_edges.selectExpr("neighbour AS node", "neighbour")
    return (
        current_edges.union(self_loops)
        .groupBy("node")
        .agg(F.min("neighbour").alias("component"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        _with_min_neighbour(_symmetrise_edges(edges))
        .filter("neighbour > node")
        .select(
            F.col("neighbour").alias("node"),
            F.least("node", "smallest").alias("neighbour"),
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    reconnected = _with_min_neighbour(edges).selectExpr(
        "if(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
    )
    return reconnected.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    nodes = _symmetrise_edges(edges).groupBy("node")
    node_flags = nodes.agg(F.expr("count(*) > 1 AND min(neighbour) < node AS is_inner"))
    return node_flags.filter("is_inner").count() == 0


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_stats(
        edges, ["node"], {"smallest": F.min("neighbour")}, "neighbour"
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    )
