import random
import statistics

import numpy as np
import pytest
from airside.operators.clustering import k_means
from tests.support.compare import as_tuples


@pytest.mark.parametrize(
    ("points", "sizes"),
    [
        ([[0.1, 0.1]] * 20 + [[1.0, 2.0], [2.0, 1.0], [9.0, 9.0]], [1, 1, 1, 20]),
        ([[0.1, 0.7]] * 5 + [[0.7, 0.1]] * 2, [2, 5]),
        ([], []),
    ],
    ids=["mostly_equal", "two_distinct", "none"],
)
def test_k_means_returns_no_empty_clusters(spark, points, sizes):
    points_df = spark.createDataFrame(
        list(enumerate(points)), "id int, point array<double>"
    )
    clustered_df, centroids = k_means(points_df, "id", "point", 4)
    rows = as_tuples(clustered_df.select("cluster_id", "distance"))
    cluster_ids = [cluster for cluster, _ in rows]
    assert (
        sorted(cluster_ids.count(cluster) for cluster in range(len(centroids))) == sizes
    )
    assert all(distance < 1e-9 for _, distance in rows)
