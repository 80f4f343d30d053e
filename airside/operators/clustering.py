"""K-means over array columns, with deterministic initialisation for reproducible clusters."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.names import ColumnOrName, column, columns
from airside.operators.ordering import order_by_columns, with_row_numbers

# K-means has converged once at most this fraction of the points would change cluster.
CONVERGENCE_THRESHOLD = 0.01
MAX_ITERATIONS = 500

Centroids = list[list[float]]


def array_mean(values: ColumnOrName) -> Column:
    """Average the elements of an array."""
    values = column(values)
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)


def k_means(
    points: DataFrame, id_column: str, vector: str, k: int
) -> tuple[DataFrame, Centroids]:
    """Group points into ``k`` non-empty clusters, or one per distinct point if there are fewer.

    Returns the points, with their ``cluster_id`` and ``distance`` to the cluster mean, and the
    cluster means. Initial clusters are equal-sized buckets ordered by each point's mean value, and
    iterations never worsen them. Each iteration is one aggregation that collects only the ``k``
    means to the driver.
    """
    ordered = order_by_columns(
        points.withColumn("_point", column(vector)), array_mean(vector), id_column
    )
    df = ordered.rows
    n_points, width, n_distinct = df.selectExpr(
        "count(*)", "max(size(_point))", "count(DISTINCT _point)"
    ).first()

    centroids = means = []
    if n_points:
        bucket = F.expr(f"{min(k, n_distinct)} * _rank DIV {n_points}")
        initial_df = with_row_numbers(ordered, {"_rank": []}).withColumn(
            "cluster_id", bucket
        )
        centroids, _ = _update_centroids(
            initial_df.withColumn("_before", F.col("cluster_id")), width
        )
        centroids, means = _run_lloyd_iterations(
            df, width, centroids, max_moves=int(CONVERGENCE_THRESHOLD * n_points)
        )

    clustered = _with_distances(_assign_clusters(df, centroids, "cluster_id"), means)
    distance = F.expr("sqrt(_distances[cluster_id]) AS distance")
    return clustered.select(*columns(points.columns), "cluster_id", distance), means


def _run_lloyd_iterations(
    df: DataFrame, width: int, centroids: Centroids, max_moves: int
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm and return the assignment centroids and the resulting cluster means."""
    previous = None
    for _ in range(MAX_ITERATIONS):
        assigned = _assign_clusters(
            _assign_clusters(df, previous or centroids, "_before"),
            centroids,
            "cluster_id",
        )
        means, moves = _update_centroids(assigned, width)
        if previous and moves <= max_moves:
            return previous, centroids
        previous = centroids if len(means) == len(centroids) else None
        while len(means) < len(centroids):
            means.append(_find_farthest_point(df, means))
        centroids = means
    raise RuntimeError(f"The clusters did not settle in {MAX_ITERATIONS} steps")


def _update_centroids(assigned: DataFrame, width: int) -> tuple[Centroids, int]:
    """Return the means of the non-empty clusters and the number of points that changed cluster."""
    # Round to remove floating-point differences caused by summation order.
    mean = ", ".join(f"round(avg(_point[{index}]), 12)" for index in range(width))
    clusters = (
        assigned.groupBy("cluster_id")
        .agg(
            F.expr(f"array({mean}) AS mean"),
            F.expr("count_if(cluster_id != _before) AS moves"),
        )
        .collect()
    )
    return [row.mean for row in sorted(clusters)], sum(row.moves for row in clusters)


def _find_farthest_point(df: DataFrame, centroids: Centroids) -> list[float]:
    farthest = "max_by(_point, struct(array_min(_distances), _point))"
    return _with_distances(df, centroids).selectExpr(farthest).first()[0]


def _assign_clusters(
    df: DataFrame, centroids: Centroids, output_column: str
) -> DataFrame:
    nearest = F.expr("int(array_position(_distances, array_min(_distances))) - 1")
    return _with_distances(df, centroids).withColumn(output_column, nearest)


def _with_distances(df: DataFrame, centroids: Centroids) -> DataFrame:
    squared = "aggregate(zip_with(_point, centre, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d)"
    literal = f"from_json('{json.dumps(centroids)}', 'array<array<double>>')"
    return df.withColumn(
        "_distances", F.expr(f"transform({literal}, centre -> {squared})")
    )
