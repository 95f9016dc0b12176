"""Deterministic k-means whose result is independent of partitioning.

MLlib initializes from a random sample of each partition, so the same rows in a different file layout produce different
clusters. This implementation initializes from equal-sized groups in a given sort order and sums in fixed-point
arithmetic. Each iteration is a single aggregation that returns one row per cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count,
    expr,
    lit,
    rint,
    struct,
    when,
)

from fleetpulse.functions.exact import wide
from fleetpulse.plans.positions import with_row_numbers

Point = tuple[float, ...]

# Fixed-point scale: coordinates are summed as integers with nine decimal places of precision.
_SCALE = 10**9


def kmeans(
    rows: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    order_by: Sequence[str],
    tol: float = 0.005,
) -> DataFrame:
    """Add `cluster` and its centroid, the array `centre`. Produces `k` clusters unless there are fewer distinct points.

    Clusters are initialized as `k` equal-sized groups sorted by `order_by`, so the result is never worse than that
    split. Iteration stops once the relative decrease in the sum of squared distances is at most `tol`.
    """
    points = with_row_numbers(rows, *order_by)
    group_size, remainder = divmod(points.count(), k)
    boundaries = [group_size * group + min(group, remainder) for group in range(1, k)]
    initial_cluster = sum(
        ((F.col("position") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    centroids, _ = _compute_centroids(points, feature_cols, initial_cluster, lit(0.0))
    previous_cost = None
    while centroids:
        distances = _squared_distances(feature_cols, centroids)
        means, cost = _compute_centroids(
            points, feature_cols, _nearest_cluster(distances), array_min(distances)
        )
        farthest_point = (
            _find_farthest_point(points, feature_cols, means)
            if len(means) < k
            else None
        )
        converged = (
            previous_cost is not None and previous_cost - cost <= tol * previous_cost
        )
        if farthest_point is None and converged:
            break
        centroids, previous_cost = (
            means + [farthest_point] if farthest_point else means
        ), cost
    centroids = centroids or [(0.0,) * len(feature_cols)]
    centroid_array = array(*(array(*map(lit, centroid)) for centroid in centroids))
    clustered = points.drop("position").withColumn(
        "cluster", _nearest_cluster(_squared_distances(feature_cols, centroids))
    )
    return clustered.withColumn("centre", centroid_array[F.col("cluster")])


def _squared_distances(
    feature_cols: Sequence[str], centroids: Sequence[Point]
) -> Column:
    """Return an array of the squared Euclidean distances to each centroid."""
    exprs = (
        " + ".join(
            f"pow(`{col}` - {coord!r}D, 2)"
            for col, coord in zip(feature_cols, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(exprs)})")


def _nearest_cluster(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _compute_centroids(
    points: DataFrame, feature_cols: Sequence[str], cluster: Column, distance: Column
) -> tuple[list[Point], float]:
    """Return the distinct centroids of the non-empty clusters and the sum of `distance`."""

    def fixed_point_sum(value: Column) -> Column:
        return F.sum(wide(rint(value * _SCALE).cast("bigint"))).cast("double") / _SCALE

    def mean(col: str) -> Column:
        return when(F.min(col) == F.max(col), F.min(col)).otherwise(
            fixed_point_sum(F.col(col)) / count("*")
        )

    clusters = sorted(
        points.groupBy(cluster.alias("cluster"))
        .agg(fixed_point_sum(distance), *map(mean, feature_cols))
        .collect()
    )
    return list(dict.fromkeys(tuple(row[2:]) for row in clusters)), sum(
        row[1] for row in clusters
    )


def _find_farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centroids: Sequence[Point]
) -> Point | None:
    """Return the point farthest from its nearest centroid, to reseed an empty cluster. None if all distances are 0."""
    distance, *point = points.agg(
        F.max(
            struct(
                array_min(_squared_distances(feature_cols, centroids)), *feature_cols
            )
        )
    ).first()[0]
    return tuple(point) if distance > 0 else None
