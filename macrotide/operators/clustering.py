"""k-means clustering from a given initial assignment, implemented as iterative Spark aggregations.

MLlib's DataFrame estimator initializes by sampling, which depends on how the rows are partitioned.
Explicit initial centroids make the result reproducible and never worse than the initial assignment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import derive_columns, alias_columns

Centroids = dict[int, tuple[float, ...]]

# Round centroids so that floating-point summation order cannot change a point's assignment.
_CENTROID_DECIMALS = 10
_SAME_POINT_TOLERANCE = 1e-16


def k_means(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    initial: Column,
    tolerance: float = 0.01,
    max_steps: int = 300,
) -> tuple[DataFrame, Centroids]:
    """Refine the ``initial`` cluster assignment (ids 0 to ``k - 1``) with Lloyd's algorithm.

    Converges once an iteration would reassign at most a ``tolerance`` fraction of the points. An empty cluster is
    reseeded with the point farthest from all centroids. Each iteration scans ``points`` once and collects ``k`` rows.

    Returns:
        The points with their ``cluster`` and ``distance`` to its centroid, and the centroids.

    Raises:
        RuntimeError: If the reassigned fraction still exceeds ``tolerance`` after ``max_steps`` iterations.
    """
    assignment = initial
    centroids, _ = _lloyd_step(points, features, assignment, assignment)
    for _ in range(max_steps):
        if not centroids:
            break
        seeds = _reseed_empty_clusters(points, features, centroids, k)
        next_assignment = _nearest_cluster(features, seeds)
        next_centroids, reassigned_fraction = _lloyd_step(
            points, features, assignment, next_assignment
        )
        if len(seeds) == len(centroids) and reassigned_fraction <= tolerance:
            break
        assignment, centroids = next_assignment, next_centroids
    else:
        raise RuntimeError(f"k-means has not converged after {max_steps} steps")

    clustered = derive_columns(points, cluster=assignment.cast("int"))
    assigned_sq_dists = [
        F.when(F.col("cluster") == cluster, sq_dist)
        for cluster, sq_dist in _squared_distances(features, centroids).items()
    ]
    return (
        derive_columns(
            clustered, distance=F.sqrt(F.coalesce(*assigned_sq_dists, F.lit(0.0)))
        ),
        centroids,
    )


def _lloyd_step(
    points: DataFrame,
    features: Sequence[str],
    old_assignment: Column,
    new_assignment: Column,
) -> tuple[Centroids, float]:
    """Return the centroids of ``new_assignment`` and the fraction of points reassigned from ``old_assignment``."""
    cluster_stats = (
        points.select(
            *features, *alias_columns(_before=old_assignment, _after=new_assignment)
        )
        .groupBy("_after")
        .agg(
            *alias_columns(
                size="count(*)",
                moved="count_if(_before <> _after)",
                mean=F.array(*map(F.avg, features)),
            )
        )
        .collect()
    )
    centroids = {
        row["_after"]: tuple(round(value, _CENTROID_DECIMALS) for value in row["mean"])
        for row in cluster_stats
    }
    n_points = sum(row["size"] for row in cluster_stats)
    return dict(sorted(centroids.items())), sum(
        row["moved"] for row in cluster_stats
    ) / max(n_points, 1)


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centroids: Centroids, k: int
) -> Centroids:
    """Return the centroids plus a new seed for each empty cluster, as long as distinct points remain."""
    seeds = dict(centroids)
    for cluster in sorted(set(range(k)) - set(centroids)):
        min_sq_dist = F.array_min(
            F.array(*_squared_distances(features, seeds).values())
        )
        farthest = points.agg(F.max(F.struct(min_sq_dist, *features))).first()[0]
        if farthest[0] <= _SAME_POINT_TOLERANCE:
            break
        seeds[cluster] = tuple(farthest[1:])
    return seeds


def _nearest_cluster(features: Sequence[str], centroids: Centroids) -> Column:
    candidates = (
        F.struct(sq_dist, F.lit(cluster))
        for cluster, sq_dist in _squared_distances(features, centroids).items()
    )
    return F.array_min(F.array(*candidates))["col2"]


def _squared_distances(
    features: Sequence[str], centroids: Centroids
) -> dict[int, Column]:
    def squared_diff_exprs(centroid: tuple[float, ...]) -> list[str]:
        return [
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(features, centroid, strict=True)
        ]

    return {
        cluster: F.expr(" + ".join(squared_diff_exprs(centroid)))
        for cluster, centroid in centroids.items()
    }
