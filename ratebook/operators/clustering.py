"""k-means clustering with reseeding of empty clusters."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from ratebook.errors import ConvergenceError
from ratebook.functions.wide import array_of

_CONVERGENCE_TOLERANCE = 1e-4


def _squared_distances_sql(column: str, centroids: np.ndarray) -> str:
    """Build SQL for the array of squared distances from the row's vector to each centroid."""
    centroids_sql = ", ".join(
        "ARRAY(" + ", ".join(f"{value!r}D" for value in centroid) + ")"
        for centroid in centroids.tolist()
    )
    squared_diffs_sql = (
        f"ZIP_WITH({column}, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    return f"TRANSFORM(ARRAY({centroids_sql}), centre -> AGGREGATE({squared_diffs_sql}, 0D, (total, gap) -> total + gap))"


def _assign_clusters(
    points: DataFrame, column: str, centroids: np.ndarray
) -> DataFrame:
    with_distances = points.withColumn(
        "gaps", expr(_squared_distances_sql(column, centroids))
    )
    return with_distances.selectExpr(
        "*", "ARRAY_MIN(gaps) AS gap", "INT(ARRAY_POSITION(gaps, gap) - 1) AS cluster"
    )


def k_means(
    points: DataFrame,
    column: str,
    num_clusters: int,
    seed: int = 0,
    max_steps: int = 200,
) -> DataFrame:
    """Cluster the vectors in ``column``, adding a zero-based ``cluster`` and the ``distance`` to its centroid.

    MLlib fits the initial centroids, but may return too few or leave a cluster empty. Further iterations reseed
    empty clusters with the points farthest from their centroids, until none is empty or all points fit exactly.
    Both phases are limited to ``max_steps`` iterations; :class:`ConvergenceError` is raised if the centroids
    have not converged by then.
    ``points`` is read several times, so checkpoint it if it is expensive to compute.
    """
    if points.isEmpty():
        return points.selectExpr("*", "0 AS cluster", "0D AS distance")
    estimator = KMeans(
        k=num_clusters, seed=seed, maxIter=max_steps, tol=_CONVERGENCE_TOLERANCE
    )
    centroids = np.array(
        estimator.fit(
            points.select(array_to_vector(column).alias("features"))
        ).clusterCenters()
    )

    for _ in range(max_steps):
        assigned = _assign_clusters(points, column, centroids)
        summaries = assigned.groupBy("cluster").agg(
            array_of(
                f"AVG({column}[{axis}])" for axis in range(centroids.shape[1])
            ).alias("mean"),
            F.max(struct("gap", column)).alias("worst"),
            (F.min(column) != F.max(column)).alias("is_mixed"),
        )
        cluster_stats = sorted(summaries.collect())
        means = centroids.copy()
        means[[row.cluster for row in cluster_stats]] = [
            row.mean for row in cluster_stats
        ]
        reseed_points = sorted(
            (row.worst for row in cluster_stats if row.is_mixed), reverse=True
        )[: num_clusters - len(cluster_stats)]
        if (
            not reseed_points
            and np.linalg.norm(means - centroids, axis=1).max()
            <= _CONVERGENCE_TOLERANCE
        ):
            break
        centroids = np.array(
            [row.mean for row in cluster_stats]
            + [point[column] for point in reseed_points]
        )
    else:
        raise ConvergenceError(
            f"The cluster centres still moved after {max_steps} steps"
        )

    distance_sql = f"SQRT({_squared_distances_sql(column, means)}[cluster]) AS distance"
    return assigned.selectExpr(*points.columns, "cluster", distance_sql)
