"""K-means on the full dataset, with multiple restarts that share each pass over the data.

Each restart is initialised with k-means++ and refined with Lloyd's algorithm. One pass over the
points updates all restarts, and only their centroids are collected to the driver. The restart with
the lowest total cost is then iterated until the cluster assignments converge.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.folders import materialize
from gaugebook.functions.aggregates import mean

RESTARTS = 20
CONVERGENCE_FRACTION = 0.002

# The best restart is selected once an iteration lowers no restart's cost by more than this fraction.
_COMPARABLE_GAIN = 0.02

Centroids = list[list[float]]


def kmeans(
    points: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    k: int,
    seed: int = 0,
    restarts: int = RESTARTS,
    convergence_fraction: float = CONVERGENCE_FRACTION,
) -> DataFrame:
    """Add a 1-based `cluster_no` and the `distance` to that cluster's centroid.

    Iteration stops when at most `convergence_fraction` of the points would be reassigned. Clusters
    are never empty, so there are fewer than k only if there are fewer than k distinct points.
    """
    points = materialize(points)
    if points.isEmpty():
        return points.withColumns({"cluster_no": F.expr("0L"), "distance": F.lit(0.0)})

    vectors = points.select(
        F.array(*feature_cols).alias("point"),
        F.xxhash64(key_col, F.lit(seed)).alias("id"),
    )
    centroids = _select_best_restart(
        vectors, _init_kmeans_plus_plus(vectors, k, restarts)
    )
    previous_centroids = None
    while True:
        centroids = _add_farthest_centroids(points, feature_cols, centroids, k)
        assignment = _nearest_centroid(feature_cols, centroids)
        is_reassigned = (
            F.lit(True)
            if previous_centroids is None
            else assignment != _nearest_centroid(feature_cols, previous_centroids)
        )
        clusters = sorted(
            points.groupBy(assignment.alias("cluster_no"))
            .agg(
                F.array(*map(mean, feature_cols)).alias("centre"),
                F.count("*").alias("size"),
                F.count_if(is_reassigned).alias("moved"),
            )
            .collect()
        )
        reassigned_fraction = sum(row.moved for row in clusters) / sum(
            row.size for row in clusters
        )
        if reassigned_fraction <= convergence_fraction and len(
            previous_centroids
        ) == len(centroids):
            break
        previous_centroids = centroids if len(clusters) == len(centroids) else None
        centroids = [row.centre for row in clusters]

    # The current centroids are the means of the clusters assigned using the previous centroids.
    squared_distance = F.element_at(
        _squared_distances(feature_cols, centroids), F.col("cluster_no").cast("int")
    )
    clustered = points.withColumn(
        "cluster_no", _nearest_centroid(feature_cols, previous_centroids)
    )
    return clustered.withColumn("distance", F.sqrt(squared_distance))


def _squared_distances(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    def squared_distance_to(centroid: list[float]) -> Column:
        return F.expr(
            " + ".join(
                f"pow({name} - {coord!r}D, 2)"
                for name, coord in zip(feature_cols, centroid)
            )
        )

    return F.array(*map(squared_distance_to, centroids))


def _nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    distances = _squared_distances(feature_cols, centroids)
    return F.array_position(distances, F.array_min(distances))


def _add_farthest_centroids(
    points: DataFrame, feature_cols: Sequence[str], centroids: Centroids, k: int
) -> Centroids:
    """Add the point farthest from all centroids until there are k or every point is a centroid."""
    while len(centroids) < k:
        min_distance = F.array_min(_squared_distances(feature_cols, centroids))
        distance, *point = points.agg(
            F.max(F.array(min_distance, *feature_cols))
        ).first()[0]
        if distance == 0:
            break
        centroids = [*centroids, point]
    return centroids


def _init_kmeans_plus_plus(
    vectors: DataFrame, k: int, restarts: int
) -> list[Centroids]:
    """Sample k centroids per restart, weighted by squared distance to the nearest one chosen so far.

    Weighted sampling selects the point with the highest priority: its weight divided by an
    exponential random variate.
    """
    run_centroids = [[] for _ in range(restarts)]

    def sample_candidate(batch: pa.RecordBatch, run: int) -> dict:
        points = _to_matrix(batch["point"])
        hashes = _to_matrix(batch["draws"])[:, run]
        weights = (
            _squared_distance_matrix(points, run_centroids[run]).min(axis=0)
            if run_centroids[run]
            else 1.0
        )
        priorities = weights / -np.log(((hashes & 2**52 - 1) + 0.5) / 2**52)
        return {"speed": [priorities.max()], "point": [points[priorities.argmax()]]}

    for centroid_index in range(k):
        hashes = F.expr(
            f"transform(sequence(1, {restarts}), run -> xxhash64(id, {centroid_index}, run))"
        )
        hashed_vectors = vectors.withColumn("draws", hashes)
        candidates = _summarise_per_restart(
            hashed_vectors,
            restarts,
            sample_candidate,
            "speed double, point array<double>",
        )
        for run, selected in (
            candidates.groupBy("run").agg(F.max(F.struct("speed", "point"))).collect()
        ):
            run_centroids[run].append(selected.point)
    return run_centroids


def _select_best_restart(
    vectors: DataFrame, run_centroids: list[Centroids]
) -> Centroids:
    """Run Lloyd's algorithm on all restarts and return the centroids with the lowest cost."""
    feature_cols = [f"axis_{dim}" for dim in range(len(run_centroids[0][0]))]
    schema_ddl = ", ".join(
        [
            "cluster long",
            *(f"{name} double" for name in ("size", "cost", *feature_cols)),
        ]
    )

    def compute_partial_sums(batch: pa.RecordBatch, run: int) -> dict:
        points = _to_matrix(batch["point"])
        distances = _squared_distance_matrix(points, run_centroids[run])
        clusters, labels = np.unique(distances.argmin(axis=0), return_inverse=True)
        terms = {"size": np.ones(len(points)), "cost": distances.min(axis=0)}
        terms |= zip(feature_cols, points.T)
        return {"cluster": clusters} | {
            name: np.bincount(labels, terms[name]) for name in terms
        }

    costs = np.full(len(run_centroids), np.inf)
    while True:
        clusters = _summarise_per_restart(
            vectors, len(run_centroids), compute_partial_sums, schema_ddl
        ).groupBy("run", "cluster")
        cluster_totals = sorted(clusters.sum("size", "cost", *feature_cols).collect())
        previous_costs, costs, run_centroids = (
            costs,
            np.zeros(len(run_centroids)),
            [[] for _ in run_centroids],
        )
        for run, _, size, cost, *feature_sums in cluster_totals:
            run_centroids[run].append([total / size for total in feature_sums])
            costs[run] += cost
        if (costs >= (1 - _COMPARABLE_GAIN) * previous_costs).all():
            return sorted(run_centroids[costs.argmin()])
        costs = np.minimum(costs, previous_costs)


def _summarise_per_restart(
    vectors: DataFrame,
    restarts: int,
    summarise: Callable[[pa.RecordBatch, int], dict],
    schema_ddl: str,
) -> DataFrame:
    """Apply `summarise` to each Arrow batch once per restart, adding the restart index as `run`."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for run in range(restarts):
                summary = pa.record_batch(summarise(batch, run))
                yield summary.append_column("run", pa.repeat(run, len(summary)))

    return vectors.mapInArrow(summarise_partition, f"{schema_ddl}, run long")


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _squared_distance_matrix(points: np.ndarray, centroids: Centroids) -> np.ndarray:
    return np.array([((points - centroid) ** 2).sum(axis=1) for centroid in centroids])
