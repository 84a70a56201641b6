"""Clustering series by their seasonal profile."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least
from forecastframe.kernels import kmeans
from forecastframe.workspace import materialize

# Number of k-means restarts run in parallel; a single run often ends in a poor local minimum.
N_STARTS = 48


def compute_seasonal_profiles(
    slots: DataFrame, keys: Sequence[str], period: int, min_per_phase: int
) -> DataFrame:
    """Return each series' ``profile``: its mean per phase, divided by the average of those means.

    Only strictly positive series with at least ``min_per_phase`` values in every phase are kept.
    """
    require_at_least("period", period, 1)
    phase_stats = slots.groupBy(*keys, F.expr(f"pos % {period} AS phase")).agg(
        F.avg("value").alias("mean"),
        F.min("value").alias("lowest"),
        F.count("value").alias("n"),
    )
    series_stats = phase_stats.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(struct(phase, mean))).mean AS means"),
        F.expr("avg(mean) AS average"),
        F.expr(
            f"count(*) = {period} AND min(n) >= {min_per_phase} AND min(lowest) > 0 AS counts"
        ),
    )
    profile = F.expr("transform(means, mean -> mean / average) AS profile")
    return series_stats.filter("counts").select(*keys, profile)


def cluster_profiles(
    profiles: DataFrame, n_clusters: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster by k-means, keeping the best of many restarts, each run to convergence on all rows.

    Returns the rows with their ``cluster`` and ``distance`` to its centroid, and one row per
    ``cluster`` with the centroid as ``mean_profile``.
    """
    require_at_least("n_clusters", n_clusters, 1)
    profiles = materialize(profiles, "profiles")
    centroids = np.empty((0, 0))
    if first_row := profiles.first():
        points = profiles.select("profile", F.xxhash64(*profiles.columns).alias("luck"))
        centroids = _run_kmeans(
            points, _init_centroids(points, len(first_row.profile), n_clusters)
        )
    assignments = profiles.withColumn(
        "cluster", F.expr(_nearest_centroid_sql(centroids))
    )
    exploded_centroids = F.posexplode(
        F.lit(centroids.tolist()).cast("array<array<double>>")
    )
    return (
        assignments.withColumn(
            "distance", F.expr(f"sqrt({_squared_distances_sql(centroids)}[cluster])")
        ),
        profiles.sparkSession.range(1).select(
            exploded_centroids.alias("cluster", "mean_profile")
        ),
    )


def _init_centroids(points: DataFrame, n_features: int, n_clusters: int) -> np.ndarray:
    """Sample each run's centroids, weighted by squared distance to earlier ones (k-means++)."""
    centroids = np.empty((N_STARTS, 0, n_features))
    for _ in range(n_clusters):
        candidates = points.mapInArrow(
            partial(kmeans.bids, centroids), kmeans.CANDIDATES_SCHEMA
        )
        sampled = sorted(
            candidates.groupBy("run")
            .agg(F.expr("max(struct(bid, point)).point"))
            .collect()
        )
        centroids = np.concatenate(
            [centroids, [[point] for _, point in sampled]], axis=1
        )
    return centroids


def _run_kmeans(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Iterate all runs to convergence and return the centroids of the lowest-cost run.

    Each iteration makes one pass over the data to compute per-cluster sums for all active runs.
    """
    previous = np.full_like(centroids, np.nan)
    costs = np.full(len(centroids), np.inf)
    active = np.arange(len(centroids))
    while len(active):
        sums = points.mapInArrow(
            partial(kmeans.sums, centroids[active], previous[active]),
            kmeans.SUMS_SCHEMA,
        )
        flat_indices, values = sums.groupBy("cell").sum("value").toArrow().columns
        totals = np.zeros((len(active), centroids.shape[1], 3 + centroids.shape[2]))
        totals.flat[flat_indices.to_numpy()] = values.to_numpy()
        sizes, n_reassigned, cost, coord_sums = np.split(totals, [1, 2, 3], axis=2)
        previous[active] = centroids[active]
        centroids[active] = np.where(
            sizes > 0, coord_sums / np.maximum(sizes, 1), centroids[active]
        )
        # Also require a lower cost: rounding can flip a row between two equidistant centroids.
        improving = n_reassigned.any(axis=(1, 2)) & (
            cost.sum(axis=(1, 2)) < costs[active]
        )
        costs[active] = cost.sum(axis=(1, 2))
        active = active[improving]
    return np.unique(centroids[costs.argmin()], axis=0)


def _squared_distances_sql(centroids: np.ndarray) -> str:
    squared_distances = (
        " + ".join(
            f"pow(profile[{phase}] - {coord}D, 2)"
            for phase, coord in enumerate(centroid)
        )
        for centroid in centroids.tolist()
    )
    return f"CAST(array({', '.join(squared_distances)}) AS ARRAY<DOUBLE>)"


def _nearest_centroid_sql(centroids: np.ndarray) -> str:
    squared_distances = _squared_distances_sql(centroids)
    return (
        f"int(array_position({squared_distances}, array_min({squared_distances})) - 1)"
    )
