"""Cluster facilities into peer groups by gas mix using k-means.

MLlib's k-means initialization depends on how the data is partitioned, and a single run often converges
to a poor local optimum. This implementation initializes from the best of several restarts on a histogram
of all facilities and uses exact decimal sums, so the clustering is deterministic.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.models.features import SHARE_COLUMNS, compute_gas_shares
from plumeledger.sources.scratch import checkpoint

# Six shares that sum to 1 occupy at most 220,000 histogram bins, regardless of the number of facilities.
_BINS_PER_SHARE = 20
_NUM_RESTARTS = 16
_CONVERGENCE_TOLERANCE = 0.005


def assign_peer_groups(reports: DataFrame, n_clusters: int = 8) -> DataFrame:
    """Return the gas shares and zero-based ``peer_group`` of each emitting facility."""
    shares = checkpoint(compute_gas_shares(reports).select("ghgrp_id", *SHARE_COLUMNS))
    bin_counts, bin_means = _compute_cluster_means(
        shares, *[F.floor(F.col(share) * _BINS_PER_SHARE) for share in SHARE_COLUMNS]
    )
    if not len(bin_means):
        return shares.withColumn("peer_group", F.lit(0))

    initial_centroids = _init_centroids(
        bin_means, bin_counts, min(n_clusters, len(bin_means))
    )
    centroids = _iterate_until_converged(
        initial_centroids,
        lambda current: _compute_cluster_means(shares, _nearest_centroid(current))[1],
    )
    return shares.withColumn("peer_group", _nearest_centroid(centroids))


def _iterate_until_converged(
    centroids: np.ndarray, update_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``update_fn`` until the centroids converge. Each update lowers the inertia, so the loop terminates."""
    while True:
        previous = centroids
        centroids = update_fn(centroids)
        if (
            _squared_distances(centroids, previous).min(axis=1).max()
            < _CONVERGENCE_TOLERANCE**2
        ):
            return centroids


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({share} - {value!r}D, 2)"
            for share, value in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in centroids.tolist()
    ]
    structs_sql = ", ".join(
        f"struct({distance} AS distance, {index} AS index)"
        for index, distance in enumerate(distance_exprs)
    )
    return F.expr(f"array_min(array({structs_sql})).index")


def _compute_cluster_means(
    shares: DataFrame, *group_cols: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and mean shares of each group, in descending order of count."""
    means = [
        F.avg(F.col(share).cast("decimal(13,12)")).cast("double")
        for share in SHARE_COLUMNS
    ]
    summaries = shares.groupBy(*group_cols).agg(
        F.array(F.count("*").cast("double"), *means).alias("summary")
    )
    sorted_summaries = sorted(
        (row.summary for row in summaries.select("summary").collect()), reverse=True
    )
    stats = np.array(sorted_summaries).reshape(-1, 1 + len(SHARE_COLUMNS))
    return stats[:, 0], stats[:, 1:]


def _init_centroids(
    bin_means: np.ndarray, bin_counts: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Run weighted k-means++ on the histogram bins several times and return the lowest-inertia centroids."""
    rng = np.random.default_rng(0)

    def compute_costs(centroids: np.ndarray) -> np.ndarray:
        return bin_counts * _squared_distances(bin_means, centroids).min(axis=1)

    def update_centroids(centroids: np.ndarray) -> np.ndarray:
        assignments = _squared_distances(bin_means, centroids).argmin(axis=1)
        cluster_masks = [assignments == cluster for cluster in np.unique(assignments)]
        return np.array(
            [
                np.average(bin_means[mask], axis=0, weights=bin_counts[mask])
                for mask in cluster_masks
            ]
        )

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(bin_means, size=1, p=bin_counts / bin_counts.sum())
        while len(centroids) < n_clusters and (costs := compute_costs(centroids)).any():
            centroids = np.vstack(
                [centroids, rng.choice(bin_means, p=costs / costs.sum())]
            )
        return _iterate_until_converged(centroids, update_centroids)

    return min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda centroids: compute_costs(centroids).sum(),
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
