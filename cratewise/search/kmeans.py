"""Deterministic k-means clustering of points.

MLlib's implementation may leave clusters empty, and its result depends on partitioning. Here centroids
are initialized from a bounded sample, then refined by full passes over the data using fixed-point sums,
which are exact in any order.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from cratewise.schemas import EMBEDDING_DIM
from cratewise.search.points import sample_points, to_unit_vectors

# These limit what `cluster_points` collects and broadcasts: a 50 MB sample and 12 MB of centroids.
MAX_SAMPLE_SIZE = 32_768
MAX_CLUSTERS = 4096
SAMPLES_PER_CLUSTER = 32

_SAMPLE_ITERATIONS = 20
_FIXED_POINT_SCALE = 1 << 24
_VECTORS_PER_BATCH = 2048


def compute_centroid_gaps(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return how much farther each centroid is from each vector than the nearest one, in half squared distance."""
    scores = np.round(
        vectors @ centroids.T - (centroids * centroids).sum(axis=1) / 2, 12
    )
    return scores.max(axis=1, keepdims=True) - scores


def find_nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    chunks = np.array_split(vectors, len(vectors) // _VECTORS_PER_BATCH + 1)
    return np.concatenate(
        [compute_centroid_gaps(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


class Clustering(NamedTuple):
    """Centroids, each with the fingerprint of an anchor point pinned to it so that no cluster is empty."""

    centres: np.ndarray
    anchors: list[bytes]

    def assign(self, points: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
        """Return the cluster index of each point."""
        anchor_labels = (
            pc.index_in(points["fingerprint"], pa.array(self.anchors, pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            anchor_labels >= 0,
            anchor_labels,
            find_nearest_centroid(vectors, self.centres),
        )


class ClusterStats(NamedTuple):
    """The size, mean vector and minimum id of each cluster."""

    sizes: np.ndarray
    means: np.ndarray
    lowest_ids: np.ndarray

    @property
    def spread(self) -> float:
        """The inertia: the sum of squared distances from the unit vectors to their cluster means."""
        return float(self.sizes @ (1 - (self.means * self.means).sum(axis=1)))


def sample_for_clustering(points: DataFrame, num_clusters: int) -> pa.Table:
    """Collect a sample large enough to initialize `num_clusters` clusters."""
    return sample_points(
        points, min(num_clusters * SAMPLES_PER_CLUSTER, MAX_SAMPLE_SIZE)
    )


def fit_initial_clustering(sample: pa.Table, num_clusters: int) -> Clustering:
    """Run k-means on a non-empty sample. With fewer points than `num_clusters`, each gets its own cluster."""
    if num_clusters > MAX_CLUSTERS:
        raise ValueError(f"at most {MAX_CLUSTERS} clusters are supported")
    vectors = to_unit_vectors(sample)
    anchors = _init_kmeans_plus_plus(vectors, min(num_clusters, len(vectors)))
    centroids, labels = vectors[anchors], None
    for _ in range(_SAMPLE_ITERATIONS):
        previous_labels = labels
        labels = find_nearest_centroid(vectors, centroids)
        labels[anchors] = np.arange(len(anchors))
        if np.array_equal(previous_labels, labels):
            break
        for label in range(len(anchors)):
            member_idx = np.flatnonzero(labels == label)
            centroids[label] = vectors[member_idx].mean(axis=0)
            anchors[label] = member_idx[
                (vectors[member_idx] @ centroids[label]).argmax()
            ]
    return Clustering(centroids, sample["fingerprint"].take(anchors).to_pylist())


def _init_kmeans_plus_plus(vectors: np.ndarray, num_clusters: int) -> list[int]:
    """Select seed rows with k-means++, weighting each row by its distance from the nearest seed so far."""
    rng = np.random.default_rng(0)
    seed_idx, weights = [], np.full(len(vectors), 2.0)
    for _ in range(num_clusters):
        seed_idx.append(int(rng.choice(len(vectors), p=weights / weights.sum())))
        weights = np.minimum(
            weights, np.maximum(1 - vectors @ vectors[seed_idx[-1]], 1e-30)
        )
        weights[seed_idx[-1]] = 0
    return seed_idx


def members(points: DataFrame, clustering: Clustering) -> ClusterStats:
    """Compute cluster statistics in one pass over all points. Each task emits one row of partial sums per cluster."""
    broadcast_clustering = points.sparkSession.sparkContext.broadcast(tuple(clustering))
    num_clusters = len(clustering.centres)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_clusters, EMBEDDING_DIM + 1), np.int64)
        min_ids = np.full(num_clusters, np.iinfo(np.int64).max)
        for batch in batches:
            vectors = to_unit_vectors(batch)
            labels = Clustering(*broadcast_clustering.value).assign(batch, vectors)
            terms = np.column_stack(
                [np.rint(vectors * _FIXED_POINT_SCALE), np.ones(len(vectors))]
            ).astype(np.int64)
            for label in np.unique(labels):
                sums[label] += terms[labels == label].sum(axis=0)
            np.minimum.at(min_ids, labels, batch["id"].to_numpy())
        non_empty_clusters = np.flatnonzero(sums[:, -1])
        if len(non_empty_clusters):
            yield pa.record_batch(
                {
                    "cluster": non_empty_clusters,
                    "lowest": min_ids[non_empty_clusters],
                    "sums": list(sums[non_empty_clusters]),
                }
            )

    totals = (
        points.select("id", "vector", "fingerprint")
        .mapInArrow(
            compute_partial_sums, "cluster bigint, lowest bigint, sums array<bigint>"
        )
        .select("cluster", "lowest", posexplode("sums").alias("axis", "sum"))
        .groupBy("cluster", "axis")
        .agg(F.sum("sum").alias("sum"), F.min("lowest").alias("lowest"))
        .toArrow()
        .sort_by([("cluster", "ascending"), ("axis", "ascending")])
    )
    sums, min_ids = (
        totals[name].to_numpy().reshape(num_clusters, -1) for name in ("sum", "lowest")
    )
    return ClusterStats(
        sums[:, -1], sums[:, :-1] / sums[:, -1:] / _FIXED_POINT_SCALE, min_ids[:, 0]
    )


def refine_until_converged(
    points: DataFrame, clustering: Clustering, tolerance: float
) -> tuple[Clustering, ClusterStats]:
    """Refine the centroids until the relative decrease in inertia from another pass is at most `tolerance`."""
    stats = members(points, clustering)
    while True:
        next_clustering = Clustering(stats.means, clustering.anchors)
        next_stats = members(points, next_clustering)
        if stats.spread - next_stats.spread <= tolerance * abs(stats.spread):
            return clustering, stats
        clustering, stats = next_clustering, next_stats


def cluster_points(
    points: DataFrame, num_clusters: int, tolerance: float = 0.003
) -> tuple[DataFrame, DataFrame]:
    """Return each point's `cluster_id` and `squared_distance` to its centroid, and each cluster's size and centroid.

    A cluster's id is its minimum point id. `points` is scanned several times, so it should be materialized.
    """
    spark = points.sparkSession
    point_schema = "id bigint, cluster_id bigint, squared_distance double"
    centroid_schema = "cluster_id bigint, size bigint, centre array<double>"
    sample = sample_for_clustering(points, num_clusters)
    if sample.num_rows == 0:
        return spark.createDataFrame([], point_schema), spark.createDataFrame(
            [], centroid_schema
        )
    clustering, stats = refine_until_converged(
        points, fit_initial_clustering(sample, num_clusters), tolerance
    )
    broadcast_model = spark.sparkContext.broadcast(
        (tuple(clustering), stats.means, stats.lowest_ids)
    )

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clustering_fields, means, cluster_ids = broadcast_model.value
        for batch in batches:
            vectors = to_unit_vectors(batch)
            labels = Clustering(*clustering_fields).assign(batch, vectors)
            distances = ((vectors - means[labels]) ** 2).sum(axis=1)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "cluster_id": cluster_ids[labels],
                    "squared_distance": distances,
                }
            )

    centroids = pa.table(
        {
            "cluster_id": stats.lowest_ids,
            "size": stats.sizes,
            "centre": list(stats.means),
        }
    )
    return points.mapInArrow(assign_clusters, point_schema), spark.createDataFrame(
        centroids, centroid_schema
    )
