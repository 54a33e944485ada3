"""Assign unit vectors to overlapping clusters using an inverted multi-index of bounded size.

Each vector is split into two subspaces with separate k-means centroids, and a cluster pairs one centroid
from each (Babenko and Lempitsky, 2012). A few thousand centroids therefore define millions of clusters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtally.llm.common.arrays import list_array

_ITERATIONS = 8
_ROWS_PER_CENTRE = 8
_ROWS_PER_BATCH = 2048


def unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise finite vectors of equal dimension and return them as a float64 matrix."""
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .reshape(len(embeddings), -1)
        .astype(np.float64)
    )
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class Clusters:
    """K-means centroids for the first and second halves of the vector dimensions."""

    halves: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: pa.Array, n_clusters: int) -> "Clusters":
        """Fit about `n_clusters` clusters, or fewer if the sample is too small. The sample must be shuffled."""
        points = unit_vectors(sample).astype(np.float32)
        n_centroids = max(
            1, min(math.ceil(math.sqrt(n_clusters)), len(points) // _ROWS_PER_CENTRE)
        )
        return cls(
            tuple(
                _k_means(half, n_centroids)
                for half in np.array_split(points, 2, axis=1)
            )
        )

    def __len__(self) -> int:
        return math.prod(len(centroids) for centroids in self.halves)

    def nearest(self, embeddings: pa.Array, k: int) -> np.ndarray:
        """Return the ids of each vector's `k` nearest clusters, or of all clusters if there are fewer."""
        points = unit_vectors(embeddings)
        halves = zip(np.array_split(points, 2, axis=1), self.halves)
        (first_ids, first_distances), (second_ids, second_distances) = (
            _nearest_centres(*half, k) for half in halves
        )
        cluster_ids = (
            first_ids[:, :, None] * len(self.halves[1]) + second_ids[:, None, :]
        ).reshape(len(points), -1)
        distances = (
            first_distances[:, :, None] + second_distances[:, None, :]
        ).reshape(len(points), -1)
        return np.take_along_axis(
            cluster_ids, distances.argsort(axis=1, kind="stable")[:, :k], axis=1
        )


@dataclass(frozen=True)
class ClustersByLength:
    """One cluster model per vector dimension. A dimension missing from the sample gets a single cluster."""

    models: dict[int, Clusters]

    @classmethod
    def fit(cls, sample: pa.Array, n_clusters: int) -> "ClustersByLength":
        """Fit about `n_clusters` clusters in total, allocated by each vector dimension's share of the sample."""
        models = {}
        for dim, indices in _group_by_length(sample):
            models[dim] = Clusters.fit(
                sample.take(indices), math.ceil(n_clusters * len(indices) / len(sample))
            )
        return cls(models)

    def nearest(self, embeddings: pa.Array, k: int) -> pa.Array:
        """Return up to `k` nearest cluster ids per vector. Ids are unique across vector dimensions."""
        assignments, group_indices = [], []
        for dim, indices in _group_by_length(embeddings):
            model = self.models.get(dim)
            cluster_ids = (
                model.nearest(embeddings.take(indices), k)
                if model
                else np.zeros((len(indices), 1), int)
            )
            assignments.append(
                list_array(
                    dim << 32 | cluster_ids.ravel(),
                    np.full(len(indices), cluster_ids.shape[1]),
                )
            )
            group_indices.append(indices)
        return pa.concat_arrays(assignments).take(
            np.argsort(np.concatenate(group_indices))
        )


def _group_by_length(embeddings: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    dims = embeddings.value_lengths().to_numpy()
    return ((dim, np.flatnonzero(dims == dim)) for dim in np.unique(dims).tolist())


def _nearest_centres(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's `k` nearest centroid ids and their squared distances, up to a per-point constant."""
    centroid_ids, distances = [], []
    for start in range(0, len(points), _ROWS_PER_BATCH):
        batch_distances = (
            np.square(centroids).sum(axis=1)
            - 2 * points[start : start + _ROWS_PER_BATCH] @ centroids.T
        )
        centroid_ids.append(
            batch_distances.argpartition(min(k, len(centroids)) - 1, axis=1)[
                :, :k
            ].copy()
        )
        distances.append(np.take_along_axis(batch_distances, centroid_ids[-1], axis=1))
    return np.vstack(centroid_ids), np.vstack(distances)


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    for _ in range(_ITERATIONS):
        labels = _nearest_centres(points, centroids, 1)[0].ravel()
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_clusters)
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
