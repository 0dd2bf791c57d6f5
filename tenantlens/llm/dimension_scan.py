"""NumPy routines for the IVF vector index: inverted lists and the adaptive scan of a list segment.

After a random rotation, the fraction of a squared distance in the first d of D dimensions follows a
beta distribution with mean d / D. A candidate whose partial distance is improbably large for a
neighbour is therefore pruned before its remaining dimensions are read (see Gao and Long, 2023).
"""

from dataclasses import dataclass

import numpy as np

MATRIX_CELLS = 2 << 20
KMEANS_PASSES = 12

# Rounding tolerance relative to the vector norm, as rotated vectors are stored in single precision.
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Lists:
    """Inverted list metadata: `centroids`, per-list sample counts and the `rotation` matrix."""

    centroids: np.ndarray
    sampled: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_lists: int) -> "Lists":
        """Fit up to `max_lists` inverted lists with k-means. `sample` must be in random order."""
        centroids = np.unique(sample[:max_lists], axis=0)
        for _ in range(KMEANS_PASSES):
            _, labels = np.unique(
                nearest_centroids(sample, centroids), return_inverse=True
            )
            sums = np.zeros((labels.max() + 1, sample.shape[1]))
            np.add.at(sums, labels, sample)
            centroids = sums / np.bincount(labels)[:, None]
        sample_counts = np.bincount(
            nearest_centroids(sample, centroids), minlength=len(centroids)
        )
        gaussian_matrix = np.random.default_rng(0).standard_normal(
            (sample.shape[1],) * 2
        )
        return cls(centroids, sample_counts, np.linalg.qr(gaussian_matrix).Q)

    def rotated(self, vectors: np.ndarray, list_id: int) -> np.ndarray:
        """Subtract the list's centroid from the vectors and rotate the residuals."""
        return (vectors - self.centroids[list_id]) @ self.rotation

    def probe_order(
        self, query: np.ndarray, num_probes: int, min_vectors: int
    ) -> np.ndarray:
        """Return the `num_probes` nearest lists, adding more until samples total `min_vectors`."""
        order = np.argsort(np.square(self.centroids - query).sum(axis=1), kind="stable")
        min_probes = np.searchsorted(np.cumsum(self.sampled[order]), min_vectors) + 1
        return order[: max(num_probes, min_probes)]


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    mean = centroids.mean(axis=0)
    centred = centroids - mean
    half_sq_norms = np.square(centred).sum(axis=1) / 2
    chunks = np.array_split(vectors, 1 + len(vectors) * len(centroids) // MATRIX_CELLS)
    return np.concatenate(
        [(half_sq_norms - (c - mean) @ centred.T).argmin(axis=1) for c in chunks]
    )


def critical_distance_ratio(
    scanned_dims: int, total_dims: int, z_score: float
) -> float:
    """Return the critical value for the fraction of a squared distance in the scanned dimensions.

    The value is `z_score` standard deviations above the mean, capped at 1.
    """
    mean = scanned_dims / total_dims
    if mean == 1:
        return 1.0
    return min(1.0, mean + z_score * np.sqrt(2 * mean * (1 - mean) / (total_dims + 2)))


def prune_candidate_pairs(
    queries: np.ndarray, bounds: np.ndarray, blocks: list[np.ndarray], z_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of (query, candidate) pairs that may be within the query's distance bound.

    `blocks` holds the rotated candidates, split into column blocks. After each block, a hypothesis
    test prunes the pairs unlikely to be within the bound, so they skip the remaining blocks.
    """
    total_dims = queries.shape[1]
    sq_bounds = np.square(
        bounds + ROUNDING_TOLERANCE * (bounds + np.linalg.norm(queries, axis=1))
    )
    query_idx, candidate_idx = np.divmod(
        np.arange(len(queries) * len(blocks[0])), len(blocks[0])
    )
    sq_dists = np.zeros(len(query_idx))
    scanned_dims = 0
    for block in blocks:
        diffs = queries[:, scanned_dims : scanned_dims + block.shape[1]].take(
            query_idx, axis=0
        )
        diffs -= block.take(candidate_idx, axis=0)
        sq_dists += np.einsum("ij,ij->i", diffs, diffs)
        scanned_dims += block.shape[1]
        mask = (
            sq_dists
            <= critical_distance_ratio(scanned_dims, total_dims, z_score)
            * sq_bounds[query_idx]
        )
        query_idx = query_idx[mask]
        candidate_idx = candidate_idx[mask]
        sq_dists = sq_dists[mask]
    return query_idx, candidate_idx


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances, summing sequentially so that ties are exact."""
    return np.sqrt(np.cumsum(np.square(left - right), axis=1)[:, -1])


def top_k_per_query(
    query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's `k` lowest scores, breaking ties by the smallest id."""
    order = np.lexsort((ids, scores, query_idx))
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    return order[ranks < k]
