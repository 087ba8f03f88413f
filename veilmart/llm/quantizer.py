"""Inverted file index with product quantisation (IVF-PQ; Jégou, Douze and Schmid, 2011).

Each unit vector is assigned to the inverted list of its nearest coarse centroid, and its residual
is stored as one code per subspace. Queries are not quantised: distances to codes come from a
per-query lookup table (asymmetric distance computation).

A cluster of near duplicates can be too large for pairwise comparison. Each such cluster found in
the sample gets a *tight* list: a ball of half the search radius, whose members are all within the
search radius of each other by the triangle inequality.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

NUM_SUBSPACES = 16
CODEBOOK_SIZE = 256
# Minimum number of sampled vectors a ball must contain to become a tight list.
MIN_TIGHT_LIST_SIZE = 32

_DENSE_CLUSTER_SEEDS = 2048
_KMEANS_ITERATIONS = 8
_CODEBOOK_SAMPLE_SIZE = 8192
_CALIBRATION_QUERIES = 2048
_CALIBRATION_SAMPLE_SIZE = 16_384
_MAX_BLOCK_ELEMENTS = 2**21
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ quantiser for finding unit vectors within ``radius`` of a query.

    ``centroids`` holds the regular lists first, then the tight lists starting at ``first_tight``.
    A query probes every list whose boundary with the query's own list is within ``margin``. A
    margin equal to the radius guarantees full recall.
    """

    centroids: np.ndarray
    first_tight: int
    codebooks: np.ndarray
    radius: float
    margin: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, radius: float, recall: float
    ) -> Quantizer:
        """Train on unit vectors and calibrate the probe margin to the target ``recall``."""
        rng = np.random.default_rng(0)
        dimensions = sample.shape[1]
        sample = _pad_or_truncate(
            sample, dimensions + -dimensions % NUM_SUBSPACES
        ).astype(np.float32)
        pivots, deduplicated = _find_dense_clusters(sample, radius / 2)
        centroids = _fit_kmeans(deduplicated, lists, rng)

        subsample = deduplicated[:_CODEBOOK_SAMPLE_SIZE]
        residuals = _split_subvectors(
            subsample - centroids[_find_nearest_centroids(subsample, centroids)]
        )
        codebooks = np.stack(
            [_fit_kmeans(part, CODEBOOK_SIZE, rng) for part in residuals]
        )

        all_centroids = np.concatenate([centroids, pivots]).astype(np.float64)
        index = cls(all_centroids, len(centroids), codebooks, radius, margin=radius)
        return (
            index
            if recall >= 1
            else replace(index, margin=index._margin_for(deduplicated, recall))
        )

    @property
    def rows_at_once(self) -> int:
        """Batch size that limits routing memory to a few megabytes."""
        return max(
            1,
            _MAX_BLOCK_ELEMENTS
            // max(len(self.centroids), *self.centroids.shape, CODEBOOK_SIZE),
        )

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's assigned list and a mask of the lists it probes.

        Each pair is searched only once, from the vector with the lower list id.
        """
        vectors = _pad_or_truncate(vectors, self.centroids.shape[1])
        sq_dists = self._squared_distances(vectors)
        list_ids, boundary_dists = self._borders(sq_dists)
        pivot_dists = np.sqrt(sq_dists[:, self.first_tight :])
        near_pivots = pivot_dists <= 1.5 * self.radius + _TOLERANCE
        probes = np.hstack([boundary_dists <= self.margin + _TOLERANCE, near_pivots])

        tight_rows, pivots = np.nonzero(pivot_dists <= self.radius / 2 - _TOLERANCE)
        list_ids[tight_rows] = self.first_tight + pivots
        first_probed = list_ids + (list_ids >= self.first_tight)
        return list_ids, probes & (
            np.arange(len(self.centroids)) >= first_probed[:, None]
        )

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes of each vector's residual and its quantisation error."""
        parts = self._residuals(vectors, list_ids)
        codes = np.stack(
            [
                _find_nearest_centroids(part, codebook)
                for part, codebook in zip(parts, self.codebooks)
            ]
        )
        errors = parts - np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        return codes.T.astype(np.uint8, order="C"), np.sqrt(
            np.square(errors).sum(axis=(0, 2))
        )

    def shortlist(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        """Return a mask of list members that may be within each query's radius, based on PQ codes.

        The radius is widened by each member's quantisation error, so there are no false negatives.
        """
        sq_dists = np.zeros((len(codes), len(queries)), np.float32)
        for part, codebook, subspace_codes in zip(
            self._residuals(queries, list_id), self.codebooks, codes.T
        ):
            dist_table = (
                _squared_norms(codebook)[:, None]
                + _squared_norms(part)
                - 2 * codebook @ part.T
            )
            sq_dists += dist_table[subspace_codes]
        return sq_dists.T <= np.square(self.radius + errors) + _TOLERANCE

    def _residuals(self, vectors: np.ndarray, list_ids: np.ndarray | int) -> np.ndarray:
        residuals = (
            _pad_or_truncate(vectors, self.centroids.shape[1])
            - self.centroids[list_ids]
        )
        return _split_subvectors(residuals.astype(np.float32))

    def _squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        # Assuming unit norm also accounts for any dimensions truncated to fit the index.
        return np.maximum(
            1 + _squared_norms(self.centroids) - 2 * vectors @ self.centroids.T, 0
        )

    def _borders(self, sq_dists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest regular list and the distances to its boundaries with the others."""
        centroids = self.centroids[: self.first_tight]
        sq_dists = sq_dists[:, : self.first_tight]
        list_ids = sq_dists.argmin(axis=1)
        nearest = centroids[list_ids]
        centroid_sq_dists = np.maximum(
            _squared_norms(nearest)[:, None]
            + _squared_norms(centroids)
            - 2 * nearest @ centroids.T,
            1e-12,
        )
        return list_ids, (sq_dists - sq_dists.min(axis=1, keepdims=True)) / (
            2 * np.sqrt(centroid_sq_dists)
        )

    def _margin_for(self, sample: np.ndarray, recall: float) -> float:
        """Estimate a probe margin that covers both randomly oriented and sampled neighbours."""
        sample = sample[:_CALIBRATION_SAMPLE_SIZE]
        list_ids = _find_nearest_centroids(sample, self.centroids[: self.first_tight])
        required_margins = [np.zeros(1)]
        for start in range(0, min(len(sample), _CALIBRATION_QUERIES), 128):
            queries = sample[start : start + 128]
            rows, neighbours = np.nonzero(queries @ sample.T >= 1 - self.radius**2 / 2)
            boundary_dists = self._borders(self._squared_distances(queries))[1]
            required_margins.append(
                boundary_dists[rows, list_ids[neighbours]][rows + start != neighbours]
            )
        three_sigma = 3 * self.radius / np.sqrt(sample.any(axis=0).sum())
        empirical_margin = np.quantile(np.hstack(required_margins), recall)
        return float(min(self.radius, max(three_sigma, empirical_margin)))


def _find_dense_clusters(
    sample: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return dense cluster centroids and the sample with each cluster reduced to one vector."""
    min_centroid_cosine = 1 - radius**2 / 2
    min_pair_cosine = 1 - 2 * radius**2 - _TOLERANCE
    seed_batches = np.array_split(
        sample[:_DENSE_CLUSTER_SEEDS], _DENSE_CLUSTER_SEEDS // 64
    )
    neighbour_counts = np.concatenate(
        [
            np.count_nonzero(batch @ sample.T >= min_pair_cosine, 1)
            for batch in seed_batches
        ]
    )

    pivots, keep_mask = [], np.ones(len(sample), bool)
    for seed in np.flatnonzero(neighbour_counts >= MIN_TIGHT_LIST_SIZE):
        if keep_mask[seed]:
            is_neighbour = keep_mask & (sample @ sample[seed] >= min_pair_cosine)
            centroid = sample[is_neighbour].mean(axis=0)
            centroid /= np.linalg.norm(centroid)
            if (
                sample[is_neighbour] @ centroid >= min_centroid_cosine
            ).sum() >= MIN_TIGHT_LIST_SIZE:
                pivots.append(centroid)
                keep_mask &= ~is_neighbour
                keep_mask[seed] = True
    return np.array(pivots).reshape(-1, sample.shape[1]), sample[keep_mask]


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:num_clusters]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    block_size = max(1, _MAX_BLOCK_ELEMENTS // len(centroids))
    half_sq_norms = _squared_norms(centroids) / 2
    blocks = (
        points[start : start + block_size]
        for start in range(0, len(points), block_size)
    )
    return np.concatenate(
        [(block @ centroids.T - half_sq_norms).argmax(axis=1) for block in blocks]
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors).sum(axis=1)


def _split_subvectors(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), NUM_SUBSPACES, -1).swapaxes(0, 1)
    )


def _pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``width``. Distances never increase, so no match is lost."""
    return np.pad(vectors[:, :width], [(0, 0), (0, max(0, width - vectors.shape[1]))])
