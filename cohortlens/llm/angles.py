"""Inner product bounds computed from stored angles to reference directions (centroids).

Angles on a sphere obey the triangle inequality. If two vectors lie at angles a and b from a centroid, the angle between
them is at least |a - b| and at most a + b or 2π - a - b (Schubert, "A Triangle Inequality for Cosine Similarity",
2021). This bounds their cosine similarity and, given their norms, their inner product.

A single centroid gives loose bounds for vectors far from it, so orthogonal axes are also used jointly. With angles
aᵢ and bᵢ to the axes, and a and b to the subspace they span, the cosine lies within sin a sin b of
Σ cos aᵢ cos bᵢ. For a single axis, this reduces to the triangle inequality.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortlens.llm.words import concat_ranges

# Cosine intervals are widened by this tolerance so that a bound never excludes the exact score. Rounding error from
# arccos near 1, single-precision angles and their cosines stays below a tenth of it, even with 100,000 dimensions.
ROUNDING_TOLERANCE = 1e-4

REFINEMENT_ITERATIONS = 5

Interval = tuple[np.ndarray, np.ndarray]

# Parallel arrays of anchor indices and the candidate index paired with each.
Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Placed:
    """A batch of vectors represented by their ``norms`` and their ``angles`` to each centroid.

    ``nearest`` is the index of the closest centroid. ``bearings`` holds the angles to the orthogonal axes, followed by
    the angle to the subspace they span. ``extents`` holds each vector's projection onto every axis, followed by its
    residual norm and its rounding tolerance term.
    """

    norms: np.ndarray
    angles: np.ndarray
    bearings: np.ndarray
    nearest: np.ndarray
    extents: np.ndarray

    @staticmethod
    def of(norms: np.ndarray, angles: np.ndarray, bearings: np.ndarray) -> "Placed":
        """Build a batch from stored norms and angles, deriving ``nearest`` and ``extents``."""
        bearings_f64 = bearings.astype(float)
        tolerance = np.full(len(norms), np.sqrt(ROUNDING_TOLERANCE))
        extents = norms[:, None] * np.column_stack(
            [np.cos(bearings_f64[:, :-1]), np.sin(bearings_f64[:, -1]), tolerance]
        )
        return Placed(norms, angles, bearings, angles.argmin(axis=1), extents)

    def __getitem__(self, places: np.ndarray) -> "Placed":
        return Placed(
            **{name: values.take(places, axis=0) for name, values in vars(self).items()}
        )


def to_padded_matrix(
    list_array: pa.Array, width: int, fill_value: int = 0
) -> np.ndarray:
    """Convert an Arrow list array to a matrix, right-padding short rows with ``fill_value``."""
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    matrix = np.full(len(list_array) * width, fill_value, values.dtype)
    matrix[concat_ranges(width * np.arange(len(list_array)), lengths)] = values
    return matrix.reshape(len(list_array), width)


def fit_centroids(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit up to ``num_centroids`` unit centroids using spherical k-means with farthest-first initialization."""
    points = _l2_normalize(sample[sample.any(axis=1)].astype(float))
    if not len(points):
        return np.eye(1, sample.shape[1])
    centroids = points[:1]
    while len(centroids) < min(num_centroids, len(points)):
        centroids = np.vstack(
            [centroids, points[(points @ centroids.T).max(axis=1).argmin()]]
        )
    for _ in range(REFINEMENT_ITERATIONS):
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = np.where(
            np.linalg.norm(cluster_sums, axis=1, keepdims=True) > 1e-6,
            _l2_normalize(cluster_sums),
            centroids,
        )
    return centroids


def fit_principal_axes(sample: np.ndarray, num_axes: int) -> np.ndarray:
    """Return up to ``num_axes`` orthonormal principal axes of the normalized ``sample``, computed by SVD."""
    points = _l2_normalize(sample.astype(float))
    return (
        np.linalg.svd(points, full_matrices=False).Vh[:num_axes]
        if len(points)
        else points
    )


def place(vectors: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> Placed:
    """Compute each vector's norm and angles to ``centroids`` and ``axes``. A zero vector is orthogonal to each."""
    vectors_f64 = vectors.astype(float)
    points = _l2_normalize(vectors_f64)
    angles = np.arccos((points @ centroids.T).clip(-1, 1)).astype(np.float32)
    projections = points @ axes.T
    residual_norms = np.linalg.norm(points - projections @ axes, axis=1)
    bearings = np.column_stack(
        [np.arccos(projections.clip(-1, 1)), np.arcsin(residual_norms.clip(max=1))]
    ).astype(np.float32)
    return Placed.of(np.linalg.norm(vectors_f64, axis=1), angles, bearings)


def compute_group_bounds(anchors: Placed, group: Placed) -> Interval:
    """Return each anchor's lower and upper score bounds against any vector in ``group``, using all centroids."""
    group_min = group.angles.min(axis=0)
    group_max = group.angles.max(axis=0)
    min_angle = (
        np.maximum(anchors.angles - group_max, group_min - anchors.angles)
        .max(axis=1)
        .clip(0)
    )
    max_angle = (
        np.minimum(anchors.angles + group_max, 2 * np.pi - anchors.angles - group_min)
        .min(axis=1)
        .clip(max=np.pi)
    )
    norm_products = np.outer([group.norms.min(), group.norms.max()], anchors.norms)
    lower, upper = _angles_to_score_interval(min_angle, max_angle, norm_products)
    return lower.min(axis=0), upper.max(axis=0)


def compute_joint_bounds(
    anchors: Placed, candidates: Placed, thresholds: np.ndarray
) -> tuple[Pairs, Interval]:
    """Return the pairs whose upper bound meets their anchor's threshold, with their bounds, using all axes jointly."""
    upper_bounds = anchors.extents @ candidates.extents.T
    flat_indices = np.flatnonzero(upper_bounds >= thresholds.astype(float)[:, None])
    anchor_idx, candidate_idx = np.divmod(flat_indices, len(candidates.norms))
    error_margin = sum(
        anchors.extents[:, col].take(anchor_idx)
        * candidates.extents[:, col].take(candidate_idx)
        for col in (-2, -1)
    )
    upper = upper_bounds.take(flat_indices)
    return (anchor_idx, candidate_idx), (upper - 2 * error_margin, upper)


def compute_pair_bounds(anchors: Placed, candidates: Placed, pairs: Pairs) -> Interval:
    """Return lower and upper score bounds for ``pairs``, using the nearest centroid of each of the two vectors."""
    anchor_idx, candidate_idx = pairs
    centroid_idx = np.stack(
        [anchors.nearest[anchor_idx], candidates.nearest[candidate_idx]]
    )
    anchor_angles = anchors.angles[anchor_idx, centroid_idx]
    candidate_angles = candidates.angles[candidate_idx, centroid_idx]
    min_angle = np.abs(anchor_angles - candidate_angles).max(axis=0)
    max_angle = np.pi - np.abs(np.pi - anchor_angles - candidate_angles).max(axis=0)
    return _angles_to_score_interval(
        min_angle,
        max_angle,
        anchors.norms[anchor_idx] * candidates.norms[candidate_idx],
    )


def _angles_to_score_interval(
    min_angle: np.ndarray, max_angle: np.ndarray, norm_products: np.ndarray
) -> Interval:
    return norm_products * (np.cos(max_angle) - ROUNDING_TOLERANCE), norm_products * (
        np.cos(min_angle) + ROUNDING_TOLERANCE
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-30)
