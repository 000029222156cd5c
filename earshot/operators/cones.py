"""Bounding cones over artist vectors, used to prune the pages of a large catalog for each user.

A cone's boundary gives a lower bound on the angle between a user and any of its artists. Together
with its maximum vector norm, this bounds every predicted score in the cone (Ram and Gray, 2012).
A user therefore only needs to be shuffled to pages with a cone that could beat their lowest top-k
score. Pruning the other pages does not change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from earshot.operators.factors import to_arrow, to_numpy
from earshot.operators.pages import SLACK, normalize_vectors, bisect_points

CONE_SCHEMA = "page int, axis array<double>, angle double, longest double"

# Tree leaves per page, the cap on total leaves, and the number of artists sampled per leaf.
LEAVES_PER_PAGE = 16
MAX_LEAVES = 4096
LEAF_SAMPLE = 16
# Near zero, an angle is only accurate to the square root of its cosine's precision.
ANGLE_TOLERANCE = 1e-6
MAX_PRODUCTS_PER_CHUNK = 1 << 18


def sample_size(n_pages: int) -> int:
    """Return the number of artists to sample when fitting a catalog's tree."""
    return LEAF_SAMPLE * min(LEAVES_PER_PAGE * n_pages, MAX_LEAVES)


def fit_leaves(sample: np.ndarray) -> np.ndarray:
    """Fit a median-split tree and return its leaf directions, with similar leaves adjacent."""
    unit_vectors = normalize_vectors(sample)
    return normalize_vectors(
        np.array(
            [
                unit_vectors[rows].sum(axis=0)
                for rows in bisect_points(unit_vectors, LEAF_SAMPLE)
            ]
        )
    )


def find_nearest_leaves(vectors: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest leaf by cosine similarity."""
    chunks = _chunk_slices(len(vectors), len(leaves))
    return np.concatenate(
        [np.argmax(vectors[rows] @ leaves.T, axis=1) for rows in chunks]
    )


def measure_cones(page: pa.Table) -> pa.Table:
    """Compute a bounding cone for the artist vectors of each ``leaf`` in a page."""
    page = page.sort_by([("leaf", "ascending"), ("artist", "ascending")])
    _, leaf_starts, cone_indices = np.unique(
        page["leaf"], return_index=True, return_inverse=True
    )
    vectors = to_numpy(page["factors"])
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = normalize_vectors(vectors)
    axes = normalize_vectors(np.add.reduceat(unit_vectors, leaf_starts))
    cosines = np.where(norms > 0, np.vecdot(unit_vectors, axes[cone_indices]), 1)
    return pa.table(
        {
            "page": page["page"].take(leaf_starts),
            "axis": to_arrow(axes),
            "angle": _cosines_to_angles(np.minimum.reduceat(cosines, leaf_starts))
            + ANGLE_TOLERANCE,
            "longest": np.maximum.reduceat(norms, leaf_starts),
        }
    )


def find_candidate_pages(
    cones: pa.Table, user_vectors: np.ndarray, thresholds: np.ndarray
) -> pa.Array:
    """Return, for each user, the pages whose score upper bound meets the user's threshold.

    ``cones`` must be sorted by page.
    """
    axes = to_numpy(cones["axis"])
    pages, half_angles, max_norms = (
        cones[name].to_numpy() for name in ("page", "angle", "longest")
    )
    page_lists = []
    for rows in _chunk_slices(len(user_vectors), len(cones)):
        norm_bounds = np.outer(np.linalg.norm(user_vectors[rows], axis=1), max_norms)
        chunk_thresholds = thresholds[rows, None]
        candidates = np.flatnonzero(
            (norm_bounds * (1 + SLACK) >= chunk_thresholds).any(axis=0)
        )
        min_angles = (
            _cosines_to_angles(
                normalize_vectors(user_vectors[rows]) @ axes[candidates].T
            )
            - half_angles[candidates]
        )
        upper_bounds = norm_bounds[:, candidates] * (
            np.cos(min_angles.clip(0, np.pi / 2)) + SLACK
        )
        user_indices, cone_indices = np.nonzero(upper_bounds >= chunk_thresholds)
        user_indices, page_ids = np.divmod(
            np.unique(user_indices << 32 | pages[candidates][cone_indices]), 1 << 32
        )
        offsets = np.searchsorted(user_indices, np.arange(len(chunk_thresholds) + 1))
        page_lists.append(
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), page_ids.astype(np.int32)
            )
        )
    return pa.concat_arrays(page_lists)


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def _chunk_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    chunk_size = max(MAX_PRODUCTS_PER_CHUNK // n_columns, 1)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))
