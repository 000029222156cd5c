"""Inverted file (IVF) index within one catalog page, for fast, high-recall approximate search.

A page's artists are clustered into *sectors* of similar vectors. For a given user, a sector's scores
are distributed around its centroid's score, with a standard deviation estimated from two small
matrix products. Sectors are probed best first, and only while they could plausibly improve the top N.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.operators.factors import to_numpy
from earshot.operators.pages import ArtistPage, bisect_points

SECTOR_SIZE = 48
REFINEMENTS = 3
# Minimum eigenvalue, so that directions missing from the user sample do not collapse to zero.
LEAST_STRENGTH = 1e-9
ROWS_AT_ONCE = 2048
# A matrix of this many users by all sectors fits in the CPU cache.
ROWS_PER_STRIP = 16
# Number of additional sectors to probe in each round before updating a user's score threshold.
WAVES = (2, 4, 12)


def compute_principal_axes(users: np.ndarray) -> np.ndarray:
    """Return the principal axes of normalized user vectors as columns, scaled by RMS projection."""
    directions = users / np.linalg.norm(users, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )
    eigenvalues, axes = np.linalg.eigh(directions.T @ directions / max(len(users), 1))
    return axes * np.sqrt(eigenvalues.clip(LEAST_STRENGTH))


def assign_sectors(artists: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Assign each artist to a sector by recursive median splits, refined with Lloyd's algorithm.

    Distances are measured along the axes from :func:`compute_principal_axes`, which weights each
    direction by its effect on user scores.
    """
    vectors = artists @ axes
    sectors = np.empty(len(artists), np.int32)
    for sector_id, rows in enumerate(bisect_points(vectors, SECTOR_SIZE)):
        sectors[rows] = sector_id
    for _ in range(REFINEMENTS):
        sizes = np.bincount(sectors)
        sums = np.column_stack([np.bincount(sectors, column) for column in vectors.T])
        centers = sums[sizes > 0] / sizes[sizes > 0, None]
        half_squared_norms = np.square(centers).sum(axis=1) / 2
        for start in range(0, len(vectors), ROWS_AT_ONCE):
            rows = slice(start, start + ROWS_AT_ONCE)
            sectors[rows] = np.argmax(
                vectors[rows] @ centers.T - half_squared_norms, axis=1
            )
    return sectors


class SectorPage(ArtistPage):
    """A catalog page indexed by ``sector`` for approximate search.

    Attributes:
        reach: a sector is probed if its centroid's score is within this many standard deviations
            of the user's lowest top-N score.
    """

    def __init__(self, artists: pa.Table, axes: np.ndarray, reach: float):
        artists = artists.sort_by([("sector", "ascending"), ("artist", "ascending")])
        super().__init__(artists)
        _, offsets, sizes = np.unique(
            artists["sector"], return_index=True, return_counts=True
        )
        self.reach = reach
        self.bounds = np.append(offsets, len(artists))
        self.centers = np.add.reduceat(self.vectors, offsets) / sizes[:, None]
        deviations = (self.vectors - np.repeat(self.centers, sizes, axis=0)) @ axes
        self.variances = (
            np.add.reduceat(np.square(deviations), offsets) / sizes[:, None]
        )
        self.user_axes = np.linalg.inv(axes).T

    def reach_needed(self, recs: pa.Table) -> np.ndarray:
        """Return the minimum reach guaranteed to retrieve each of the ``recs`` in this page.

        Each row has an ``artist``, the user's ``factors`` and their lowest top-N score (``floor``).
        """
        positions = pc.index_in(recs["artist"], self.names).fill_null(-1).to_numpy()
        users = to_numpy(recs["factors"])[positions >= 0]
        min_scores = recs["floor"].filter(positions >= 0)
        sectors = np.searchsorted(self.bounds, positions[positions >= 0], "right") - 1
        gaps = (
            min_scores.to_numpy()
            - self._slack(users)
            - np.vecdot(users, self.centers[sectors])
        )
        variances = np.vecdot(
            np.square(users @ self.user_axes), self.variances[sectors]
        )
        return np.divide(
            gaps, np.sqrt(variances), out=np.zeros_like(gaps), where=gaps > 0
        )

    def _batches(self, users: np.ndarray) -> Iterable[np.ndarray]:
        return np.split(
            np.arange(len(users)), range(ROWS_AT_ONCE, len(users), ROWS_AT_ONCE)
        )

    def _best(
        self,
        users: np.ndarray,
        min_scores: np.ndarray,
        heard_user_idx: np.ndarray,
        heard: np.ndarray,
        n: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        top_scores = np.full((len(users), n), -np.inf)
        top_artists = np.zeros((len(users), n), np.intp)
        upper_bounds, tolerance = self._hopes(users), self._slack(users)
        sectors = np.broadcast_to(np.arange(len(self.centers)), upper_bounds.shape)
        heard_pairs = heard_user_idx * len(self.names) + heard
        for n_probes in (*WAVES, len(self.centers)):
            probe_cutoffs = thresholds = np.maximum(
                np.maximum(top_scores[:, -1], min_scores) - tolerance,
                np.finfo(float).min,
            )
            upper_bounds, sectors = _prune_sectors(upper_bounds, sectors, thresholds)
            if n_probes < upper_bounds.shape[1]:
                kth_bounds = (
                    np.partition(upper_bounds[rows], -n_probes)[:, -n_probes]
                    for rows in _iter_user_chunks(users)
                )
                probe_cutoffs = np.maximum(
                    thresholds, np.concatenate([chunk.copy() for chunk in kth_bounds])
                )
            probe_user_idx, column = np.divmod(
                np.flatnonzero(upper_bounds >= probe_cutoffs[:, None]),
                upper_bounds.shape[1],
            )
            if not len(probe_user_idx):
                break
            upper_bounds[probe_user_idx, column], sector = (
                -np.inf,
                sectors[probe_user_idx, column],
            )
            order = np.argsort(sector, kind="stable")
            user_idx, artist_idx = self._contenders(
                users, thresholds, sector[order], probe_user_idx[order]
            )
            is_unheard = ~np.isin(user_idx * len(self.names) + artist_idx, heard_pairs)
            self._admit(
                users,
                user_idx[is_unheard],
                artist_idx[is_unheard],
                top_scores,
                top_artists,
            )
        return top_scores, top_artists

    def _hopes(self, users: np.ndarray) -> np.ndarray:
        """Estimate an upper bound on each user's score in each sector."""
        upper_bounds = users @ self.centers.T
        weights = np.square(users @ self.user_axes)
        for rows in _iter_user_chunks(users):
            upper_bounds[rows] += self.reach * np.sqrt(weights[rows] @ self.variances.T)
        return upper_bounds

    def _contenders(
        self,
        users: np.ndarray,
        thresholds: np.ndarray,
        sector: np.ndarray,
        probe_user_idx: np.ndarray,
    ) -> np.ndarray:
        """Score the probed sectors and return the user and artist indices that meet ``thresholds``.

        The probes must be sorted by ``sector``.
        """
        candidates, (sector_ids, offsets) = [], np.unique(sector, return_index=True)
        for sector_id, user_idx in zip(
            sector_ids, np.split(probe_user_idx, offsets[1:])
        ):
            start, end = self.bounds[sector_id : sector_id + 2]
            scores = users[user_idx] @ self.vectors[start:end].T
            self.n_scored += scores.size
            row, column = np.nonzero(scores >= thresholds[user_idx, None])
            candidates.append((user_idx[row], start + column))
        return np.hstack(candidates)


def _iter_user_chunks(users: np.ndarray) -> Iterable[slice]:
    return (
        slice(start, start + ROWS_PER_STRIP)
        for start in range(0, len(users), ROWS_PER_STRIP)
    )


def _prune_sectors(
    upper_bounds: np.ndarray, sectors: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the upper bounds that meet each user's threshold, along with their sectors.

    If more than half qualify, the inputs are returned unchanged.
    """
    is_candidate = upper_bounds >= thresholds[:, None]
    if np.count_nonzero(is_candidate) > is_candidate.size / 2:
        return upper_bounds, sectors
    user_idx, column = np.divmod(np.flatnonzero(is_candidate), upper_bounds.shape[1])
    counts = np.bincount(user_idx, minlength=len(upper_bounds))
    position = np.arange(len(user_idx)) - (counts.cumsum() - counts)[user_idx]
    shape = len(upper_bounds), max(counts.max(), 1)
    candidate_bounds = np.full(shape, -np.inf)
    candidate_sectors = np.zeros(shape, np.int32)
    candidate_bounds[user_idx, position], candidate_sectors[user_idx, position] = (
        upper_bounds[user_idx, column],
        sectors[user_idx, column],
    )
    return candidate_bounds, candidate_sectors
