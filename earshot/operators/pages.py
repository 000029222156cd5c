"""Per-task top-n search over one catalog page; see :mod:`retrieval` for the full algorithm."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.operators.factors import to_numpy

# Search result schema: each user's top artists and predictions, in descending order of prediction.
PICKS = "user_id string, factors array<double>, artists array<string>, predictions array<double>"

# Number of users and artists scored in one matrix multiplication.
USER_BATCH, ARTIST_BATCH = 512, 128
LISTS_AT_ONCE = 2048
# Floating-point tolerance, relative to the largest possible prediction.
SLACK = 1e-12


class ArtistPage:
    """A bounded, non-empty set of artists held in one task for maximum inner product search.

    Users are batched by vector direction. A prediction's component along the batch's mean direction
    needs only one projection per artist. The orthogonal component is bounded by the product of the
    two residual norms, and the user's is small. Artists are sorted by the resulting upper bound,
    and an artist batch is scored only for the users whose n-th best score it could beat.

    Attributes:
        decimals: if given, predictions that agree to this many decimals are ties.
        n_scored: number of user-artist pairs scored so far.
    """

    def __init__(self, artists: pa.Table, decimals: int | None = None):
        self.vectors = to_numpy(artists["factors"])
        self.decimals = decimals
        self.n_scored = 0
        self.names = artists["artist"].combine_chunks()
        self.name_rank = pc.rank(self.names).to_numpy()
        self.longest = np.linalg.norm(self.vectors, axis=1).max()
        # Center the vectors: the mean only adds a constant to all of a user's predictions.
        self.center = self.vectors.mean(axis=0)
        self.offsets = self.vectors - self.center
        self.energies = np.square(self.offsets).sum(axis=1)

    def search(self, users: pa.Table, n: int) -> pa.Table:
        """Return this page's top ``n`` artists for each row of ``user_id``, ``factors``, ``heard``.

        If ``users`` has a ``floor`` column, artists scoring below that threshold may be omitted.
        """
        return pa.concat_tables(self.search_in_pieces(users, n))

    def search_in_pieces(self, users: pa.Table, n: int) -> Iterator[pa.Table]:
        """Yield :meth:`search` results, resolving names for ``LISTS_AT_ONCE`` users at a time."""
        vectors = to_numpy(users["factors"])
        has_floor = "floor" in users.column_names
        min_scores = (
            users["floor"].to_numpy() if has_floor else np.full(len(users), -np.inf)
        )
        heard = users["heard"].combine_chunks()
        heard_users = pc.list_parent_indices(heard).to_numpy()
        heard_artists = pc.index_in(pc.list_flatten(heard), self.names).to_numpy()
        top_scores = np.empty((len(vectors), n))
        top_indices = np.empty((len(vectors), n), np.intp)
        for rows in self._batches(vectors):
            in_batch = np.isin(heard_users, rows)
            batch_heard_users = np.searchsorted(rows, heard_users[in_batch])
            batch_heard_artists = heard_artists[in_batch]
            top_scores[rows], top_indices[rows] = self._best(
                vectors[rows],
                min_scores[rows],
                batch_heard_users,
                batch_heard_artists,
                n,
            )
        for start in range(0, len(users), LISTS_AT_ONCE):
            rows = slice(start, start + LISTS_AT_ONCE)
            yield self._lists(users[rows], top_scores[rows], top_indices[rows])

    def _lists(
        self, users: pa.Table, top_scores: np.ndarray, top_indices: np.ndarray
    ) -> pa.Table:
        is_valid = top_scores > -np.inf
        offsets = np.append(0, is_valid.sum(axis=1).cumsum()).astype(np.int32)
        return pa.table(
            {
                "user_id": users["user_id"],
                "factors": users["factors"],
                "artists": pa.ListArray.from_arrays(
                    offsets, self.names.take(top_indices[is_valid])
                ),
                "predictions": pa.ListArray.from_arrays(offsets, top_scores[is_valid]),
            }
        )

    def _slack(self, users: np.ndarray) -> np.ndarray:
        """Return how far below each user's n-th best score an artist still counts as a candidate."""
        return SLACK * np.linalg.norm(users, axis=1) * self.longest + tie_tolerance(
            self.decimals
        )

    def _batches(self, users: np.ndarray) -> Iterable[np.ndarray]:
        """Batch users by vector direction and return each batch's sorted row indices."""
        return bisect_points(normalize_vectors(users), USER_BATCH)

    def _best(
        self,
        users: np.ndarray,
        min_scores: np.ndarray,
        heard_users: np.ndarray,
        heard: np.ndarray,
        n: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each user's top ``n`` scores (descending, padded with -inf) and artist indices."""
        top_scores = np.full((len(users), n), -np.inf)
        top_indices = np.zeros((len(users), n), dtype=np.intp)
        tolerance = self._slack(users)
        order, upper_bounds = self._ceilings(users)
        positions = np.empty_like(order)
        positions[order] = np.arange(len(order))
        heard_batch, heard_column = np.divmod(positions[heard], ARTIST_BATCH)
        for batch, upper_bound in enumerate(upper_bounds + tolerance):
            is_active = np.maximum(top_scores[:, -1], min_scores) <= upper_bound
            if not is_active.any():
                continue
            active = np.flatnonzero(is_active)
            artists = order[batch * ARTIST_BATCH : (batch + 1) * ARTIST_BATCH]
            scores = users[active] @ self.vectors[artists].T
            self.n_scored += scores.size
            in_batch = is_active[heard_users] & (heard_batch == batch)
            scores[
                np.searchsorted(active, heard_users[in_batch]), heard_column[in_batch]
            ] = -np.inf

            threshold = top_scores[active, -1]
            if batch == 0 and len(artists) > n:
                threshold = np.partition(scores, -n, axis=1)[:, -n]
            threshold = np.maximum(
                np.maximum(threshold, min_scores[active]) - tolerance[active],
                np.finfo(float).min,
            )
            row, column = np.divmod(
                np.flatnonzero(scores >= threshold[:, None]), len(artists)
            )
            if len(row):
                self._admit(
                    users, active[row], artists[column], top_scores, top_indices
                )
        return top_scores, top_indices

    def _ceilings(self, users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the best-first artist order and a score upper bound per artist batch and user."""
        axis = normalize_vectors(normalize_vectors(users).sum(axis=0))
        user_projection, user_residual = _decompose_along_axis(
            users, np.square(users).sum(axis=1), axis
        )
        artist_projection, artist_residual = _decompose_along_axis(
            self.offsets, self.energies, axis
        )
        # Bound the score for a user at the batch's typical angle; ``deviation`` adjusts it per user.
        tangent = user_residual.sum() / (np.abs(user_projection).sum() or 1)
        typical_bound = artist_projection + tangent * artist_residual
        deviation = user_residual - tangent * user_projection
        order = np.argsort(-typical_bound)
        batch_starts = np.arange(0, len(order), ARTIST_BATCH)

        def max_product_per_batch(
            artist_values: np.ndarray, user_values: np.ndarray
        ) -> np.ndarray:
            ordered = artist_values[order]
            low = np.minimum.reduceat(ordered, batch_starts)
            high = np.maximum.reduceat(ordered, batch_starts)
            return np.maximum(np.outer(low, user_values), np.outer(high, user_values))

        centered_bounds = max_product_per_batch(
            typical_bound, user_projection
        ) + max_product_per_batch(artist_residual, deviation)
        return order, users @ self.center + centered_bounds

    def _admit(
        self,
        users: np.ndarray,
        user: np.ndarray,
        artist: np.ndarray,
        top_scores: np.ndarray,
        top_indices: np.ndarray,
    ) -> None:
        """Merge ``(user, artist)`` candidates into ``top_scores`` and ``top_indices`` in place."""
        # Rescore with a fixed summation order: matmul can round identical vectors differently.
        terms = users[user] * self.vectors[artist]
        score = sum(terms.T, np.zeros(len(user)))
        affected_users = np.unique(user)
        n = top_scores.shape[1]
        user = np.append(user, np.repeat(affected_users, n))
        score = np.append(score, top_scores[affected_users])
        artist = np.append(artist, top_indices[affected_users])
        sort_score = score if self.decimals is None else np.round(score, self.decimals)
        order = np.lexsort((self.name_rank[artist], -sort_score, user))
        selected = order[
            np.searchsorted(user[order], affected_users)[:, None] + np.arange(n)
        ]
        top_scores[affected_users], top_indices[affected_users] = (
            score[selected],
            artist[selected],
        )


def tie_tolerance(decimals: int | None) -> float:
    """Return the maximum difference between predictions that tie when rounded to ``decimals``."""
    return 0.0 if decimals is None else 10.0**-decimals


def bisect_points(points: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield sorted groups of at most ``size`` row indices by bisecting along the principal axis."""
    pending = [np.arange(len(points))]
    while pending:
        rows = pending.pop()
        if len(rows) <= size:
            yield np.sort(rows)
            continue
        centered = points[rows] - points[rows].mean(axis=0)
        principal_axis = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -1]
        pending += np.array_split(rows[np.argsort(centered @ principal_axis)], 2)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, leaving zero vectors unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _decompose_along_axis(
    vectors: np.ndarray, squared_norms: np.ndarray, axis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's projection onto ``axis`` and its residual norm, padded for rounding."""
    projection = vectors @ axis
    return projection, np.sqrt(
        np.maximum(squared_norms * (1 + SLACK) - projection**2, 0)
    )
