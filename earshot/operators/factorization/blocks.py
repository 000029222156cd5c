"""A block of users or artists, and the sparse matrix products that a task computes on it.

Two blocks that share cells exchange one vector per *relay*. A relay is the message slot between a
high-degree label (the *hub*) and those of its cells that are stored in the other block. Messages to
the cells carry the hub's vector; messages to the hub carry the cells' pre-aggregated contributions.

Arrays have one row per label or relay.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Even-numbered blocks hold users and odd-numbered ones artists. Blocks 2n and 2n + 1 form pair n.
USERS, ARTISTS = 0, 1


@dataclass(frozen=True)
class Block:
    """The static data for a partition of one side's sorted labels, including their links to relays.

    An entry of the filled matrix is the artist's ``base`` times the user's, plus the cell's value
    if the cell exists. Links ``0 .. len(values)`` are the locally stored cells; the rest connect
    this block's hubs to their relays. Relays ``bounds[i] .. bounds[i + 1]`` go to pair ``peers[i]``.

    After :meth:`build`, ``base`` and ``values`` have one column per matrix that shares these links.
    Select a matrix with :meth:`of_matrix` before computing products.
    """

    hashes: np.ndarray
    base: np.ndarray
    link_row: np.ndarray
    link_relay: np.ndarray
    values: np.ndarray
    peers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(
        cls, side: int, labels: pa.Table, links: pa.Table, n_matrices: int
    ) -> Block:
        """Build and index a block. ``labels`` must be sorted; ``links`` may be in any order."""
        is_cell = links["value"].is_valid().to_numpy()
        row_indices = links["row"].to_numpy()

        # Sender and receiver must order their relays identically: by the hub's side, then its label.
        hub_indices = links["hub"].to_numpy().astype(np.int64)
        stride = hub_indices.max(initial=0) + 1
        peer_pairs = links["peer"].to_numpy().astype(np.int64) // 2
        relay_keys, relay_indices = np.unique(
            (peer_pairs * 2 + (is_cell ^ side)) * stride + hub_indices,
            return_inverse=True,
        )
        peers, peer_offsets = np.unique(relay_keys // (2 * stride), return_index=True)

        def to_matrix_columns(column: pa.ChunkedArray) -> np.ndarray:
            flat_values = (
                pc.list_flatten(column) if pa.types.is_list(column.type) else column
            )
            return np.asfortranarray(flat_values.to_numpy().reshape(-1, n_matrices))

        order = np.lexsort((relay_indices, row_indices, ~is_cell))
        return cls(
            hashes=labels["hash"].to_numpy(),
            base=to_matrix_columns(labels["base"]),
            link_row=row_indices[order].astype(np.int32),
            link_relay=relay_indices[order].astype(np.int32),
            values=to_matrix_columns(links["value"].take(order[: is_cell.sum()])),
            peers=peers,
            bounds=np.append(peer_offsets, len(relay_keys)),
        )

    def of_matrix(self, matrix_index: int) -> Block:
        """Return a view of this block with the base and cell values of a single matrix."""
        return replace(
            self, base=self.base[:, matrix_index], values=self.values[:, matrix_index]
        )

    def gather(self, relays: np.ndarray, weights: Sequence[float] = ()) -> np.ndarray:
        """Sum the relays for each label, weighting its cells by ``weights`` (1 by default)."""
        return _weighted_sums(
            relays, self.link_relay, weights, self.link_row, len(self.base)
        )

    def scatter(self, vectors: np.ndarray, weights: Sequence[float] = ()) -> np.ndarray:
        """Compute the relays from the labels' vectors; the transpose of :meth:`gather`."""
        return _weighted_sums(
            vectors, self.link_row, weights, self.link_relay, self.bounds[-1]
        )

    def multiply(self, relays: np.ndarray, weighted_sum: np.ndarray) -> np.ndarray:
        """Multiply the block's filled-matrix rows by Y, given Y's relays and base-weighted sum."""
        product = self.gather(relays, self.values)
        for column, total in zip(product.T, weighted_sum):
            column += total * self.base
        return product

    def predict(self, vectors: np.ndarray, relays: np.ndarray) -> np.ndarray:
        """Return the dot product of the user and artist vectors for each locally stored cell."""
        row_indices = self.link_row[: len(self.values)].astype(np.intp)
        relay_indices = self.link_relay[: len(self.values)].astype(np.intp)
        return sum(
            local[row_indices] * hub[relay_indices]
            for local, hub in zip(vectors.T, relays.T)
        )


def generate_label_noise(
    hashes: np.ndarray | pa.ChunkedArray, width: int, seed: int
) -> np.ndarray:
    """Generate uniform noise in [-1, 1) from label and seed alone, independent of partitioning."""
    salts = np.random.default_rng(seed).integers(2**64, size=width, dtype=np.uint64)
    bits = np.asarray(hashes).view(np.uint64)[:, None] + salts
    # The SplitMix64 finalizer (Steele, Lea and Flood, 2014).
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return ((bits ^ bits >> 31) >> 11) / 2.0**52 - 1


def _weighted_sums(
    vectors: np.ndarray,
    source: np.ndarray,
    values: Sequence[float],
    target: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Sum ``values[i] * vectors[source[i]]`` into row ``target[i]``, padding ``values`` with ones."""
    source = source.astype(np.intp)
    target = target.astype(np.intp)
    weights = np.append(values, np.ones(len(source) - len(values)))
    sums = np.empty((n_rows, vectors.shape[1]), order="F")
    for k, column in enumerate(vectors.T):
        sums[:, k] = np.bincount(target, column[source] * weights, n_rows)
    return sums
