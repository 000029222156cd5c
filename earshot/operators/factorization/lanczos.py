"""Truncated SVD that finds all components above a threshold without knowing the rank in advance.

Uses block Lanczos on AA' with thick restarts (Wu and Simon, 2000). The orthonormal basis is stored
in the artist blocks. Each step multiplies only the newest basis vectors by AA', so its cost is
independent of the number of components found, and no component is computed twice. The driver
collects only the Gram matrix of the basis and sends back a linear transform to apply to the basis.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np

from earshot.operators.factorization.blocks import (
    ARTISTS,
    USERS,
    Block,
    generate_label_noise,
)
from earshot.operators.factorization.layout import BlockLayout, measure
from earshot.operators.factorization.resident import TrainingState, StepResult
from earshot.operators.factorization.svd import Decomposition, Spectrum
from earshot.operators.matrix import FilledMatrix

BLOCK_WIDTH = 16
# Oversampling: how far the block width may exceed the maximum number of components above threshold.
EXTRA_WIDTH = 3
# Number of basis vectors retained at a restart in addition to those above the threshold.
EXTRA_VECTORS = 64
MIN_STEPS = 3
# A component has converged when its relative residual is within TOLERANCE. The first one below the
# threshold only needs enough accuracy to confirm that it is below.
TOLERANCE = 1e-5
LOOSE_TOLERANCE = 0.02
# Values within this relative distance may be a single repeated eigenvalue.
CLUSTER_WIDTH = 0.01
# A vector is linearly dependent if less than this fraction of its squared norm is outside the basis.
ZERO_TOLERANCE = 1e-11


class RitzApproximation(NamedTuple):
    """Ritz values (estimated squared singular values) in descending order, with their residuals.

    Multiplying the artist vectors in ``blocks`` by ``mix`` gives the singular vectors.
    """

    blocks: TrainingState
    values: np.ndarray
    residuals: np.ndarray
    mix: np.ndarray

    def first(self, n: int) -> RitzApproximation:
        return RitzApproximation(
            self.blocks, self.values[:n], self.residuals[:n], self.mix[:, :n]
        )

    def above(self, cutoff: float, n_extra: int = 0) -> RitzApproximation:
        return self.first(np.count_nonzero(self.values > cutoff) + n_extra)

    def has_settled(self, cutoff: float) -> bool:
        _, values, residuals, _ = self.above(cutoff, 1)
        margins = np.minimum(cutoff - values, LOOSE_TOLERANCE * cutoff)
        return bool(np.all(residuals <= np.maximum(TOLERANCE * values, margins)))


def decompose_above_threshold(
    matrix: FilledMatrix, threshold: float, seed: int = 0, max_steps: int = 500
) -> Decomposition:
    """Compute all components of one matrix whose singular values exceed the scaled ``threshold``.

    A single run resolves a value's multiplicity only up to the block width. If it reaches that
    limit, its components are locked and another run starts from fresh random vectors orthogonal
    to them.
    """
    if threshold <= 0:
        raise ValueError("the threshold must be positive")
    if not (shapes := measure(matrix)):
        return Decomposition({}, BlockLayout.of(matrix, 0).unpack(None, []))
    (shape,) = shapes.values()
    cutoff = (threshold * Spectrum(shape.n_artists, shape.n_users).scale) ** 2
    # All components except the rank-one fill term come from the cells, which bounds the basis size.
    max_rank = min(
        1 + math.floor(shape.cell_energy / cutoff), shape.n_artists, shape.n_users
    )
    width = min(BLOCK_WIDTH, max_rank + EXTRA_WIDTH)
    # Only artists store the full basis. Cells and users handle one Lanczos block, then the result.
    amortized_basis_width = (
        (max_rank + EXTRA_VECTORS + 2 * width) * shape.n_artists / shape.n_rows
    )
    layout = BlockLayout.of(
        matrix, max(width + 1, max_rank) + math.ceil(amortized_basis_width)
    )
    blocks = layout.settle(lambda side, labels: labels["base"].to_numpy()[:, None])

    locked = RitzApproximation(blocks, np.zeros(0), np.zeros(0), np.zeros((1, 0)))
    step_counter = count(1)
    for run in count():
        for run_steps, ritz in enumerate(
            _iterate_lanczos(locked, cutoff, width, seed + run), 1
        ):
            converged = (
                run_steps >= MIN_STEPS
                and ritz.has_settled(cutoff)
                or not ritz.residuals.any()
            )
            if converged or next(step_counter) >= max_steps:
                break
        new_values = ritz.above(cutoff).values[len(locked.values) :]
        locked = ritz.above(cutoff)
        window_minima = new_values[width - 1 :]
        if not converged or np.all(
            window_minima < (1 - CLUSTER_WIDTH) * new_values[: len(window_minima)]
        ):
            break

    sigma = np.sqrt(locked.values)
    blocks, _ = locked.blocks.run(
        [(ARTISTS, partial(_mix_and_send, locked.mix, 0)), (USERS, _multiply_and_send)]
    )
    model = layout.unpack(blocks, [[np.diag(sigma**-0.5), np.diag(sigma**0.5)]])
    residual_energy = max(shape.energy - math.fsum(locked.values), 0.0)
    spectrum = Spectrum(
        shape.n_artists, shape.n_users, tuple(sigma.tolist()), residual_energy
    )
    return Decomposition({(): spectrum}, model, converged)


def _iterate_lanczos(
    retained: RitzApproximation, cutoff: float, width: int, seed: int
) -> Iterator[RitzApproximation]:
    """Yield successive Ritz approximations, starting from ``retained`` plus random vectors."""
    # The fill values dominate, so isolate them in the first vector to avoid masking other directions.
    known_mix = retained.mix if len(retained.values) else np.eye(1)
    blocks, [[(gram, _)]] = retained.blocks.run(
        [(ARTISTS, partial(_append_random_vectors, known_mix, width, seed))]
    )
    n_known = known_mix.shape[1]
    known_basis = (
        np.eye(n_known)
        if len(retained.values)
        else _orthonormalize_new_columns(gram[:1, :1], 0)[0]
    )
    mix = _hstack_padded(known_basis, _orthonormalize_new_columns(gram, n_known)[0])
    while True:
        n_retained = len(retained.values)
        n_basis = mix.shape[1]
        steps = [
            (ARTISTS, partial(_mix_and_send, mix, n_retained)),
            (USERS, _multiply_and_send),
            (ARTISTS, _extend_basis),
        ]
        blocks, [*_, [(gram, _)]] = blocks.run(steps)
        # The upper triangle of Q'AA'Q: known for the retained vectors, computed for the new ones.
        projected = np.triu(
            _hstack_padded(np.diag(retained.values), gram[:n_basis, n_basis:])
        )
        whitening = np.linalg.inv(np.linalg.cholesky(gram[:n_basis, :n_basis]))
        eigvals, eigvecs = np.linalg.eigh(
            whitening @ (projected + np.triu(projected, 1).T) @ whitening.T
        )
        eigvecs = whitening.T @ eigvecs[:, ::-1]
        directions, coefficients = _orthonormalize_new_columns(gram, n_basis)
        residuals = np.linalg.norm(coefficients @ eigvecs[n_retained:], axis=0)
        ritz = RitzApproximation(
            blocks, eigvals[::-1], residuals, _hstack_padded(eigvecs, directions[:, :0])
        )
        yield ritz
        retained = ritz.above(cutoff, EXTRA_VECTORS)
        mix = np.hstack([retained.mix, directions])


def _orthonormalize_new_columns(
    gram: np.ndarray, n_basis: int
) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormalize the trailing columns of X against its first ``n_basis``, given only X'X.

    Returns a transform that maps X to the new orthonormal directions, and the coefficients of the
    trailing columns along those directions.
    """
    projection = np.linalg.pinv(gram[:n_basis, :n_basis]) @ gram[:n_basis, n_basis:]
    residual_gram = gram[n_basis:, n_basis:] - gram[n_basis:, :n_basis] @ projection
    norms = np.sqrt(np.diag(gram)[n_basis:])
    norms = np.where(norms > 0, norms, 1.0)
    eigvals, eigvecs = np.linalg.eigh(residual_gram / np.outer(norms, norms))
    eigvecs = eigvecs[:, eigvals > ZERO_TOLERANCE]
    sigma = np.sqrt(eigvals[eigvals > ZERO_TOLERANCE])
    orthogonalizer = np.vstack([-projection, np.eye(len(norms))])
    return (
        orthogonalizer @ (eigvecs / sigma / norms[:, None]),
        (eigvecs * sigma).T * norms,
    )


def _hstack_padded(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Stack two matrices horizontally, zero-padding the bottom of ``left`` to match ``right``."""
    return np.hstack([np.pad(left, [(0, len(right) - len(left)), (0, 0)]), right])


def _append_random_vectors(
    mix: np.ndarray, width: int, seed: int, block: Block, state: dict, *_
) -> StepResult:
    return _emit_gram_matrix(
        state["vectors"] @ mix, generate_label_noise(block.hashes, width, seed)
    )


def _mix_and_send(
    mix: np.ndarray, first_sent: int, block: Block, state: dict, *_
) -> StepResult:
    return _emit_vectors(block.of_matrix(0), state["vectors"] @ mix, first_sent)


def _multiply_and_send(
    block: Block, state: dict, relays: np.ndarray | None, moments: np.ndarray
) -> StepResult:
    relays = np.zeros((0, len(moments))) if relays is None else relays
    return _emit_vectors(
        block.of_matrix(0), block.of_matrix(0).multiply(relays, moments), 0
    )


def _extend_basis(
    block: Block, state: dict, relays: np.ndarray, moments: np.ndarray
) -> StepResult:
    return _emit_gram_matrix(
        state["vectors"], block.of_matrix(0).multiply(relays, moments)
    )


def _emit_vectors(block: Block, vectors: np.ndarray, start_column: int) -> StepResult:
    outgoing = np.asfortranarray(vectors[:, start_column:])
    build_relays = partial(block.scatter, outgoing, block.values)
    return StepResult({"vectors": vectors}, build_relays, block.base @ outgoing)


def _emit_gram_matrix(*parts: np.ndarray) -> StepResult:
    vectors = np.hstack(parts)
    return StepResult({"vectors": vectors}, sums=vectors.T @ vectors)
