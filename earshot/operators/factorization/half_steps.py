"""Half-steps that update one block's factor vectors while the other side is held fixed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import Enum
from functools import partial

import numpy as np

from earshot.operators.factorization.blocks import USERS, Block
from earshot.operators.factorization.resident import StepResult

# Keeps the relative change of a factor finite when it starts from zero.
EPSILON = 1e-10


class FitTarget(Enum):
    """The training objective, which determines the contents of an :class:`UpdateContext`."""

    FILLED_MATRIX = "all entries of the filled matrix"
    CELL_GRADIENTS = "the real ratings, by steps along their residuals"
    CELL_EQUATIONS = "the real ratings, by each label's own normal equations"


@dataclass(frozen=True)
class UpdateContext:
    """The inputs for updating one block's vectors X while the other side Y is held fixed.

    Attributes:
        side: ``USERS`` or ``ARTISTS``.
        vectors: X, one row per label.
        product: the block's rows of the matrix (the residuals for ``CELL_GRADIENTS``) times Y.
        gram: Y'Y over the entire other side.
        curvature: for each label, Y'Y over the vectors that it shares a cell with. This is the full
            matrix for ``CELL_EQUATIONS``, its trace for ``CELL_GRADIENTS``, and None otherwise.
    """

    side: int
    vectors: np.ndarray
    product: np.ndarray
    gram: np.ndarray
    curvature: np.ndarray | None = None

    @property
    def pull(self) -> np.ndarray:
        """The steepest descent direction of the squared error: the residuals times Y."""
        if self.curvature is None:
            return self.product - (self.gram @ self.vectors.T).T
        if self.curvature.ndim == 3:
            return self.product - np.einsum("nij,nj->ni", self.curvature, self.vectors)
        return self.product

    def of_model(self, columns: slice) -> UpdateContext:
        """Return the context for one of several jointly trained models of a filled matrix."""
        vectors = self.vectors[:, columns]
        product = self.product[:, columns]
        return replace(
            self, vectors=vectors, product=product, gram=self.gram[columns, columns]
        )


# An update rule returns a block's new vectors.
UpdateRule = Callable[[UpdateContext], np.ndarray]


@dataclass(frozen=True)
class FactorStats:
    """Aggregate statistics for one side's vectors X, whose size is independent of the data volume.

    Attributes:
        gram: X'X.
        overlap: the column-wise inner product of X with :attr:`UpdateContext.product`.
        cell_error: with auditing, the squared error on the cells stored on this side.
        cell_drift: with auditing, the largest change in their predictions since the previous audit.
        max_update: with auditing, the largest relative change in any factor.
    """

    gram: np.ndarray
    overlap: np.ndarray
    cell_error: float
    cell_drift: float
    max_update: float

    @classmethod
    def read(cls, sums: np.ndarray, maxima: np.ndarray, width: int) -> FactorStats:
        """Parse the aggregated sums and maxima that a :class:`HalfStep` reports for one matrix."""
        rows = sums[:-1].reshape(width + 1, width)
        return cls(rows[:-1], rows[-1], float(sums[-1]), *maxima.tolist())


@dataclass(frozen=True)
class TrainingConfig:
    """Settings that are fixed for a training run.

    Attributes:
        audit: whether to track changes in factors and predictions, at some extra cost.
        precision: the dtype used to store and shuffle vectors. Sums always use double precision.
    """

    target: FitTarget = FitTarget.FILLED_MATRIX
    audit: bool = False
    precision: type[np.floating] = np.float64

    def relays(self, block: Block, state: dict) -> np.ndarray:
        """Build the relays that a block sends to the other side from its ``state`` after a half-step."""
        n_matrices = block.base.shape[1]
        relays_per_matrix = map(
            self._send,
            map(block.of_matrix, range(n_matrices)),
            np.hsplit(state["vectors"], n_matrices),
            state["residuals"],
        )
        return np.hstack(
            [relays.astype(self.precision, copy=False) for relays in relays_per_matrix]
        )

    def _send(
        self, block: Block, vectors: np.ndarray, residuals: np.ndarray | None
    ) -> np.ndarray:
        """Build one matrix's relays: the other side's product terms, then any curvature terms."""
        if self.target is FitTarget.FILLED_MATRIX:
            return block.scatter(vectors, block.values)
        if self.target is FitTarget.CELL_GRADIENTS:
            weights = residuals
            curvature_terms = np.square(vectors).sum(axis=1, keepdims=True)
        else:
            rows, columns = np.triu_indices(vectors.shape[1])
            weights = block.values
            curvature_terms = vectors[:, rows] * vectors[:, columns]
        return np.hstack(
            [block.scatter(vectors, weights), block.scatter(curvature_terms)]
        )


@dataclass(frozen=True)
class HalfStep:
    """An update of one side using ``rule``. If ``rule`` is None, the vectors are sent unchanged."""

    setup: TrainingConfig
    side: int
    rule: UpdateRule | None = None

    def __call__(
        self,
        block: Block,
        state: dict,
        relays: np.ndarray | None,
        moments: np.ndarray | None,
    ) -> StepResult:
        """Update the vectors of each matrix in the block, which are concatenated column-wise."""
        n_matrices = block.base.shape[1]
        vectors = state["vectors"]
        relays = (
            np.zeros((block.bounds[-1], vectors.shape[1])) if relays is None else relays
        )
        results = map(
            self._move,
            map(block.of_matrix, range(n_matrices)),
            np.hsplit(vectors, n_matrices),
            map(np.asfortranarray, np.hsplit(relays, n_matrices)),
            [None] * n_matrices if moments is None else moments,
            state.get("predictions", [None] * n_matrices),
        )
        vectors, predictions, residuals, *aggregates = zip(*results)
        state = {
            "vectors": np.hstack(vectors),
            "predictions": predictions,
            "residuals": residuals,
        }
        return StepResult(
            state, partial(self.setup.relays, block, state), *map(np.array, aggregates)
        )

    def _move(
        self,
        block: Block,
        prev_vectors: np.ndarray,
        relays: np.ndarray,
        moments: np.ndarray | None,
        prev_predictions: np.ndarray | None,
    ) -> tuple:
        vectors = prev_vectors
        overlap = np.zeros(prev_vectors.shape[1])
        if self.rule:
            context = self._receive(block, prev_vectors, relays, moments)
            vectors = np.asfortranarray(self.rule(context), self.setup.precision)
            overlap = np.einsum("ij,ij->j", vectors, context.product)
        predictions, error, maxima = None, 0.0, (0.0, 0.0)
        if self.setup.audit:
            # An iteration ends with the artist update, so users audit it with pre-update vectors.
            predictions = block.predict(
                prev_vectors if self.side == USERS else vectors, relays
            )
            error = np.sum((block.values - predictions) ** 2)
            drift = (
                0.0
                if prev_predictions is None
                else np.abs(predictions - prev_predictions).max(initial=0.0)
            )
            maxima = drift, _max_relative_change(prev_vectors, vectors)

        residuals = None
        if self.setup.target is FitTarget.CELL_GRADIENTS:
            residuals = block.values - block.predict(vectors, relays)
        vectors_f64 = vectors.astype(float, copy=False)
        gram = vectors_f64.T @ vectors_f64
        sums = np.concatenate([gram.ravel(), overlap, [error]])
        return (
            vectors,
            predictions,
            residuals,
            np.vstack([gram, block.base @ vectors_f64]),
            sums,
            maxima,
        )

    def _receive(
        self, block: Block, vectors: np.ndarray, relays: np.ndarray, moments: np.ndarray
    ) -> UpdateContext:
        gram, width = moments[:-1], moments.shape[1]
        if self.setup.target is FitTarget.FILLED_MATRIX:
            return UpdateContext(
                self.side, vectors, block.multiply(relays, moments[-1]), gram
            )
        # A block whose labels have no cells receives no relays, so its curvatures are all zero.
        curvature_terms = (
            block.gather(relays[:, width:])
            if len(relays)
            else np.zeros((len(vectors), 1))
        )
        if self.setup.target is FitTarget.CELL_GRADIENTS:
            weights = block.values - block.predict(vectors, relays)
            curvature = curvature_terms
        else:
            rows, columns = np.triu_indices(width)
            weights = block.values
            curvature = np.empty((len(vectors), width, width))
            curvature[:, rows, columns] = curvature[:, columns, rows] = curvature_terms
        return UpdateContext(
            self.side,
            vectors,
            block.gather(relays[:, :width], weights),
            gram,
            curvature,
        )


def _max_relative_change(before: np.ndarray, after: np.ndarray) -> float:
    scale = before + EPSILON
    change = np.divide(
        after - before, scale, out=np.zeros_like(scale), where=scale != 0
    )
    return float(np.abs(change).max(initial=0.0))
