"""Alternating updates of user and artist factors, shared by all the factorizations.

The filled matrix is ``A = f 1' + S``: each artist's fill value in every column, plus a sparse ``S``
that holds ``rating - fill`` at the observed cells. Hence ``A U = f (1'U) + S U`` and ``A'V =
1 (f'V) + S'V``. An update rule needs only these products and the small Gram matrices, so the cost
scales with the number of cells and labels rather than with artists times users.

Updating one side, a *half-step*, takes one task per block and one shuffle of relay messages. Cells
and factor vectors stay in their partitions; see :mod:`resident`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, chain
from typing import TypeVar

import numpy as np

from earshot.operators.factorization.blocks import ARTISTS, USERS
from earshot.operators.factorization.half_steps import (
    HalfStep,
    UpdateRule,
    TrainingConfig,
    FitTarget,
    FactorStats,
    UpdateContext,
)
from earshot.operators.factorization.layout import (
    BlockLayout,
    MatrixKey,
    MatrixStats,
    VectorInitializer,
    measure,
)
from earshot.operators.factorization.resident import StepReport, TrainingState
from earshot.operators.factors import FactorModel
from earshot.operators.matrix import FilledMatrix
from earshot.session import run_pipelined
from earshot.sources.workspace import trigger_shuffle_cleanup

# The vectors from every iteration of a job stay cached until the next job starts.
ITERATIONS_PER_JOB = 9
# Above this load, each half-step runs as a separate job and frees the previous one's data.
MAX_CHAINED_LOAD = 12_000_000

Fit = TypeVar("Fit")


class NotConvergedError(RuntimeError):
    """Raised when a model hits its iteration limit and the job has no output to record that in."""


@dataclass(frozen=True)
class Iteration:
    """Metrics for one matrix's model after a user update followed by an artist update.

    ``cell_error`` and ``cell_drift`` cover all cells. They and ``max_update`` are 0 unless auditing
    is enabled.
    """

    shape: MatrixStats
    users: FactorStats
    artists: FactorStats
    cell_error: float
    cell_drift: float

    @property
    def max_update(self) -> float:
        return max(self.users.max_update, self.artists.max_update)

    def squared_error(self, columns: slice = slice(None)) -> float:
        """Return the squared error over all entries, as ``|A|^2 - 2<A, VU'> + |VU'|^2``."""
        model_squared_norm = (self.users.gram * self.artists.gram)[
            columns, columns
        ].sum()
        error = (
            self.shape.energy
            - 2 * self.artists.overlap[columns].sum()
            + model_squared_norm
        )
        return max(float(error), 0.0)

    def rmse(self, columns: slice = slice(None)) -> float:
        return math.sqrt(self.squared_error(columns) / self.shape.n_entries)


@dataclass(frozen=True)
class Trainer:
    """An immutable training snapshot. :meth:`advance` returns a new one and leaves this one usable.

    ``blocks`` is None if the layout has no entries.
    """

    layout: BlockLayout
    setup: TrainingConfig
    blocks: TrainingState | None

    @classmethod
    def begin(
        cls,
        matrix: FilledMatrix,
        width: int,
        start: FactorModel | VectorInitializer,
        config: TrainingConfig = TrainingConfig(),
    ) -> Trainer:
        """Partition a matrix into blocks and initialize vectors of ``width`` components.

        ``start`` is an initializer function or a stored model. Labels missing from a stored model
        get a default vector.
        """
        layout = BlockLayout.of(matrix, width, config.target)
        return cls(
            layout,
            config,
            layout.settle(start, config.precision) if layout.shapes else None,
        )

    @property
    def is_large(self) -> bool:
        """Whether the relays and vectors of many half-steps are too large to retain at once."""
        return self.layout.load > MAX_CHAINED_LOAD

    def advance(
        self,
        rule: UpdateRule,
        n_iterations: int,
        keep_start: bool = True,
        keep_intermediate: bool = False,
        stop_condition: Callable[[FactorStats], bool] | None = None,
    ) -> tuple[Trainer, dict[MatrixKey, list[Iteration]]]:
        """Run alternating updates with ``rule``; return the new trainer and per-iteration metrics.

        If ``keep_start`` is False, this snapshot must not be reused. If ``keep_intermediate`` is
        True, a large run retains the vectors of all these iterations. A large run also stops early
        once ``stop_condition`` holds for both sides.

        Raises:
            FloatingPointError: if the loss becomes non-finite.
        """
        if self.blocks is None:
            return self, {}
        blocks, init_steps = self.blocks, (
            self._opening() if self.blocks.sender is None else []
        )
        spark = self.layout.cells.sparkSession
        # Cells in user blocks are audited when those blocks next receive the artist vectors.
        audit_step = self._turns()[0] if self.setup.audit else None

        def generate_jobs() -> Iterator[Callable[[], list[StepReport]]]:
            nonlocal blocks
            for offset in range(0, n_iterations, ITERATIONS_PER_JOB):
                update_steps = self._turns(rule) * min(
                    n_iterations - offset, ITERATIONS_PER_JOB
                )
                final_step = (
                    audit_step if offset + ITERATIONS_PER_JOB >= n_iterations else None
                )
                blocks, job = blocks.plan(
                    update_steps if offset else init_steps + update_steps, final_step
                )
                yield job

        def should_stop(report: StepReport) -> bool:
            return all(map(stop_condition, self._totals(report)))

        if self.is_large and n_iterations:
            trigger_shuffle_cleanup(spark)
            steps, build_relays = (
                init_steps + self._turns(rule) * n_iterations,
                self.setup.relays,
            )
            blocks, reports = blocks.run_singly(
                steps,
                build_relays,
                audit_step,
                keep_start,
                keep_intermediate,
                stop_condition and should_stop,
                len(init_steps),
            )
        else:
            reports = chain.from_iterable(run_pipelined(spark, generate_jobs()))
        step_stats = [self._totals(report) for report in reports][len(init_steps) :]

        def summarize_iteration(
            matrix_index: int, shape: MatrixStats, step: int
        ) -> Iteration:
            user_stats = step_stats[step][matrix_index]
            artist_stats = step_stats[step + 1][matrix_index]
            audit_stats = (
                [artist_stats, step_stats[step + 2][matrix_index]]
                if self.setup.audit
                else [artist_stats]
            )
            error = sum(s.cell_error for s in audit_stats)
            drift = max(s.cell_drift for s in audit_stats)
            return Iteration(shape, user_stats, artist_stats, error, drift)

        return replace(self, blocks=blocks), {
            key: [
                summarize_iteration(matrix_index, shape, 2 * i)
                for i in range(len(step_stats) // 2)
            ]
            for matrix_index, (key, shape) in enumerate(self.layout.shapes.items())
        }

    def converge(
        self,
        rule: UpdateRule,
        has_converged: Callable[[Iteration, Iteration], bool],
        check_intervals: Iterable[int],
        max_iterations: int,
    ) -> tuple[Trainer, dict[MatrixKey, list[Iteration]], bool]:
        """Train until ``has_converged`` holds for the last two iterations of every matrix.

        ``check_intervals`` gives the number of iterations to run before each convergence check.
        Returns the new trainer, the iteration histories, and whether training converged within
        ``max_iterations``. This snapshot must not be reused afterwards.
        """
        if max_iterations < 1:
            raise ValueError("training needs at least one iteration")
        trainer, n_completed = self, 0
        histories: dict[MatrixKey, list[Iteration]] = {
            key: [] for key in self.layout.shapes
        }
        for interval in check_intervals:
            interval = min(interval, max_iterations - n_completed)
            trainer, new_iterations = trainer.advance(rule, interval, keep_start=False)
            n_completed += interval
            for key, iterations in new_iterations.items():
                histories[key] += iterations
            if all(
                len(history) > 1 and has_converged(*history[-2:])
                for history in histories.values()
            ):
                return trainer, histories, True
            if n_completed >= max_iterations:
                break
        return trainer, histories, False

    def model(
        self, transforms: Mapping[MatrixKey, Sequence[np.ndarray]] | None = None
    ) -> FactorModel:
        """Return the current vectors by label, applying any per-matrix (user, artist) transforms."""
        identities = [np.eye(self.layout.width)] * 2
        ordered_transforms = [
            transforms[key] if transforms else identities for key in self.layout.shapes
        ]
        return self.layout.unpack(self.blocks, ordered_transforms)

    def discard(self) -> None:
        """Release this run's disk and memory. Call once its model is saved or no longer needed."""
        if self.blocks:
            self.blocks.drop()

    def _turns(self, rule: UpdateRule | None = None) -> list[tuple[int, HalfStep]]:
        return [(side, HalfStep(self.setup, side, rule)) for side in (USERS, ARTISTS)]

    def _opening(self) -> list[tuple[int, HalfStep]]:
        """Return the initial half-steps, which send vectors to the other side without updating them.

        The first user update needs the artist vectors. Auditing and gradient updates require
        predictions for all cells, so they need the vectors of both sides.
        """
        needs_predictions = (
            self.setup.audit or self.setup.target is FitTarget.CELL_GRADIENTS
        )
        return self._turns() if needs_predictions else self._turns()[1:]

    def _totals(self, report: StepReport) -> list[FactorStats]:
        """Parse a half-step's report into statistics for each matrix."""
        totals = [
            FactorStats.read(*aggregates, self.layout.width)
            for grid in report
            for aggregates in zip(*grid)
        ]
        if not all(np.isfinite(stats.gram).all() for stats in totals):
            raise FloatingPointError("training diverged: the loss is no longer finite")
        return totals


def is_large(matrix: FilledMatrix, width: int) -> bool:
    """Return whether fitting the filled matrix at this ``width`` exceeds ``MAX_CHAINED_LOAD``."""
    return (
        width * sum(shape.n_rows for shape in measure(matrix).values())
        > MAX_CHAINED_LOAD
    )


def require_converged(fit: Fit) -> Fit:
    """Return ``fit`` if it converged; otherwise raise :class:`NotConvergedError`."""
    if not fit.converged:
        raise NotConvergedError(
            f"the {type(fit).__name__} did not converge in its iterations"
        )
    return fit


def model_column_slices(ranks: Iterable[int]) -> list[slice]:
    """Return the column slices of models packed into one wide vector to share every shuffle."""
    offsets = [0, *accumulate(ranks)]
    return [slice(start, end) for start, end in zip(offsets, offsets[1:])]


def combine_rules(rules: Sequence[UpdateRule], columns: Sequence[slice]) -> UpdateRule:
    """Return an update rule that applies each of ``rules`` to its own model's columns."""

    def apply_rules(context: UpdateContext) -> np.ndarray:
        return np.hstack(
            [
                rule(context.of_model(model_columns))
                for rule, model_columns in zip(rules, columns)
            ]
        )

    return apply_rules
