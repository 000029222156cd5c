"""Blocks with a fixed partitioning throughout training, and the message passing between them.

Cells and vectors are cached with one block pair per partition, and only the message payloads
(``relays``) are shuffled. This is the library's only use of RDDs. A DataFrame loses its known
partitioning after a Python transformation, so Spark would needlessly reshuffle every new set of
vectors.

The blocks of one side also need aggregates over the other, such as its Gram matrix. These are sent
with the payloads, so that many steps run as one job. With many pairs, routing uses a grid: each
pair sends only to its own row, where the aggregates are summed and forwarded along the columns.
Each of n pairs thus has about 2 * sqrt(n) peers instead of n.

A job retains all its shuffle files and states until it ends. A large matrix therefore runs one step
per job: each step checkpoints its vectors, then deletes its shuffle files and the previous vectors.
"""

from __future__ import annotations

import gc
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from earshot.operators.factorization.blocks import ARTISTS, USERS, Block
from earshot.session import PickledByValue
from earshot.sources.workspace import drop_checkpoint

# Maximum number of block pairs for direct all-to-all messaging.
FEW_PAIRS = 64
# Checkpoint interval; limits recomputation after an executor loss to about this many steps.
TURNS_PER_CHECKPOINT = 40
# A worker with more GC-tracked objects than this before a step has loaded additional libraries.
MANY_OBJECTS = 20_000


@dataclass(frozen=True)
class BlockGrid:
    """The consecutive block ``pairs`` that hold one matrix, in row-major order."""

    pairs: range
    n_columns: int

    @classmethod
    def of(cls, first: int, n_pairs: int) -> BlockGrid:
        """Build a grid of at least ``n_pairs``: one row up to ``FEW_PAIRS``, else nearly square."""
        n_rows = 1 if n_pairs <= FEW_PAIRS else math.isqrt(n_pairs)
        n_columns = math.ceil(n_pairs / n_rows)
        return cls(range(first, first + n_rows * n_columns), n_columns)

    def row(self, pair: int) -> range:
        first = pair - self.pairs.index(pair) % self.n_columns
        return range(first, first + self.n_columns)

    def column(self, pair: int) -> range:
        return self.pairs[self.pairs.index(pair) % self.n_columns :: self.n_columns]


class StepResult(NamedTuple):
    """The output of one training step on one block.

    Attributes:
        state: the block's updated state, including at least ``vectors``.
        relays: builds the payloads to send to the other side, if any.
        moments: statistics that are summed over the whole side and sent with the payloads.
        sums, maxima: metrics for the driver, aggregated over the whole side.
    """

    state: dict[str, np.ndarray]
    relays: Callable[[], np.ndarray] | None = None
    moments: np.ndarray | float = 0.0
    sums: np.ndarray | float = 0.0
    maxima: np.ndarray | float = 0.0


# Takes a block, its state, and the other side's latest payloads and moments (both None if absent).
StepFn = Callable[[Block, dict, np.ndarray | None, np.ndarray | None], StepResult]
# Builds a block's payloads from the state after its latest step.
MessageFn = Callable[[Block, dict], np.ndarray]
# The ``sums`` and ``maxima`` of one step, for each grid.
StepReport = list[tuple[np.ndarray, np.ndarray]]
# A message between pairs: the sender's index, moments, and payloads keyed by destination pair.
BlockMessage = tuple[int, np.ndarray, dict[int, np.ndarray]]


@dataclass(frozen=True)
class TrainingState:
    """A snapshot of all blocks during training.

    Each RDD has one value per pair, which is None for a block with no labels.

    Attributes:
        origin: the checkpoint of the blocks' labels and cells.
        start: checkpoints of each side's initial states, deletable once training has moved on.
        labels, cells, states: one RDD for the users and one for the artists.
        sender: the side that was updated last, if the other side is next.
        path: each side's state history, before and after each of its steps in the last job.
        age: the number of steps since the states were checkpointed.
    """

    grids: Sequence[BlockGrid]
    origin: RDD
    start: Sequence[RDD]
    labels: Sequence[RDD]
    cells: Sequence[RDD]
    states: Sequence[RDD]
    sender: int | None = None
    path: Sequence[Sequence[RDD]] = ((), ())
    age: int = 0

    @classmethod
    def settle(cls, blocks: RDD, grids: Sequence[BlockGrid]) -> TrainingState:
        """Partition and checkpoint ``blocks``: ``labels``, ``cells`` and ``state`` by block ID."""

        def join_sides(pair: int, records: Iterable[tuple]) -> Iterator[tuple]:
            yield pair, {block_id % 2: fields for _, (block_id, fields) in records}

        def clear_states(sides: dict) -> dict:
            return {side: fields | {"state": None} for side, fields in sides.items()}

        def split_by_side(pairs: RDD, field_name: str) -> list[RDD]:
            return [
                pairs.mapValues(
                    lambda sides, side=side: sides.get(side, {}).get(field_name)
                )
                for side in (USERS, ARTISTS)
            ]

        partitioned = blocks.keyBy(lambda block: block[0] // 2).partitionBy(
            grids[-1].pairs.stop
        )
        # Reading one partition builds all blocks, so their upstream shuffles can be cleaned up.
        partitioned.context.runJob(
            partitioned, lambda records: [sum(1 for _ in records)], partitions=[0]
        )
        blocks.cleanShuffleDependencies(blocking=True)
        pairs = partitioned.mapPartitionsWithIndex(
            join_sides, preservesPartitioning=True
        )
        block_checkpoint = _stored(pairs.mapValues(clear_states))
        states = [_stored(rdd) for rdd in split_by_side(pairs, "state")]
        partitioned.cleanShuffleDependencies(blocking=True)
        cells = [_persist(rdd) for rdd in split_by_side(block_checkpoint, "cells")]
        return cls(
            grids,
            block_checkpoint,
            states,
            split_by_side(block_checkpoint, "labels"),
            cells,
            states,
        )

    def run(
        self, turns: Sequence[tuple[int, StepFn]]
    ) -> tuple[TrainingState, list[StepReport]]:
        """Run every ``(side, step)`` in ``turns`` in a single job; this snapshot remains valid."""
        next_state, job = self.plan(turns)
        return next_state, job()

    def plan(
        self,
        turns: Sequence[tuple[int, StepFn]],
        dry_run_step: tuple[int, StepFn] | None = None,
    ) -> tuple[TrainingState, Callable[[], list[StepReport]]]:
        """Return the lazy snapshot after ``turns``, and a job that runs and reports on each step.

        ``dry_run_step`` is an extra step whose metrics are reported but whose state is discarded.
        """
        all_steps = [*turns, dry_run_step] if dry_run_step else turns
        # Broadcast the step functions to keep their code out of every later step's lineage.
        tasks = [partial(_run_block_step, self.grids, step) for _, step in all_steps]
        broadcast_tasks = self.cells[0].context.broadcast(PickledByValue(tasks))

        def make_task(step_index: int, continues_log: bool) -> Callable:
            return lambda pair, records: broadcast_tasks.value[step_index](
                continues_log, pair, records
            )

        history = [[state] for state in self.states]
        sender = self.sender
        log_keys = []
        for step_index, (side, _) in enumerate(all_steps):
            incoming = (
                [self._exchange(history[sender][-1])] if sender == 1 - side else []
            )
            inputs = zip_partitions(self.cells[side], history[side][-1], *incoming)
            log_keys.append((side, len(history[side]) - 1))
            updated = inputs.mapPartitionsWithIndex(
                make_task(step_index, len(history[side]) > 1), True
            )
            history[side].append(
                _persist(updated) if step_index < len(turns) else updated
            )
            sender = side

        latest_states = {
            side: rdds[-1] for side, rdds in enumerate(history) if len(rdds) > 1
        }
        if dry_run_step:
            history[dry_run_step[0]].pop()
        states = [rdds[-1] for rdds in history]
        steps_since_checkpoint = self.age + len(turns)
        if steps_since_checkpoint >= TURNS_PER_CHECKPOINT and all(
            len(rdds) > 1 for rdds in history
        ):
            steps_since_checkpoint = 0
            for state in states:
                state.checkpoint()

        def run_job() -> list[StepReport]:
            for rdd in (state for rdds in self.path for state in rdds[:-1]):
                rdd.unpersist()
            log = self._read_logs(latest_states)
            return [
                [log[(grid.pairs.start, *key)] for grid in self.grids]
                for key in log_keys
            ]

        return (
            replace(
                self,
                states=states,
                sender=turns[-1][0],
                path=history,
                age=steps_since_checkpoint,
            ),
            run_job,
        )

    def run_singly(
        self,
        turns: Sequence[tuple[int, StepFn]],
        send: MessageFn,
        dry_run_step: tuple[int, StepFn] | None = None,
        keep_start: bool = True,
        keep_path: bool = False,
        should_stop: Callable[[StepReport], bool] | None = None,
        n_warmup_steps: int = 0,
    ) -> tuple[TrainingState, list[StepReport]]:
        """Run each step in ``turns`` as a separate job, so at most one exchange is on disk.

        States are checkpointed without payloads, which ``send`` builds at shuffle time. A replaced
        state is deleted unless it belongs to this snapshot or ``keep_path`` is set. If
        ``keep_start`` is false, this snapshot's states are deleted too and it cannot be reused.

        After the first ``n_warmup_steps``, training stops early at an artist step if
        ``should_stop`` is true for both its report and that of the preceding user step.
        """
        history = [[state] for state in self.states]
        sender = self.sender
        latest_states = {}
        log_keys = []

        def get_latest_report(side: int) -> StepReport:
            log = self._read_logs({side: latest_states[side]})
            latest_key = max(key for key in log_keys if key[0] == side)
            return [log[(grid.pairs.start, *latest_key)] for grid in self.grids]

        while (step_index := len(log_keys)) < len(turns) + bool(dry_run_step):
            side, step = turns[step_index] if step_index < len(turns) else dry_run_step
            incoming = []
            if sender == 1 - side:
                sender_inputs = zip_partitions(self.cells[sender], history[sender][-1])
                outgoing = sender_inputs.mapPartitionsWithIndex(
                    partial(_send_from_state, self.grids, send)
                )
                incoming.append(self._exchange(outgoing))
            inputs = zip_partitions(self.cells[side], history[side][-1], *incoming)
            log_keys.append(
                (side, sum(side == previous_side for previous_side, _ in log_keys))
            )
            task = partial(
                _run_block_step, self.grids, step, side in latest_states, sends=False
            )
            latest_states[side], sender = (
                inputs.mapPartitionsWithIndex(task, True),
                side,
            )
            if step_index < len(turns):
                history[side].append(_stored(latest_states[side]))
                is_initial_state = history[side][-2] is self.states[side]
                if not (keep_path or is_initial_state and keep_start):
                    drop_checkpoint(history[side].pop(-2))
                can_stop = (
                    should_stop and side == ARTISTS and step_index >= n_warmup_steps
                )
                if (
                    can_stop
                    and should_stop(get_latest_report(ARTISTS))
                    and should_stop(get_latest_report(USERS))
                ):
                    turns = turns[: step_index + 1]
            if len(log_keys) == len(turns) + bool(dry_run_step):
                log = self._read_logs(latest_states)
            for shuffled in incoming:
                shuffled.cleanShuffleDependencies(blocking=True)

        next_state = replace(
            self,
            states=[rdds[-1] for rdds in history],
            sender=turns[-1][0],
            path=history,
        )
        return next_state, [
            [log[(grid.pairs.start, *key)] for grid in self.grids] for key in log_keys
        ]

    def multiply(
        self, side: int, sources: Sequence[RDD], read: Callable[..., np.ndarray]
    ) -> RDD:
        """Multiply one side's rows of the imputed matrix by vectors from the other side.

        ``read`` builds a block's vectors from its values in ``sources``. The product is
        checkpointed and the shuffle files are deleted.
        """
        inputs = zip_partitions(self.cells[1 - side], *sources)
        outgoing = inputs.mapPartitionsWithIndex(
            partial(_send_vectors, self.grids, read)
        )
        shuffled = self._exchange(outgoing)
        product = _stored(
            zip_partitions(self.cells[side], shuffled).mapPartitionsWithIndex(
                _multiply_block, True
            )
        )
        shuffled.cleanShuffleDependencies(blocking=True)
        return product

    def drop_path(self) -> None:
        """Delete the earlier states retained by :meth:`run_singly`."""
        for rdd in (state for rdds in self.path for state in rdds[:-1]):
            drop_checkpoint(rdd)

    def drop_states(self) -> None:
        """Delete this snapshot's vectors. Earlier snapshots that were retained remain valid."""
        for rdd in self.states:
            drop_checkpoint(rdd)

    def drop(self) -> None:
        """Delete the blocks and their vectors, invalidating every snapshot of this training run."""
        self.drop_path()
        for rdd in (*self.states, *self.start, *self.cells, self.origin):
            drop_checkpoint(rdd)

    def _exchange(self, outgoing: RDD) -> RDD:
        n_pairs = self.grids[-1].pairs.stop
        messages = outgoing.flatMap(
            lambda record: record[1]["parcels"] if record[1] else ()
        )
        shuffled = messages.partitionBy(n_pairs)
        if any(len(grid.pairs) > grid.n_columns for grid in self.grids):
            forwarded = shuffled.mapPartitionsWithIndex(
                partial(_forward_messages, self.grids)
            )
            shuffled = forwarded.partitionBy(n_pairs)
        # Both hold pickled batches. Share the deserializer so a union won't reserialize in Python.
        shuffled._jrdd_deserializer = outgoing._jrdd_deserializer
        return shuffled

    def _read_logs(
        self, latest_states: dict[int, RDD]
    ) -> dict[tuple[int, int, int], tuple]:
        """Collect sums and maxima keyed by (grid's first pair, side, side's step in the job)."""
        grids, sides = self.grids, list(latest_states)

        def extract_entries(pair: int, records: Iterable[tuple]) -> Iterator[tuple]:
            first = _find_grid(grids, pair).pairs.start
            for (_, state), side in zip(records, sides):
                for step_index, metrics in enumerate(state["log"] if state else ()):
                    yield (first, side, step_index), metrics

        log_entries = zip_partitions(*latest_states.values()).mapPartitionsWithIndex(
            extract_entries
        )
        return reduce_summaries(
            log_entries, lambda a, b: (a[0] + b[0], np.maximum(a[1], b[1]))
        )


def zip_partitions(*rdds: RDD) -> RDD:
    """Concatenate matching partitions of co-partitioned ``rdds`` in order, without a shuffle."""
    return rdds[0].context.union(list(rdds))


def reduce_summaries(summaries: RDD, merge: Callable[[Any, Any], Any]) -> dict:
    """Reduce small values by a low-cardinality key and collect them on the driver.

    Uses a tree reduction when there are many partitions.
    """

    def merge_item(acc: dict, item: tuple) -> dict:
        key, value = item
        acc[key] = merge(acc[key], value) if key in acc else value
        return acc

    per_partition = summaries.mapPartitions(
        lambda items: [reduce(merge_item, items, {})]
    )
    depth = math.ceil(math.log(summaries.getNumPartitions() + 1, FEW_PAIRS + 1))
    return per_partition.treeReduce(
        lambda left, right: reduce(merge_item, right.items(), left), depth
    )


def _persist(rdd: RDD) -> RDD:
    return rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _stored(rdd: RDD) -> RDD:
    """Checkpoint ``rdd`` eagerly. Any job triggers the checkpoint, even one with no partitions."""
    rdd.checkpoint()
    rdd.context.runJob(rdd, list, partitions=[])
    return rdd


def _find_grid(grids: Sequence[BlockGrid], pair: int) -> BlockGrid:
    return next(grid for grid in grids if pair in grid.pairs)


def _run_block_step(
    grids: Sequence[BlockGrid],
    step: StepFn,
    continues_log: bool,
    pair: int,
    records: Iterable[tuple],
    sends: bool = True,
) -> Iterator[tuple]:
    _freeze_gc()
    cells, state, *messages = (value for _, value in records)
    if cells is None:
        yield pair, None
        return
    block = Block(**cells)
    grid = _find_grid(grids, pair)
    moments, payloads = _merge_messages(messages) if messages else (None, {})
    result = step(block, state, payloads.get(pair), moments)
    messages = []
    if sends and result.relays:
        messages = _build_messages(grid, pair, block, result.relays(), result.moments)
    log = [*(state["log"] if continues_log else ()), (result.sums, result.maxima)]
    yield pair, result.state | {
        "parcels": messages,
        "moments": result.moments,
        "log": log,
    }


def _send_from_state(
    grids: Sequence[BlockGrid], send: MessageFn, pair: int, records: Iterable[tuple]
) -> Iterator[tuple]:
    _freeze_gc()
    cells, state = (value for _, value in records)
    if cells is not None:
        block = Block(**cells)
        grid = _find_grid(grids, pair)
        yield pair, {
            "parcels": _build_messages(
                grid, pair, block, send(block, state), state["moments"]
            )
        }


def _send_vectors(
    grids: Sequence[BlockGrid],
    read: Callable[..., np.ndarray],
    pair: int,
    records: Iterable[tuple],
) -> Iterator[tuple]:
    _freeze_gc()
    cells, *sources = (value for _, value in records)
    if cells is not None:
        block = Block(**cells).of_matrix(0)
        vectors = np.asfortranarray(read(*sources))
        payloads = block.scatter(vectors, block.values)
        moments = block.base @ vectors
        yield pair, {
            "parcels": _build_messages(
                _find_grid(grids, pair), pair, block, payloads, moments
            )
        }


def _multiply_block(pair: int, records: Iterable[tuple]) -> Iterator[tuple]:
    _freeze_gc()
    cells, *messages = (value for _, value in records)
    if cells is None:
        yield pair, None
        return
    moments, payloads = _merge_messages(messages)
    block_payload = np.asfortranarray(payloads.get(pair, np.zeros((0, len(moments)))))
    yield pair, Block(**cells).of_matrix(0).multiply(block_payload, moments)


def _build_messages(
    grid: BlockGrid, pair: int, block: Block, payloads: np.ndarray, moments: np.ndarray
) -> list[tuple[int, BlockMessage]]:
    """Pack a block's payloads and moments into one message for each pair in its grid row."""
    chunks = np.split(np.ascontiguousarray(payloads), block.bounds[1:-1])
    by_column: dict[int, dict] = defaultdict(dict)
    for peer, chunk in zip(block.peers.tolist(), chunks):
        by_column[grid.column(peer).start][peer] = chunk
    return [
        (row_peer, (pair, moments, by_column[grid.column(row_peer).start]))
        for row_peer in grid.row(pair)
    ]


def _freeze_gc() -> None:
    """Exclude the worker's loaded libraries from the garbage collection after each task.

    Scanning their objects takes as long as a training step and blocks the next one.
    """
    if len(gc.get_objects()) > MANY_OBJECTS:
        gc.unfreeze()
        gc.collect()
        gc.freeze()


def _forward_messages(
    grids: Sequence[BlockGrid], pair: int, records: Iterable[tuple]
) -> Iterator[tuple]:
    """Merge the messages from a pair's grid row and forward them to the pairs in its column."""
    if messages := [message for _, message in records]:
        moments, payloads = _merge_messages(messages)
        for target in _find_grid(grids, pair).column(pair):
            yield target, (
                pair,
                moments,
                {target: payloads[target]} if target in payloads else {},
            )


def _merge_messages(
    parcels: Sequence[BlockMessage],
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Sum the moments and concatenate the payloads for each destination pair.

    Sorting by sender keeps the output bitwise identical when a task is recomputed.
    """
    total, chunks_by_target = 0.0, defaultdict(list)
    for _, moments, payloads in sorted(parcels, key=itemgetter(0)):
        total = total + moments
        for target, chunk in payloads.items():
            chunks_by_target[target].append(chunk)
    return total, {
        target: np.concatenate(chunks) for target, chunks in chunks_by_target.items()
    }
