"""Partition a rating matrix into blocks, and convert the blocks' vectors back to DataFrames.

Users and artists are hash-partitioned into blocks of bounded size. To avoid skew, each cell is
stored with whichever of its user and artist has *fewer* cells. The cells of a very popular artist
or a very active user are thus spread over all blocks, and that label exchanges just one vector with
each. Labels are joined to cells only here; training itself uses integer indices.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from earshot.operators.factorization.blocks import ARTISTS, USERS, Block
from earshot.operators.factorization.half_steps import FitTarget
from earshot.operators.factorization.resident import (
    FEW_PAIRS,
    BlockGrid,
    TrainingState,
    zip_partitions,
)
from earshot.operators.factors import (
    FactorModel,
    vector_or_default_sql,
    to_arrow,
    to_numpy,
)
from earshot.operators.joins import join_dimensions
from earshot.operators.matrix import FilledMatrix
from earshot.session import run_concurrently
from earshot.sources.tables import create_literal_df
from earshot.sources.workspace import materialize, scratch_tables, shuffles_freed

# A matrix's load is its number of cells and labels times the vector width. A block pair holds at
# most MAX_BLOCK_LOAD (about 128 MB), and is split to use idle cores only down to MIN_BLOCK_LOAD.
MAX_BLOCK_LOAD = 16_000_000
MIN_BLOCK_LOAD = 500_000
# Cap on cells and labels per pair regardless of vector width, since names must be indexed first.
MAX_BLOCK_ROWS = 1_200_000
ROWS_PER_BATCH = 10_000
# Maximum combined load of matrices trained in the same passes.
MAX_JOINT_LOAD = 250_000_000

# The values of a matrix's ``by`` columns; empty when there is only one matrix.
MatrixKey = tuple
# Returns a block's initial vectors, given its side and its labels' ``hash`` and ``base``.
VectorInitializer = Callable[[int, pa.Table], np.ndarray]


@dataclass(frozen=True)
class MatrixStats:
    """The dimensions and sums of squares of one matrix.

    Attributes:
        energy: the squared Frobenius norm of the filled matrix.
        cell_energy: the sum of the squared rating and the squared fill value over observed cells.
    """

    n_artists: int
    n_users: int
    n_cells: int
    energy: float
    cell_energy: float

    @property
    def n_entries(self) -> int:
        return self.n_artists * self.n_users

    @property
    def n_rows(self) -> int:
        return self.n_cells + self.n_artists + self.n_users


@dataclass(frozen=True)
class BlockLayout:
    """The assignment of labels to blocks for one or more matrices.

    Attributes:
        keys: the schema of the columns that identify a matrix.
        width: the number of components per vector.
        load: the total load of all matrices.
        shapes: the statistics of each non-empty matrix.
        grids: one block grid per matrix in ``shapes`` order, or a single grid shared by all.
        by: the columns that identify a grid.
        users, artists: each ``label`` with its ``block``, ``hash``, ``base`` and ``n_cells``.
        value: the SQL expression for a cell's value, given its artist's ``base``. In shared blocks,
            both are arrays with one element per matrix.
        discard_matrix: a callback that deletes the matrix's tables, if it is disposable.
    """

    keys: StructType
    width: int
    load: int
    shapes: dict[MatrixKey, MatrixStats]
    grids: list[BlockGrid]
    by: tuple[str, ...]
    cells: DataFrame
    users: DataFrame
    artists: DataFrame
    value: str
    discard_matrix: Callable[[], None] | None = None

    @classmethod
    def of(
        cls,
        matrix: FilledMatrix,
        width: int,
        target: FitTarget = FitTarget.FILLED_MATRIX,
    ) -> BlockLayout:
        """Plan the blocks from the matrix's statistics. Fill values count as 0 unless fitted."""
        key_schema = matrix.cells.select(*matrix.by).schema
        is_filled = target is FitTarget.FILLED_MATRIX
        if is_filled and matrix.shared:
            shapes, matrix = measure(matrix), matrix.shared
            grid_shapes, load = list(shapes.values())[:1], width * len(shapes)
            base_exprs = f"array_repeat(1D, {len(shapes)})", "fills"
            value_expr = "transform(base, (fill, k) -> if(hidden_in <=> k + 1, 0D, rating - fill))"
        else:
            if not matrix.discard:
                matrix = replace(matrix, users=materialize(matrix.users))
            shapes = measure(matrix)
            n_curvature_terms = (
                width * (width + 1) // 2 if target is FitTarget.CELL_EQUATIONS else 0
            )
            grid_shapes, load = list(shapes.values()), width + n_curvature_terms
            base_exprs, value_expr = (
                ("1D", "fill") if is_filled else ("0D", "0D")
            ), "rating - base"
        parallelism = matrix.cells.sparkSession.sparkContext.defaultParallelism
        grids = _allocate_blocks(grid_shapes, load, min(parallelism, FEW_PAIRS))
        users, artists = (
            _assign_label_blocks(
                matrix, side, base_exprs[side], dict(zip(shapes, grids))
            )
            for side in (USERS, ARTISTS)
        )
        load *= sum(shape.n_rows for shape in grid_shapes)
        tables = matrix.cells, users, artists
        return cls(
            key_schema,
            width,
            load,
            shapes,
            grids,
            matrix.by,
            *tables,
            value_expr,
            matrix.discard,
        )

    def settle(
        self,
        initializer: FactorModel | VectorInitializer,
        precision: type[np.floating] = float,
    ) -> TrainingState:
        """Build the blocks of a non-empty layout and initialize their vectors.

        ``initializer`` is a function or a stored model. Labels missing from a stored model get a
        default vector. Each join is materialized separately so that its shuffle files are cleaned
        up before the next one starts.
        """
        spark = self.cells.sparkSession
        row_index = expr("row_number() OVER (PARTITION BY block ORDER BY label) - 1")

        def materialize_sides(*label_dfs: DataFrame) -> list[DataFrame]:
            with shuffles_freed(spark):
                return run_concurrently(
                    spark, *(partial(store, labels) for labels in label_dfs)
                )

        with scratch_tables(spark) as store:
            indexed_dfs = (
                labels.withColumn("row", row_index)
                for labels in (self.users, self.artists)
            )
            users, artists = materialize_sides(*indexed_dfs)
            links = _add_relay_rows(store(self._kept_cells(users, artists)))
            users, artists = users.drop("row"), artists.drop("row")
            if isinstance(initializer, FactorModel):
                users, artists = materialize_sides(
                    self._with_vectors(users, initializer.users, "user_id"),
                    self._with_vectors(artists, initializer.artists, "artist"),
                )
                initializer = _read_stored_vectors
            if self.discard_matrix:
                self.discard_matrix()
            return self._build(users, artists, links, initializer, precision)

    def _build(
        self,
        users: DataFrame,
        artists: DataFrame,
        links: DataFrame,
        initializer: VectorInitializer,
        precision: type[np.floating],
    ) -> TrainingState:
        n_matrices = len(self.shapes) // len(self.grids)

        def build_block(key: tuple, labels: pa.Table, links: pa.Table) -> pa.Table:
            block_id = key[0].as_py()
            labels = labels.sort_by("label")
            block = Block.build(block_id % 2, labels, links, n_matrices)
            shared_columns = labels.drop("base")
            initial_vectors = [
                initializer(block_id % 2, shared_columns.append_column("base", [base]))
                for base in block.base.T
            ]
            state = {
                "vectors": np.asfortranarray(
                    np.hstack(initial_vectors, dtype=precision)
                )
            }
            label_names = labels["label"].combine_chunks()
            parts = {"labels": label_names, "cells": vars(block), "state": state}
            return pa.table(
                {"block": np.int32([block_id]), "parts": [pickle.dumps(parts)]}
            )

        labels, links = (
            df.repartitionById(2 * self.grids[-1].pairs.stop, "block").groupBy("block")
            for df in (users.unionByName(artists), links)
        )
        blocks_df = labels.cogroup(links).applyInArrow(
            build_block, "block int, parts binary"
        )
        return TrainingState.settle(blocks_df.rdd.mapValues(pickle.loads), self.grids)

    def unpack(
        self, blocks: TrainingState | None, transforms: Sequence[Sequence[np.ndarray]]
    ) -> FactorModel:
        """Return the blocks' vectors by label, applying each matrix's user or artist transform."""
        users = self._vector_table(
            blocks, USERS, "user_id", [by_side[USERS] for by_side in transforms]
        )
        artists = self._vector_table(
            blocks, ARTISTS, "artist", [by_side[ARTISTS] for by_side in transforms]
        )
        rank = transforms[0][USERS].shape[1] if transforms else self.width
        return FactorModel(users, artists, rank, tuple(self.keys.names))

    def _vector_table(
        self,
        blocks: TrainingState | None,
        side: int,
        label_col: str,
        transforms: Sequence[np.ndarray],
    ) -> DataFrame:
        spark = self.cells.sparkSession
        grids = self.grids
        matrices = [*zip(self.shapes, transforms)]
        schema = StructType([*self.keys]).add(label_col, StringType())
        schema.add("factors", ArrayType(DoubleType()))
        arrow_schema = to_arrow_schema(schema)
        if blocks is None:
            return spark.createDataFrame(arrow_schema.empty_table(), schema)

        def serialize_factors(
            pair_id: int, records: Iterable[tuple]
        ) -> Iterator[tuple[bytes]]:
            (_, labels), (_, state) = records
            local_matrices = [
                matrix for matrix, grid in zip(matrices, grids) if pair_id in grid.pairs
            ]
            local_matrices = matrices if len(grids) == 1 else local_matrices
            vectors_per_matrix = (
                np.hsplit(state["vectors"], len(local_matrices)) if state else ()
            )
            for (key, transform), vectors in zip(local_matrices, vectors_per_matrix):
                columns = [
                    *([key_value] * len(labels) for key_value in key),
                    labels,
                    to_arrow(vectors @ transform),
                ]
                yield (pickle.dumps(pa.table(columns, arrow_schema)),)

        def deserialize_factors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for payload in (payload for batch in batches for payload in batch["rows"]):
                yield from pickle.loads(payload.as_buffer()).to_batches(ROWS_PER_BATCH)

        serialized_rdd = zip_partitions(
            blocks.labels[side], blocks.states[side]
        ).mapPartitionsWithIndex(serialize_factors)
        return spark.createDataFrame(serialized_rdd, "rows binary").mapInArrow(
            deserialize_factors, schema
        )

    def _kept_cells(self, users: DataFrame, artists: DataFrame) -> DataFrame:
        """Assign each cell to a block, identifying its user and artist by block-local ``row``."""
        by = self.by
        endpoint_expr = "struct(block, row, n_cells)"
        dimensions = {
            (*by, "user_id"): users.selectExpr(
                *by, "label AS user_id", f"{endpoint_expr} AS u"
            ),
            (*by, "artist"): artists.selectExpr(
                *by, "label AS artist", f"{endpoint_expr} AS a", "base"
            ),
        }
        return (
            join_dimensions(self.cells, dimensions)
            .selectExpr(
                "if(u.n_cells <= a.n_cells, u, a) AS keeper",
                "if(u.n_cells <= a.n_cells, a, u) AS hub",
                f"{self.value} AS value",
            )
            .selectExpr(
                "keeper.block",
                "keeper.row",
                "hub.block AS peer",
                "hub.row AS hub",
                "value",
            )
        )

    def _with_vectors(
        self, labels: DataFrame, vectors: DataFrame, label_col: str
    ) -> DataFrame:
        stored_factors = vectors.selectExpr(f"{label_col} AS label", "factors")
        return labels.join(stored_factors, "label", "left").selectExpr(
            *labels.columns, vector_or_default_sql("factors", self.width)
        )


def measure(matrix: FilledMatrix) -> dict[MatrixKey, MatrixStats]:
    """Compute the statistics of each non-empty matrix."""
    by = matrix.by
    artists = matrix.artists.selectExpr(
        *by,
        "1 AS is_artist",
        "fill * fill AS fill_energy",
        "-n_cells * fill * fill AS energy",
    )
    users = matrix.users.selectExpr(*by, "1 AS is_user")
    cells = matrix.cells.selectExpr(*by, "1 AS is_cell", "rating * rating AS energy")
    stats_expr = (
        "struct(count(is_artist), count(is_user), count(is_cell),"
        " count(is_user) * sum(fill_energy) + sum(energy), sum(abs(energy)))"
    )
    rows = (
        artists.unionByName(users, allowMissingColumns=True)
        .unionByName(cells, allowMissingColumns=True)
        .groupBy(*by)
        .agg(expr(stats_expr))
        .collect()
    )
    shapes = {tuple(key): MatrixStats(*stats) for *key, stats in sorted(rows)}
    return {key: shape for key, shape in shapes.items() if shape.n_entries}


def split_training_groups(matrix: FilledMatrix, width: int) -> list[FilledMatrix]:
    """Split the matrices into groups to train sequentially, so that each group fits on disk."""
    shapes = measure(matrix) if matrix.by else {}
    group_starts = []
    load = math.inf
    for matrix_index, shape in enumerate(shapes.values()):
        load += shape.n_rows * width
        if load > MAX_JOINT_LOAD:
            group_starts.append(matrix_index)
            load = shape.n_rows * width
    if len(group_starts) <= 1:
        return [matrix]
    return [
        matrix.part([*shapes], slice(*bounds))
        for bounds in pairwise([*group_starts, len(shapes)])
    ]


def _allocate_blocks(
    shapes: Sequence[MatrixStats], width: int, parallelism: int
) -> list[BlockGrid]:
    """Allocate block pairs to each matrix in proportion to its load."""
    loads = [shape.n_rows * width for shape in shapes]
    load_per_pair = min(
        max(sum(loads) / parallelism, MIN_BLOCK_LOAD),
        MAX_BLOCK_LOAD,
        MAX_BLOCK_ROWS * width,
        sum(loads) / 2,
    )
    grids: list[BlockGrid] = []
    for load in loads:
        first_pair = grids[-1].pairs.stop if grids else 0
        grids.append(
            BlockGrid.of(first_pair, math.ceil(load / math.ceil(load_per_pair)))
        )
    return grids


def _assign_label_blocks(
    matrix: FilledMatrix,
    side: int,
    base_expr: str,
    grids: Mapping[MatrixKey, BlockGrid],
) -> DataFrame:
    """Return one side's labels with their ``block``, ``hash``, ``base`` and ``n_cells``."""
    labels, label_col = (
        (matrix.users, "user_id") if side == USERS else (matrix.artists, "artist")
    )
    if matrix.by:
        key_schema = labels.select(*matrix.by).schema.toDDL()
        pair_ranges = create_literal_df(
            labels.sparkSession,
            [(*key, grid.pairs.start, len(grid.pairs)) for key, grid in grids.items()],
            f"{key_schema}, first_pair int, n_pairs int",
        )
        labels = labels.join(broadcast(pair_ranges), list(matrix.by))
    else:
        n_pairs = max((len(grid.pairs) for grid in grids.values()), default=1)
        labels = labels.selectExpr("*", "0 AS first_pair", f"{n_pairs} AS n_pairs")
    return labels.selectExpr(
        *matrix.by,
        f"{label_col} AS label",
        f"int(2 * (first_pair + pmod(xxhash64({label_col}), n_pairs)) + {side}) AS block",
        f"xxhash64({side}, {label_col}) AS hash",
        f"{base_expr} AS base",
        "n_cells",
    )


def _add_relay_rows(assigned_cells: DataFrame) -> DataFrame:
    """Union the assigned cells with one row per relay, keyed by the hub's block."""
    relays = assigned_cells.select("block", "peer", "hub").distinct()
    return assigned_cells.unionByName(
        relays.selectExpr("peer AS block", "hub AS row", "block AS peer", "hub"),
        allowMissingColumns=True,
    )


def _read_stored_vectors(side: int, labels: pa.Table) -> np.ndarray:
    return to_numpy(labels["factors"])
