"""Indexing, statistics and imputation for the artist-by-user rating matrix.

A matrix is a table of *cells* ``(artist, user_id, rating)``; a pair without a row is unobserved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from earshot.functions.ratings import FILL_BIAS, fill_value
from earshot.operators.joins import (
    join_dimensions,
    cross_join_requested,
    with_group_totals,
)
from earshot.operators.ranking import number_rows, top_n_per_group, top_n_rows
from earshot.session import run_concurrently
from earshot.sources.workspace import (
    broadcast_if_small,
    checkpoint_and_collect_if_small,
    materialize,
    scratch_tables,
)


@dataclass(frozen=True)
class FilledMatrix:
    """An artist-by-user matrix whose missing entries are imputed with the artist's ``fill``.

    Nearly every entry is imputed, so the dense matrix is never materialized. With ``by``, the three
    tables hold several separate matrices, keyed by those columns.

    Attributes:
        cells: ``artist``, ``user_id``, ``rating``.
        artists: ``artist``, ``n_cells``, ``fill``.
        users: ``user_id``, ``n_cells``.
        shared: a combined representation of matrices that differ only in their held-out cells.
            ``hidden_in`` is the 1-based index of the matrix that holds out a cell, and ``fills``
            has an artist's fill value for each matrix. Training then lays out the cells only once.
        scope: for a :meth:`part`, the predicate on the ``by`` columns that selected it.
        discard: for a :meth:`disposable` matrix, a callback that deletes its tables.
    """

    cells: DataFrame
    artists: DataFrame
    users: DataFrame
    by: tuple[str, ...] = ()
    shared: FilledMatrix | None = None
    scope: Column | None = None
    discard: Callable[[], None] | None = None

    @classmethod
    def impute(
        cls, cells: DataFrame, by: Sequence[str] = (), bias: float = FILL_BIAS
    ) -> FilledMatrix:
        """Build an imputed matrix from stored or materialized ``cells``.

        A row with a null rating is a held-out cell, which only keeps its user in the matrix.
        """
        observed = cells.filter("rating IS NOT NULL")
        users = cells.groupBy(*by, "user_id").agg(count("rating").alias("n_cells"))
        return cls(observed, compute_artist_fills(observed, by, bias), users, tuple(by))

    @classmethod
    @contextmanager
    def disposable(cls, cells: DataFrame) -> Iterator[FilledMatrix]:
        """Yield a single-use imputed matrix. Training deletes its tables after copying them."""
        with ExitStack() as stack:
            store = stack.enter_context(scratch_tables(cells.sparkSession))
            matrix = cls.impute(store(cells))
            yield replace(matrix, users=store(matrix.users), discard=stack.close)

    def part(self, keys: Sequence[tuple], key_slice: slice) -> FilledMatrix:
        """Select the matrices in ``key_slice``, given the sorted ``keys`` of all matrices."""
        key = struct(*self.by)
        key_type = self.cells.select(key).schema[0].dataType
        predicate = key.isin(
            [struct(*map(lit, values)).cast(key_type) for values in keys[key_slice]]
        )
        shared = self.shared and replace(
            self.shared,
            cells=self.shared.cells.withColumn(
                "hidden_in", col("hidden_in") - key_slice.start
            ),
            artists=self.shared.artists.withColumn(
                "fills", F.slice("fills", key_slice.start + 1, len(keys[key_slice]))
            ),
        )
        tables = (df.filter(predicate) for df in (self.cells, self.artists, self.users))
        return FilledMatrix(*tables, self.by, shared, predicate)


def compute_artist_totals(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each artist's ``n_cells``, ``rating_sum`` and ``rating_mean``."""
    return cells.groupBy(*by, "artist").agg(
        count("*").alias("n_cells"),
        F.sum("rating").alias("rating_sum"),
        avg("rating").alias("rating_mean"),
    )


def compute_artist_fills(
    cells: DataFrame, by: Sequence[str] = (), bias: float = FILL_BIAS
) -> DataFrame:
    """Extend :func:`compute_artist_totals` with the ``overall_mean`` and each artist's ``fill``."""
    totals = materialize(compute_artist_totals(cells, by))
    return with_group_totals(
        totals, by, overall_mean=expr("sum(rating_sum) / sum(n_cells)")
    ).withColumn("fill", fill_value(col("rating_mean"), col("overall_mean"), bias))


def mean_rating(cells: DataFrame) -> float | None:
    """Return the mean rating of all cells, or None if there are none."""
    return cells.agg(avg("rating")).first()[0]


def top_artists(cells: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` artists by ``rating_sum``, overall or within each group."""
    totals = compute_artist_totals(cells, by).selectExpr(
        *by, "artist", "rating_sum", "n_cells AS n_listeners"
    )
    order = [desc("rating_sum"), "artist"]
    return top_n_per_group(totals, by, order, n) if by else top_n_rows(totals, order, n)


def matrix_summary(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize size, mean rating and sparsity. ``n_missing`` is null on 64-bit overflow."""
    stats = cells.groupBy(*by).agg(
        count_distinct("artist").alias("n_artists"),
        count_distinct("user_id").alias("n_users"),
        count("*").alias("n_cells"),
        avg("rating").alias("mean_rating"),
    )
    return stats.selectExpr(
        *by,
        "n_artists",
        "n_users",
        "n_cells",
        "try_multiply(n_artists, n_users) - n_cells AS n_missing",
        "mean_rating",
        "1 - try_divide(n_cells, double(n_artists) * n_users) AS sparsity",
    )


def rated_artists_histogram(cells: DataFrame) -> DataFrame:
    """Count users (``n_users``) by their number of non-zero ratings (``n_artists``)."""
    per_user = cells.groupBy("user_id").agg(expr("count_if(rating != 0) AS n_artists"))
    return per_user.groupBy("n_artists").agg(count("*").alias("n_users"))


def filter_by_min_listeners(cells: DataFrame, min_listeners: int = 2) -> DataFrame:
    """Keep the cells of artists with at least ``min_listeners`` users and add ``n_listeners``."""
    listener_counts = cells.groupBy("artist").agg(count("*").alias("n_listeners"))
    eligible_artists = listener_counts.filter(f"n_listeners >= {min_listeners}")
    return join_dimensions(cells, {"artist": eligible_artists}, "inner")


def axis_positions(labels: DataFrame, axis: str, name: str) -> DataFrame:
    """Add each label's position on its sorted axis to a table with one row per label."""
    return number_rows(labels, [axis], name)


def index_axes(artists: DataFrame, users: DataFrame) -> list[DataFrame]:
    """Add the ``artist_pos`` index to ``artists`` and the ``user_pos`` index to ``users``."""
    return run_concurrently(
        artists.sparkSession,
        partial(axis_positions, artists, "artist", "artist_pos"),
        partial(axis_positions, users, "user_id", "user_pos"),
    )


def index_cell_axes(cells: DataFrame) -> list[DataFrame]:
    """Apply :func:`index_axes` to the distinct artists and users in ``cells``."""
    return index_axes(
        cells.select("artist").distinct(), cells.select("user_id").distinct()
    )


def to_coordinates(cells: DataFrame) -> DataFrame:
    """Convert cells to coordinate (COO) format: ``artist_pos``, ``user_pos`` and ``rating``."""
    artists, users = index_cell_axes(cells)
    indexed_cells = join_dimensions(cells, {"artist": artists, "user_id": users})
    return indexed_cells.select("artist_pos", "user_pos", "rating")


def lookup_entries(matrix: FilledMatrix, positions: DataFrame) -> DataFrame:
    """Look up the labels and the ``observed`` and ``filled`` ratings at each position.

    If ``artist_pos`` or ``user_pos`` is out of bounds, the corresponding label and both ratings
    are null.
    """
    artists, users = index_axes(
        matrix.artists.select("artist", "fill"), matrix.users.select("user_id")
    )
    labelled = materialize(
        join_dimensions(positions, {"artist_pos": artists, "user_pos": users})
    )
    return join_dimensions(labelled, {("artist", "user_id"): matrix.cells}).selectExpr(
        *positions.columns,
        "artist",
        "user_id",
        "rating AS observed",
        "if(user_id IS NULL, NULL, coalesce(rating, fill)) AS filled",
    )


def cells_of(cells: DataFrame, labels: DataFrame, axis: str) -> DataFrame:
    """Filter ``cells`` to a small set of ``labels`` on ``axis`` ('artist' or 'user_id')."""
    requested = broadcast_if_small(labels.select(axis))
    return cells.join(requested, axis, "left_semi").select(*cells.columns)


def build_dense_grid(
    labels: DataFrame, requested: DataFrame, cells: DataFrame, axis: str
) -> DataFrame:
    """Cross join a few ``requested`` labels of ``axis`` with all ``labels`` of the other axis.

    Each pair gets its observed ``rating``, if any. Ratings are first collected into one list per
    label, bounded by the request size. The cross join comes last, so the grid is never shuffled.
    """
    other_axis = "user_id" if axis == "artist" else "artist"
    rating_list = collect_list(struct(axis, "rating")).alias("rated")
    requested = checkpoint_and_collect_if_small(requested)
    matched_cells = cells.join(broadcast_if_small(requested), axis, "left_semi")
    ratings = matched_cells.groupBy(other_axis).agg(rating_list)
    grid = cross_join_requested(labels.join(ratings, other_axis, "left"), requested)
    rating = try_element_at(map_from_entries("rated"), col(axis))
    return grid.withColumn("rating", rating).drop("rated")
