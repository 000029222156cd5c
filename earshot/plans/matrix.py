"""Jobs that compute statistics, axis indices and dense submatrices of the rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.ages import DEFAULT_COHORT
from earshot.functions.ratings import FILL_BIAS
from earshot.operators import holdout, matrix, reshape
from earshot.operators.joins import join_dimensions, cross_join_requested
from earshot.operators.profile import user_profiles, fill_missing_age_groups
from earshot.operators.ratings import build_rating_cells
from earshot.plans.inputs import (
    load_cells_per_age_group,
    load_cohort_cells,
    load_cohort_matrix,
    load_rated_cohort,
)
from earshot.sources.outputs import publish
from earshot.sources.tables import read_table
from earshot.sources.workspace import checkpoint_and_collect_if_small, materialize


def artist_fill_values(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    bias: float = FILL_BIAS,
    output: str | None = None,
) -> DataFrame:
    """Write each artist's rating statistics and imputation value to ``fills``."""
    fills = matrix.compute_artist_fills(
        load_cohort_cells(spark, data_dir, age_group), bias=bias
    )
    with publish(spark, output) as release:
        return release.write("fills", fills)


def top_artists_by_rating(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT, n: int = 10
) -> DataFrame:
    """Return the cohort's top ``n`` artists by total rating."""
    return matrix.top_artists(load_cohort_cells(spark, data_dir, age_group), n)


def top_artists_per_age_group(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return the top ``n`` artists by total rating in each age group."""
    return matrix.top_artists(
        load_cells_per_age_group(spark, data_dir), n, by=["age_group"]
    )


def matrix_summary_per_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matrix size, mean rating and sparsity per age group to assess data sufficiency."""
    summary = matrix.matrix_summary(
        load_cells_per_age_group(spark, data_dir), by=["age_group"]
    )
    return fill_missing_age_groups(
        summary, counts=["n_artists", "n_users", "n_cells", "n_missing"]
    )


def artists_per_user_histogram(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT
) -> DataFrame:
    """Return a histogram of the number of rated artists per cohort user."""
    return matrix.rated_artists_histogram(load_cohort_cells(spark, data_dir, age_group))


def multi_listener_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    min_listeners: int = 2,
) -> DataFrame:
    """Return the cells of artists with at least ``min_listeners`` listeners in the cohort."""
    cells = materialize(load_cohort_cells(spark, data_dir, age_group))
    return matrix.filter_by_min_listeners(cells, min_listeners)


def holdout_split(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT
) -> DataFrame:
    """Split cells into 'train' and 'test', holding out one per artist with multiple listeners."""
    cells = materialize(load_cohort_cells(spark, data_dir, age_group))
    split = holdout.split_cells(cells, holdout.numbered_holdout_pairs(cells))
    return split.select("artist", "user_id", "rating", "subset", "holdout_no")


def matrix_axis_positions(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT
) -> DataFrame:
    """Return the index of each artist and user on its sorted matrix axis."""
    artists, users = matrix.index_cell_axes(
        materialize(load_cohort_cells(spark, data_dir, age_group))
    )
    positions = artists.selectExpr("'artist'", "*").union(
        users.selectExpr("'user'", "*")
    )
    return positions.toDF("axis", "label", "axis_pos")


def observed_coordinates(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT
) -> DataFrame:
    """Return the observed ratings in sparse coordinate (COO) format."""
    return matrix.to_coordinates(
        materialize(load_cohort_cells(spark, data_dir, age_group))
    )


def cells_at_positions(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT
) -> DataFrame:
    """Look up the labels and the observed and imputed ratings at each ``cell_probes`` position."""
    probes = read_table(spark, data_dir, "cell_probes")
    entries = matrix.lookup_entries(
        load_cohort_matrix(spark, data_dir, age_group), probes
    )
    return entries.drop("artist_pos", "user_pos")


def artist_listeners(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT
) -> DataFrame:
    """Return the cohort's observed ratings for the artists on the ``watchlist``."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return matrix.cells_of(
        load_cohort_cells(spark, data_dir, age_group), watchlist, "artist"
    )


def candidate_grid(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT
) -> DataFrame:
    """Build a training set of all watchlist artist-user pairs with profile and observed rating."""
    rated = load_rated_cohort(spark, data_dir, age_group)
    candidates = _get_watchlist_artists(rated, read_table(spark, data_dir, "watchlist"))
    users = _get_matrix_user_profiles(rated)
    grid = matrix.build_dense_grid(
        users, candidates, build_rating_cells(rated), "artist"
    )
    return grid.select("artist", "user_id", "gender", "age", "country", "rating")


def candidate_history_pairs(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT
) -> DataFrame:
    """Cross join watchlist artists with users' listening history to learn artist associations."""
    rated = load_rated_cohort(spark, data_dir, age_group)
    candidates = _get_watchlist_artists(rated, read_table(spark, data_dir, "watchlist"))
    history = join_dimensions(
        rated.selectExpr(
            "row_id", "user_id", "artist AS heard_artist", "rating AS heard_rating"
        ),
        {"user_id": _get_matrix_user_profiles(rated).select("user_id", "country")},
        "inner",
    )
    return cross_join_requested(history, candidates.toDF("candidate_artist")).select(
        "candidate_artist",
        "row_id",
        "user_id",
        "country",
        "heard_artist",
        "heard_rating",
    )


def top_artist_wide_matrix(
    spark: SparkSession, data_dir: str, *, age_group: str = DEFAULT_COHORT, n: int = 10
) -> DataFrame:
    """Pivot the top ``n`` artists' ratings to one column per artist and one row per listener."""
    wide, _ = _pivot_top_artists(load_cohort_cells(spark, data_dir, age_group), n)
    return wide


def top_artist_long_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    n: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Write the top-artist pivot as ``wide`` with its ``legend``, then unpivot to long format."""
    wide, legend = _pivot_top_artists(load_cohort_cells(spark, data_dir, age_group), n)
    with publish(spark, output) as release:
        long = reshape.unpivot_ratings(
            release.write("wide", wide), release.write("legend", legend)
        )
    return long.select("artist", "user_id", "place", "rating")


def leading_block_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    size: int = reshape.BLOCK_SIZE,
) -> DataFrame:
    """Return the imputed matrix's leading block as dense rows, with counts of imputed cells."""
    block = reshape.leading_block(load_cohort_matrix(spark, data_dir, age_group), size)
    return reshape.dense_rows(block)


def _get_watchlist_artists(rated: DataFrame, watchlist: DataFrame) -> DataFrame:
    observed_artists = rated.filter("user_id IS NOT NULL").select("artist")
    return checkpoint_and_collect_if_small(
        matrix.cells_of(observed_artists, watchlist, "artist").distinct()
    )


def _get_matrix_user_profiles(rated: DataFrame) -> DataFrame:
    """Return the profiles of users with at least one cell.

    Rows with a null artist sort last, so filtering them out only drops users without a cell.
    """
    return user_profiles(rated.filter("artist IS NOT NULL"))


def _pivot_top_artists(cells: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    legend = checkpoint_and_collect_if_small(
        matrix.top_artists(cells, n).select("place", "artist")
    )
    artist_by_rank = dict(legend.collect())
    artists = [artist_by_rank.get(rank) for rank in range(1, n + 1)]
    return reshape.pivot_ratings(cells, "artist", artists), legend
