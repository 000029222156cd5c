"""Incremental refresh of published top-N lists, with the artist factors held fixed.

A user whose factors and ratings are unchanged has already been compared with all retained artists.
Unless one of their recommendations was removed from the matrix, only newly added artists can enter
their list. A full catalog search is therefore only needed for the remaining users.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import exists, expr, lit

from earshot.operators.factors import FactorModel
from earshot.operators.joins import join_dimensions
from earshot.operators.ranking import number_rows
from earshot.operators.retrieval import merge_top_lists, recommend_unheard
from earshot.session import run_concurrently
from earshot.sources.workspace import materialize

# Predictions equal to this many decimals are ties, so floating-point error cannot reorder artists.
DECIMALS = 9


def top_lists(model: FactorModel, cells: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` unheard artists, ranked by name for users with a zero vector."""
    users = materialize(model.users.select("user_id", "factors"))
    is_nonzero = exists("factors", lambda factor: factor != 0)
    lists = recommend_unheard(
        replace(model, users=users.filter(is_nonzero)), cells, n, DECIMALS
    )
    zero_vector_users = users.filter(~is_nonzero)
    if zero_vector_users.isEmpty():
        return lists
    # Nothing can be pruned when all artists tie, so use a surrogate model that ranks them by name.
    ranked_artists = number_rows(
        model.artists.select("artist"), ["artist"], "place", start=1
    )
    name_order_model = FactorModel(
        zero_vector_users.selectExpr("user_id", "array(1D) AS factors"),
        ranked_artists.selectExpr("artist", "array(1 / place) AS factors"),
        rank=1,
    )
    return lists.union(
        recommend_unheard(name_order_model, cells, n).withColumn("prediction", lit(0.0))
    )


def refresh_top_lists(
    old_lists: DataFrame,
    old_artists: DataFrame,
    model: FactorModel,
    cells: DataFrame,
    n: int,
) -> DataFrame:
    """Compute :func:`top_lists` incrementally from the stored lists built on ``old_artists``.

    ``model.users`` needs an ``outcome`` column, which is 'kept' if the user's factors and ratings
    are unchanged.
    """
    removed_artists = old_artists.select("artist").join(
        model.artists, "artist", "left_anti"
    )
    added_artists = model.artists.join(old_artists, "artist", "left_anti")
    removed_counts = (
        join_dimensions(old_lists, {"artist": removed_artists}, "left_semi")
        .groupBy("user_id")
        .count()
    )
    users = materialize(model.users.join(removed_counts, "user_id", "left"))
    is_unchanged = expr("outcome = 'kept' AND count IS NULL")
    recomputed_lists, new_candidates = run_concurrently(
        cells.sparkSession,
        partial(top_lists, replace(model, users=users.filter(~is_unchanged)), cells, n),
        partial(
            top_lists,
            replace(model, users=users.filter(is_unchanged), artists=added_artists),
            cells,
            n,
        ),
    )
    retained_lists = old_lists.join(users.filter(is_unchanged), "user_id", "left_semi")
    return recomputed_lists.union(
        merge_top_lists(retained_lists.union(new_candidates), n, DECIMALS)
    )


def diff_top_lists(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Compare two sets of top-N lists.

    Returns ``old_slot``, ``new_slot``, ``outcome`` and the new ``prediction`` for each user-artist
    pair in either table.
    """
    old_slots = old_lists.selectExpr("user_id", "artist", "slot AS old_slot")
    outcome = (
        "CASE WHEN old_slot IS NULL THEN 'entered' WHEN slot IS NULL THEN 'left'"
        " WHEN slot = old_slot THEN 'kept' ELSE 'moved' END AS outcome"
    )
    return old_slots.join(new_lists, ["user_id", "artist"], "full").selectExpr(
        "user_id", "artist", "old_slot", "slot AS new_slot", outcome, "prediction"
    )
