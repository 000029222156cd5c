"""Jobs that apply the feed of updated play counts to the listens table."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.ages import DEFAULT_COHORT
from earshot.operators import relisting, updates
from earshot.operators.factorization.gradient import PENALTY
from earshot.operators.factorization.refresh import refit_user_factors
from earshot.operators.factors import FactorModel, explode_factors
from earshot.operators.ratings import rate_listens, build_rating_cells, select_cohort
from earshot.operators.retrieval import LIST_LENGTH, restrict_model_to_cells
from earshot.plans.inputs import load_cohort_cells, load_factor_model
from earshot.session import run_concurrently
from earshot.sources.outputs import Release, get_current_release, publish
from earshot.sources.tables import read_listens, read_table, with_signup_day
from earshot.sources.workspace import new_temp_path, materialize

RATED_ON = ("row_id", "user_id", "artist", "plays", "age", "signup_day")


def merge_listen_updates(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each changed or new row into a stored copy of ``listens``.

    The copy is made on the first run; later runs with the same ``output`` write only changes.
    """
    output = output or new_temp_path(spark)
    if get_current_release(spark, output) is None:
        with publish(spark, output) as release:
            listens = read_table(spark, data_dir, "listens")
            release.write("listens", updates.to_upsert_target(listens))
    with publish(spark, output) as release:
        feed = read_table(spark, data_dir, "listen_updates")
        changes = updates.get_pending_changes(release.previous.read("listens"), feed)
        return release.upsert("listens", changes, ["row_id"]).drop(
            "counted_at", "update_id"
        )


def rating_shift_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the updates would change ratings, including those of rows not updated."""
    feed = with_signup_day(read_table(spark, data_dir, "listen_updates"))
    return updates.compute_rating_shift(read_listens(spark, data_dir), feed)


def refresh_user_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    penalty: float = PENALTY,
    output: str | None = None,
) -> DataFrame:
    """Refit users with changed ratings or no factor vector, and return all the cohort's factors.

    The stored table ``user_factors`` also holds the vectors of all users outside the cohort.
    """
    old_cells, new_cells = _load_old_and_new_cells(spark, data_dir, age_group)
    model = load_factor_model(spark, data_dir)
    with publish(spark, output) as release:
        users = _write_refreshed_users(release, model, old_cells, new_cells, penalty)
    return explode_factors(users).select(
        "user_id", "component", "outcome", "n_cells", "factor"
    )


def refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    penalty: float = PENALTY,
    n: int = LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Refresh the top-N lists from the updates and return each listed user-artist pair's outcome.

    One release replaces ``user_factors`` and ``recommendations`` atomically. Its ``changes`` table
    holds the pairs that were added to a list, removed from it or reranked.
    """
    cell_dfs = _load_old_and_new_cells(spark, data_dir, age_group)
    old_cells, new_cells = run_concurrently(
        spark, *(partial(materialize, df) for df in cell_dfs)
    )
    model = load_factor_model(spark, data_dir)
    old_model = restrict_model_to_cells(model, old_cells)
    with publish(spark, output) as release:
        old_lists, users = run_concurrently(
            spark,
            lambda: materialize(relisting.top_lists(old_model, old_cells, n)),
            partial(
                _write_refreshed_users, release, model, old_cells, new_cells, penalty
            ),
        )
        new_model = replace(restrict_model_to_cells(model, new_cells), users=users)
        new_lists = relisting.refresh_top_lists(
            old_lists, old_model.artists, new_model, new_cells, n
        )
        diff = relisting.diff_top_lists(
            old_lists, release.write("recommendations", new_lists)
        )
        diff = materialize(diff)
        release.write("changes", diff.filter("outcome != 'kept'"))
    return diff


def _load_old_and_new_cells(
    spark: SparkSession, data_dir: str, age_group: str
) -> tuple[DataFrame, DataFrame]:
    feed = with_signup_day(read_table(spark, data_dir, "listen_updates"))
    listens = read_listens(spark, data_dir).select(*RATED_ON)
    merged = materialize(updates.apply_updates(listens, feed))
    new_cells = build_rating_cells(select_cohort(rate_listens(merged), age_group))
    return load_cohort_cells(spark, data_dir, age_group), new_cells


def _write_refreshed_users(
    release: Release,
    model: FactorModel,
    old_cells: DataFrame,
    new_cells: DataFrame,
    penalty: float,
) -> DataFrame:
    """Write all ``user_factors``, and return the stored ``outcomes`` of the cohort's users."""
    users = release.write(
        "outcomes", refit_user_factors(model, old_cells, new_cells, penalty)
    )
    updated = users.filter("outcome != 'kept'").select("user_id", "factors")
    release.write(
        "user_factors", updated.union(model.users.join(updated, "user_id", "left_anti"))
    )
    return users
