"""Jobs that publish ratings, profiles and factor vectors to a keyed store and query it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.ages import DEFAULT_COHORT
from earshot.operators.keyed_store import KeyedStore
from earshot.operators.profile import user_profiles
from earshot.operators.ratings import select_cohort
from earshot.plans.inputs import load_cohort_cells, load_factor_model
from earshot.session import run_concurrently
from earshot.sources.outputs import get_current_release, publish
from earshot.sources.tables import read_listens, read_table
from earshot.sources.workspace import materialize

SIDES = {"artist": "artist", "user": "user_id"}
ANSWER = ("artist", "user_id", "rating", "gender", "age", "country", "prediction")


def keyed_store_lookups(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    output: str | None = None,
) -> DataFrame:
    """Write cells, profiles and factor vectors to a keyed store, then look up the watchlist.

    Each entry is looked up once by artist and once by user; ``side`` identifies the lookup.
    """
    cells = materialize(load_cohort_cells(spark, data_dir, age_group))
    profiles = user_profiles(select_cohort(read_listens(spark, data_dir), age_group))
    with publish(spark, output) as release:
        KeyedStore.write(release, cells, profiles, load_factor_model(spark, data_dir))
    store = KeyedStore.open(get_current_release(spark, release.output))
    return lookup_watchlist(store, read_table(spark, data_dir, "watchlist"))


def lookup_watchlist(store: KeyedStore, watchlist: DataFrame) -> DataFrame:
    """Look up each entry's cells by artist and by user, including profiles and predictions."""

    def lookup_side(side: str) -> DataFrame:
        matches = store.cells_of(SIDES[side], watchlist.select("entry_id", SIDES[side]))
        return matches.selectExpr("entry_id", f"'{side}' AS side", *ANSWER)

    by_artist, by_user = run_concurrently(
        watchlist.sparkSession, *(partial(lookup_side, s) for s in SIDES)
    )
    return by_artist.union(by_user)
