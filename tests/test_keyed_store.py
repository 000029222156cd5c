"""Test KeyedStore lookup results, bucket pruning and shuffle avoidance."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import input_file_name

from earshot.operators import keyed_store
from earshot.operators.keyed_store import KeyedStore
from earshot.plans.lookups import ANSWER, keyed_store_lookups
from earshot.sources import buckets
from earshot.sources.outputs import get_current_release, publish
from earshot.sources.tables import create_literal_df
from tests.checks import to_sorted_rows
from tests.datasets import (
    EDGE_CASE_ARTISTS,
    make_cells_df,
    factor_model,
    make_random_cells,
)

CELLS = make_random_cells(40, 300, 0.02) + [
    (artist, "u0001", 2.0) for artist in EDGE_CASE_ARTISTS
]
PROFILES = {f"u{n:04d}": ("f" if n % 2 else None, float(n), None) for n in range(300)}
USERS = {f"u{n:04d}": [n, 1] for n in range(0, 310, 2)}
ARTISTS = {"unheard": [3, 3], "": [1, 0]} | {
    f"a{n:04d}": [2, n] for n in range(0, 40, 3)
}
N_BUCKETS = 8


def prediction(artist: str, user: str) -> float | None:
    return (
        np.dot(USERS[user], ARTISTS[artist])
        if user in USERS and artist in ARTISTS
        else None
    )


@pytest.fixture(scope="module")
def reader(spark):
    """Return a separate session with automatic broadcast joins and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="module")
def store(spark, reader, tmp_path_factory) -> KeyedStore:
    store_dir = str(tmp_path_factory.mktemp("store") / "it's 100% odd")
    schema = "user_id string, gender string, age double, country string"
    profiles_df = create_literal_df(
        spark, [(user, *profile) for user, profile in PROFILES.items()], schema
    )
    model = factor_model(spark, USERS, ARTISTS)
    with pytest.MonkeyPatch.context() as patch, publish(spark, store_dir) as release:
        patch.setattr(keyed_store, "PIECE_CELLS", 10)
        patch.setattr(keyed_store, "BUCKET_CELLS", len(CELLS) / N_BUCKETS)
        KeyedStore.write(release, make_cells_df(spark, CELLS), profiles_df, model)
    return KeyedStore.open(get_current_release(reader, store_dir))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("max_keys", [buckets.MAX_PUSHED_KEYS, 2])
@pytest.mark.parametrize("axis", ["artist", "user_id"])
def test_lookup_returns_matching_cells_for_each_request(
    reader, store, monkeypatch, axis, max_keys
):
    monkeypatch.setattr(buckets, "MAX_PUSHED_KEYS", max_keys)
    keys = [
        "a0000",
        "a0000",
        "unheard",
        *EDGE_CASE_ARTISTS,
        None,
        "u0000",
        "u0001",
        "U0001",
        "u0308",
    ]
    requests_df = create_literal_df(
        reader, enumerate(keys), f"request int, {axis} string"
    )
    result_df = store.cells_of(axis, requests_df)
    assert sorted(result_df.columns) == sorted(["request", *ANSWER])
    assert Counter(to_sorted_rows(result_df.select("request", *ANSWER))) == Counter(
        (request_id, artist, user, rating, *PROFILES[user], prediction(artist, user))
        for request_id, key in enumerate(keys)
        for artist, user, rating in CELLS
        if key == (artist if axis == "artist" else user)
    )


def test_single_key_lookup_prunes_to_one_bucket(reader, store):
    result_df = store.find(
        "artist", create_literal_df(reader, [["unheard"]], "artist string")
    )
    assert to_sorted_rows(result_df) == [("unheard", [3.0, 3.0], 0)]
    assert f"SelectedBucketsCount: 1 out of {N_BUCKETS}" in get_physical_plan(result_df)
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(key", get_physical_plan(result_df)
    )


def test_joins_do_not_shuffle_bucketed_tables(reader, store):
    lookup_df = store.cells_of(
        "artist", create_literal_df(reader, [["a0000"]], "artist string")
    )
    (shuffled_scan,) = re.findall(
        r"Exchange.*?(\w*Scan \w+)", get_physical_plan(lookup_df), re.DOTALL
    )
    assert (
        shuffled_scan == "Scan ExistingRDD"
        and "Bucketed: true" in get_physical_plan(lookup_df)
    )

    enriched_df = store.profiled_cells()
    assert "Exchange" not in get_physical_plan(enriched_df)
    assert Counter(to_sorted_rows(enriched_df)) == Counter(
        (*cell, *PROFILES[cell[1]]) for cell in CELLS
    )


def test_skewed_artist_is_distributed_across_sorted_buckets(store):
    keys_pdf = (
        store.cells["artist"].select(input_file_name().alias("file"), "key").toPandas()
    )
    assert (
        keys_pdf.file.nunique() == N_BUCKETS and keys_pdf.key.value_counts().max() < 20
    )
    assert keys_pdf.file.value_counts().max() < len(CELLS) / 4
    assert keys_pdf.groupby("file").key.is_monotonic_increasing.all()


def test_user_predictions_cover_all_artists(reader, store):
    users_df = create_literal_df(
        reader, [["u0002"], ["u0002"], ["u0003"], ["nobody"]], "user_id string"
    )
    ratings = {cell[:2]: cell[2] for cell in CELLS}
    assert Counter(to_sorted_rows(store.user_predictions(users_df))) == Counter(
        (user, artist, ratings.get((artist, user)), prediction(artist, user))
        for user in ("u0002", "u0003")
        for artist in {cell[0] for cell in CELLS} | set(ARTISTS)
    )


def test_rerun_overwrites_store_and_leaves_no_catalog_tables(
    spark, messy_dir, empty_dir, output
):
    assert keyed_store_lookups(spark, messy_dir, output=output).count() > 0
    keyed_store_lookups(spark, empty_dir, output=output)
    assert (
        KeyedStore.open(get_current_release(spark, output)).profiled_cells().isEmpty()
    )
    assert [
        table for table in spark.catalog.listTables() if not table.isTemporary
    ] == []
