import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.operators import cones, pages, retrieval, sectors
from earshot.operators.factors import FactorModel, to_arrow, to_numpy
from earshot.operators.scoring import predict
from earshot.plans import recommendations
from earshot.plans.recommendations_sql import TOP_ARTISTS_PER_USER
from earshot.sources.outputs import get_current_release, publish
from tests.checks import (
    DenseRatingMatrix,
    assert_tables_equal,
    rms,
    to_sorted_rows,
    run_sql,
)
from tests.datasets import make_cells_df, factor_model, make_random_cells


def score_all_pairs(
    users: dict, artists: dict, cells: list[tuple], n: int
) -> list[tuple]:
    rated_pairs = {(artist, user) for artist, user, _ in cells}
    rows = []
    for user, user_vector in sorted(users.items()):
        candidates = [artist for artist in artists if (artist, user) not in rated_pairs]
        ranked = sorted(
            (-float(np.dot(user_vector, artists[artist])), artist)
            for artist in candidates
        )
        rows += [
            (user, rank, name, -score)
            for rank, (score, name) in enumerate(ranked[:n], 1)
        ]
    return rows


def assert_recommendations_equal(actual, expected: list[tuple]) -> None:
    actual = sorted(actual.collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


def make_edge_case_model(low: int) -> tuple[dict, dict, list[tuple]]:
    """Build small integer factors that produce many ties; two users rate (nearly) every artist."""
    rng = np.random.default_rng(0)
    users = {f"u{n:04d}": rng.integers(low, 4, 3) for n in range(60)} | {
        "u0003": [0, 0, 0]
    }
    artists = {f"a{n:04d}": rng.integers(low, 4, 3) for n in range(90)}
    artists |= {"": [0, 0, 0], "～": [3, 3, 3], "\U0001f3b8": [3, 3, 3]}
    cells = make_random_cells(90, 60, 0.3)
    cells = [cell for cell in cells if cell[1] != "u0001"] + [
        (a, "u0001", 0.0) for a in artists
    ]
    return users, artists, cells


@pytest.mark.parametrize("low", [0, -3])
@pytest.mark.parametrize("page_size", [retrieval.PAGE_SIZE, 92, 25, 4])
def test_search_is_exact_for_any_page_size(spark, monkeypatch, page_size, low):
    monkeypatch.setattr(retrieval, "PAGE_SIZE", page_size)
    monkeypatch.setattr(retrieval, "USERS_PER_TASK", 16)
    monkeypatch.setattr(pages, "USER_BATCH", 7)
    monkeypatch.setattr(pages, "ARTIST_BATCH", 8)
    users, artists, cells = make_edge_case_model(low)
    model = factor_model(spark, users, artists)
    result_df = retrieval.recommend_unheard(model, make_cells_df(spark, cells), n=5)
    assert_recommendations_equal(result_df, score_all_pairs(users, artists, cells, 5))


def test_search_is_exact_when_all_later_pages_are_pruned(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "PAGE_SIZE", 3)
    users = {"u": [1.0]}
    artists = {f"a{n}": [float(n)] for n in range(10)}
    model = factor_model(spark, users, artists)
    result_df = retrieval.recommend_unheard(model, make_cells_df(spark, []), n=2)
    assert_recommendations_equal(result_df, [("u", 1, "a9", 9.0), ("u", 2, "a8", 8.0)])


VECTORS = st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=12)


@settings(deadline=None)
@given(VECTORS, VECTORS, st.integers(1, 12))
def test_page_is_candidate_when_any_artist_meets_score_threshold(
    artists, users, n_leaves
):
    artists, users, artist_ids = (
        np.array(artists) / 7,
        np.array(users) / 3,
        np.arange(len(artists)),
    )
    page = {
        "artist": artist_ids,
        "factors": to_arrow(artists),
        "leaf": artist_ids % n_leaves,
    }
    cone_bounds = cones.measure_cones(pa.table(page | {"page": [5] * len(artists)}))
    candidate_pages = cones.find_candidate_pages(
        cone_bounds, users, (users @ artists.T).max(axis=1)
    )
    assert candidate_pages.to_pylist() == [[5]] * len(users)


def test_pages_are_pruned_by_direction_when_artist_norms_are_equal(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "PAGE_SIZE", 100)
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((16, 14))
    points = pages.normalize_vectors(
        centroids[np.arange(3200) % 16] + rng.normal(0, 0.1, (3200, 14))
    )
    user_factors = points[:100]
    artist_factors = points[100:]
    users = {f"u{n:04d}": vector for n, vector in enumerate(user_factors)}
    artists = {f"a{n:04d}": vector for n, vector in enumerate(artist_factors)}
    model = factor_model(spark, users, artists)
    cells = make_random_cells(3100, 100, 0.01)

    catalog = retrieval.ArtistCatalog.of(model)
    assert dict(catalog.artists.groupBy("page").count().collect()) == dict.fromkeys(
        range(31), 100
    )
    first_page = to_numpy(catalog.artists.filter("page = 0").toArrow()["factors"])
    thresholds = np.sort(user_factors @ first_page.T)[:, -2]
    candidate_pages = cones.find_candidate_pages(
        catalog.cones.toArrow().sort_by("page"), user_factors, thresholds
    )
    assert len(candidate_pages.flatten()) / len(users) < catalog.n_pages / 3
    result_df = retrieval.recommend_unheard(model, make_cells_df(spark, cells), n=2)
    assert_recommendations_equal(result_df, score_all_pairs(users, artists, cells, 2))


@pytest.mark.parametrize("kind", ["random", "standard_normal"])
def test_sector_search_scores_fewer_artists_with_high_recall(kind):
    sample = getattr(np.random.default_rng(0), kind)
    user_factors = sample((4000, 14))
    artist_factors = sample((10_000, 14))
    artists = pa.table(
        {"artist": list(map(str, range(10_000))), "factors": to_arrow(artist_factors)}
    )
    null_history = pa.nulls(4000, pa.list_(pa.string()))
    users = pa.table(
        {
            "user_id": range(4000),
            "factors": to_arrow(user_factors),
            "heard": null_history,
        }
    )
    thresholds = np.array(
        [np.partition(artist_factors @ vector, -10)[-10] for vector in user_factors]
    )

    def measure_recall_and_scan_ratio(page: pages.ArtistPage) -> tuple[float, float]:
        predictions = to_numpy(page.search(users, 10)["predictions"])
        return (
            np.mean(predictions >= thresholds[:, None] - 1e-12),
            page.n_scored / 4000 / 10_000,
        )

    axes = sectors.compute_principal_axes(user_factors[:200])
    indexed_artists = artists.append_column(
        "sector", [sectors.assign_sectors(artist_factors, axes)]
    )
    user_idx, artist_idx = np.nonzero(
        user_factors[:200] @ artist_factors.T >= thresholds[:200, None] - 1e-12
    )
    ground_truth = {
        "artist": artist_idx.astype(str),
        "factors": to_arrow(user_factors[user_idx]),
        "floor": thresholds[user_idx],
    }
    required_reach = sectors.SectorPage(indexed_artists, axes, 0).reach_needed(
        pa.table(ground_truth)
    )
    approx_page = sectors.SectorPage(
        indexed_artists, axes, np.quantile(required_reach, retrieval.RECALL)
    )

    exact_recall, exact_scan_ratio = measure_recall_and_scan_ratio(
        pages.ArtistPage(artists)
    )
    approx_recall, approx_scan_ratio = measure_recall_and_scan_ratio(approx_page)
    norms = np.sort(np.linalg.norm(artist_factors, axis=1))
    n_pruned_by_norm = np.searchsorted(
        norms, thresholds / np.linalg.norm(user_factors, axis=1)
    )
    assert exact_recall == 1 and exact_scan_ratio < 1 - n_pruned_by_norm.mean() / 10_000
    assert approx_recall > 0.9 and approx_scan_ratio < exact_scan_ratio / 2


def test_saved_index_with_full_recall_returns_exact_results(spark, monkeypatch, output):
    monkeypatch.setattr(retrieval, "PAGE_SIZE", 40)
    monkeypatch.setattr(sectors, "SECTOR_SIZE", 4)
    monkeypatch.setattr(sectors, "ROWS_AT_ONCE", 7)
    users, artists, cells = make_edge_case_model(-3)
    model = factor_model(spark, users, artists)
    cells_df = make_cells_df(spark, cells)
    with publish(spark, output) as release:
        retrieval.ArtistIndex.build(model, cells_df, n=5, recall=1.0).save(release)
    index = retrieval.ArtistIndex.load(get_current_release(spark, output))
    assert sorted(row.artist for row in index.catalog.artists.collect()) == sorted(
        artists
    )
    result_df = index.recommend(model.users, cells_df, n=5)
    assert_recommendations_equal(result_df, score_all_pairs(users, artists, cells, 5))


@pytest.mark.parametrize("page_size", [retrieval.PAGE_SIZE, 3])
def test_predictions_equal_after_rounding_are_tied(spark, monkeypatch, page_size):
    monkeypatch.setattr(retrieval, "PAGE_SIZE", page_size)
    monkeypatch.setattr(pages, "ARTIST_BATCH", 2)
    model = factor_model(
        spark, {"u": [1]}, {f"a{n}": [1 + n * 4e-11] for n in range(10)}
    )
    result_df = retrieval.recommend_unheard(
        model, make_cells_df(spark, []), n=2, decimals=9
    )
    assert [row.artist for row in sorted(result_df.collect())] == ["a0", "a1"]


def test_approximate_job_returns_full_top_n_for_every_user(spark, data_dir):
    exact_rows = to_sorted_rows(run_sql(data_dir, TOP_ARTISTS_PER_USER))
    approx_rows = to_sorted_rows(
        recommendations.approx_top_artists_per_user(spark, data_dir)
    )
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    assert (
        np.mean(
            [
                actual[2] == expected[2]
                for actual, expected in zip(approx_rows, exact_rows)
            ]
        )
        > 0.97
    )


def test_known_user_recommendations_match_best_low_rank_approximation(
    spark, data_dir, output
):
    dense = DenseRatingMatrix.of_cohort(data_dir)
    expected_scores = np.where(
        np.isnan(dense.observed), dense.best_approximation(14), -np.inf
    )
    result_df = recommendations.known_user_recommendations(
        spark, data_dir, output=output
    )
    rows = result_df.collect()
    assert len(rows) == np.minimum(np.isnan(dense.observed).sum(axis=0), 10).sum()
    assert len({(row.user_id, row.artist) for row in rows}) == len(rows)
    sorted_scores = -np.sort(-expected_scores, axis=0)
    for user, rank, artist, prediction in rows:
        row, column = dense.at(artist, user)
        assert abs(prediction - expected_scores[row, column]) < 1e-3
        assert abs(prediction - sorted_scores[rank - 1, column]) < 1e-3

    release = get_current_release(spark, output)
    expected_rmse = rms(dense.best_approximation(14) - dense.filled)
    assert release.notes["rmse"] == pytest.approx(expected_rmse, rel=1e-4)
    assert_tables_equal(
        predict(result_df.drop("prediction"), FactorModel.load(release)), result_df
    )


def test_search_and_routing_share_one_python_worker(spark, monkeypatch, capsys):
    monkeypatch.setattr(retrieval, "PAGE_SIZE", 3)
    users = {"u": [-1.0]}
    artists = {f"a{n}": [float(n)] for n in range(10)}
    original_materialize = retrieval.materialize
    monkeypatch.setattr(
        retrieval, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    result_df = retrieval.recommend_unheard(
        factor_model(spark, users, artists), make_cells_df(spark, [])
    )
    plan = capsys.readouterr().out.split("== Physical Plan ==")[-1]
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    assert_recommendations_equal(result_df, score_all_pairs(users, artists, [], 10))


def test_later_search_rounds_scan_only_remaining_candidate_sectors(monkeypatch):
    rng = np.random.default_rng(0)
    user_factors = rng.random((200, 14))
    artist_factors = rng.random((10_000, 14))
    axes = sectors.compute_principal_axes(user_factors)
    artists = {
        "artist": list(map(str, range(10_000))),
        "factors": to_arrow(artist_factors),
    }
    artists = pa.table(
        artists | {"sector": sectors.assign_sectors(artist_factors, axes)}
    )
    null_history = pa.nulls(200, pa.list_(pa.string()))
    users = pa.table(
        {
            "user_id": range(200),
            "factors": to_arrow(user_factors),
            "heard": null_history,
        }
    )
    page = sectors.SectorPage(artists, axes, 3.0)
    original_partition = np.partition
    input_sizes = []

    def partition_spy(scores, *args, **kwargs):
        input_sizes.append(scores.size)
        return original_partition(scores, *args, **kwargs)

    monkeypatch.setattr(np, "partition", partition_spy)
    predictions = to_numpy(page.search(users, 10)["predictions"])
    assert sum(input_sizes) < 1.5 * len(users) * len(page.centers)
    assert (
        np.mean(
            predictions >= np.sort(user_factors @ artist_factors.T)[:, [-10]] - 1e-12
        )
        > 0.96
    )


def test_batched_search_bounds_memory_for_long_artist_names():
    names = [str(n) * 200 for n in range(10)]
    n_users = 5 * pages.LISTS_AT_ONCE
    artists = pa.table({"artist": names, "factors": to_arrow(np.ones((10, 1)))})
    users = {"user_id": range(n_users), "factors": to_arrow(np.ones((n_users, 1)))}
    users = pa.table(users | {"heard": pa.nulls(n_users, pa.list_(pa.string()))})
    baseline_bytes = pa.total_allocated_bytes()
    user_ids = []
    for batch in pages.ArtistPage(artists).search_in_pieces(users, 10):
        assert pa.total_allocated_bytes() - baseline_bytes < n_users * 10 * 200 / 2
        assert batch["artists"].to_pylist() == [names] * len(batch)
        user_ids += batch["user_id"].to_pylist()
    assert user_ids == list(range(n_users))
