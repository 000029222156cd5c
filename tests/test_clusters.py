from collections import Counter, defaultdict

import numpy as np
import pytest

from earshot.operators import consensus, kmeans
from earshot.operators.clusters import ClusterModel
from earshot.operators.features import dense_vector
from earshot.plans import clusters, clusters_sql, pools, recommendations
from earshot.plans.inputs import fit_demographic_encoder
from earshot.plans.pools_sql import CLUSTER_TOP_ARTISTS
from earshot.sources import workspace
from earshot.sources.outputs import get_current_release
from earshot.sources.tables import create_literal_df, read_listens
from tests.checks import assert_tables_equal, to_sorted_rows, run_sql
from tests.datasets import make_listen_row, make_messy_tables, write_tables


def build_feature_matrix(data_dir: str) -> tuple[list[str], np.ndarray]:
    """Return the feature names and one feature vector per listen row, ordered by ``row_id``."""
    vocabulary = run_sql(
        data_dir, f"{clusters_sql.FEATURE_VOCABULARY} ORDER BY feature_pos"
    )
    rows = run_sql(
        data_dir, f"{clusters_sql.DEMOGRAPHIC_FEATURES} ORDER BY row_id"
    ).to_pylist()
    vectors = np.zeros((len(rows), len(vocabulary)))
    for vector, row in zip(vectors, rows):
        vector[
            [
                position
                for position in (row["gender_pos"], row["country_pos"])
                if position
            ]
        ] = 1
        vector[0] = row["age_value"]
    return vocabulary["feature"].to_pylist(), vectors


def assign_nearest_centers(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.square(vectors[:, None] - centers).sum(axis=2).argmin(axis=1)


def collect_cluster_labels(result) -> np.ndarray:
    return np.array([cluster_id for _, cluster_id in sorted(result.collect())])


def test_sparse_vectors_expand_to_dense_one_hot_rows(spark, messy_dir):
    encoded = fit_demographic_encoder(spark, messy_dir).encode(
        read_listens(spark, messy_dir)
    )
    vectors = [
        vector
        for _, vector in sorted(encoded.select("row_id", dense_vector()).collect())
    ]
    np.testing.assert_allclose(vectors, build_feature_matrix(messy_dir)[1])


def test_fitted_clusters_converge_and_are_numbered_by_age(spark, data_dir, output):
    _, vectors = build_feature_matrix(data_dir)
    labels = collect_cluster_labels(
        clusters.demographic_clusters(spark, data_dir, output=output)
    )
    assert set(labels) == set(range(5))
    centers = np.array(
        [vectors[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert np.all(np.diff(centers[:, 0]) > 0)
    np.testing.assert_array_equal(assign_nearest_centers(vectors, centers), labels)

    model = ClusterModel.load(get_current_release(spark, output))
    predictions = model.label(read_listens(spark, data_dir))
    np.testing.assert_array_equal(
        collect_cluster_labels(predictions.select("row_id", "cluster_id")), labels
    )


def test_clusters_do_not_depend_on_row_order_or_partitioning(
    spark, messy_dir, tmp_path, settings
):
    expected = collect_cluster_labels(clusters.demographic_clusters(spark, messy_dir))
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    reordered_dir = write_tables(tmp_path, listens=make_messy_tables()["listens"][::-1])
    np.testing.assert_array_equal(
        collect_cluster_labels(clusters.demographic_clusters(spark, reordered_dir)),
        expected,
    )


@pytest.mark.parametrize("n_countries", [1, 3, 7])
def test_clusters_are_nonempty_and_capped_at_distinct_vector_count(
    spark, tmp_path, n_countries
):
    # A missing age is imputed as 25, so these rows differ only by country.
    listens = [
        make_listen_row(
            n, "u", "a", 1, country=f"land {n % n_countries}", age=[25.0, None][n % 2]
        )
        for n in range(30)
    ]
    data_dir = write_tables(tmp_path, listens=listens)
    labels = collect_cluster_labels(clusters.demographic_clusters(spark, data_dir))
    assert set(labels) == set(range(min(n_countries, 5)))
    sweep = clusters.cluster_count_sweep(spark, data_dir, max_clusters=4).collect()
    assert Counter(row.n_clusters for row in sweep) == {
        n: n for n in range(1, 5)[:n_countries]
    }


def test_initialization_considers_all_profiles_in_large_input(spark, tmp_path):
    ages = [[20, 40, 60, 80][n % 4] + n / 6000 for n in range(6000)] * 2 + [9000.0]
    listens = [make_listen_row(n, "u", "a", 1, age=age) for n, age in enumerate(ages)]
    result = clusters.demographic_clusters(
        spark, write_tables(tmp_path, listens=listens)
    )
    assert collect_cluster_labels(result).tolist() == [0, 1, 2, 3] * 3000 + [4]


def test_outlier_ages_form_separate_clusters(spark, tmp_path):
    ages = [-1e30, 20.0, 20.5, 40.0, 1e9, 1e200]
    listens = [make_listen_row(n, "u", "a", 1, age=age) for n, age in enumerate(ages)]
    result = clusters.demographic_clusters(
        spark, write_tables(tmp_path, listens=listens)
    )
    assert collect_cluster_labels(result).tolist() == [0, 1, 1, 2, 3, 4]


def test_empty_cluster_is_reinitialized(spark, tmp_path, monkeypatch):
    ages = [20.0, 21.0, 40.0, 70.0]
    data_dir = write_tables(
        tmp_path, listens=[make_listen_row(int(a), "u", "a", 1, age=a) for a in ages]
    )
    bad_initial_centers = [(age, None, None) for age in (-500.0, 20.0, 50.0)]
    monkeypatch.setattr(kmeans, "_spread_out", lambda *_: bad_initial_centers)
    result = clusters.demographic_clusters(spark, data_dir, n_clusters=3)
    assert collect_cluster_labels(result).tolist() == [0, 0, 1, 2]


@pytest.mark.parametrize("broadcast_rows", [workspace.BROADCAST_ROWS, 2])
def test_refined_centers_match_lloyds_algorithm(
    spark, messy_dir, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(workspace, "BROADCAST_ROWS", broadcast_rows)
    features, vectors = build_feature_matrix(messy_dir)
    stored_weights = {
        row[:2]: row[2]
        for row in to_sorted_rows(run_sql(messy_dir, "FROM cluster_centers"))
    }
    ids = sorted({cluster_id for cluster_id, _ in stored_weights})
    centers = np.array(
        [
            [stored_weights.get((cluster_id, name), 0.0) for name in features]
            for cluster_id in ids
        ]
    )
    labels = None
    while not np.array_equal(
        labels, labels := assign_nearest_centers(vectors, centers)
    ):
        for cluster in set(labels):
            centers[cluster] = vectors[labels == cluster].mean(axis=0)
    assert len(set(labels)) < len(ids)

    rows = clusters.refined_cluster_centers(spark, messy_dir).collect()
    assert len(rows) == centers.size
    for cluster_id, feature, weight, n_rows in rows:
        assert weight == pytest.approx(
            centers[ids.index(cluster_id), features.index(feature)]
        )
        assert n_rows == np.sum(labels == ids.index(cluster_id))


def test_sweep_reports_inertia_for_stored_centers(spark, messy_dir, output):
    features, vectors = build_feature_matrix(messy_dir)
    rows = sorted(
        clusters.cluster_count_sweep(spark, messy_dir, output=output).collect()
    )
    assert [row[:2] for row in rows] == [
        (n, cluster_id) for n in range(1, 9) for cluster_id in range(n)
    ]
    centers = {n: np.zeros((n, len(features))) for n in range(1, 9)}
    for n, cluster, feature, weight in (
        get_current_release(spark, output).read("centers").collect()
    ):
        centers[n][cluster, features.index(feature)] = weight
    for row in rows:
        members = vectors[
            assign_nearest_centers(vectors, centers[row.n_clusters]) == row.cluster_id
        ]
        assert row.n_rows == len(members)
        assert row.mean_age == pytest.approx(members[:, 0].mean())
        assert row.spread == pytest.approx(
            np.square(members - members.mean(axis=0)).sum()
        )


def test_distance_ties_prefer_lowest_cluster_id(spark, tmp_path):
    centers = [
        {"cluster_id": cluster_id, "feature": "age", "weight": 20.0 + cluster_id}
        for cluster_id in (9, 1)
    ]
    data_dir = write_tables(
        tmp_path, listens=[make_listen_row(0, "u", "a", 1)], cluster_centers=centers
    )
    assert to_sorted_rows(clusters.listen_cluster_labels(spark, data_dir)) == [
        (0, 1, 18.0)
    ]


def test_inline_users_are_encoded_like_stored_users(spark, messy_dir):
    rows = make_messy_tables()["new_users"]
    assert_tables_equal(
        clusters.new_user_features(spark, messy_dir, rows=rows),
        run_sql(messy_dir, clusters_sql.NEW_USER_FEATURES),
    )
    unseen_country_user = {"row_id": 1, "gender": "m", "age": 21, "country": "Nowhere"}
    (encoded,) = clusters.new_user_features(
        spark, messy_dir, rows=[unseen_country_user]
    ).collect()
    assert (encoded.age_value, encoded.age_imputed, encoded.country_pos) == (
        21.0,
        False,
        None,
    )
    for invalid_row in ({"row_id": 1, "sex": "m"}, {"age": 21}):
        with pytest.raises(ValueError):
            clusters.new_user_features(spark, messy_dir, rows=[invalid_row])


def assert_slates_sampled_uniformly(slates: list, data_dir: str, size: int) -> None:
    pool = defaultdict(set)
    for cluster_id, _, artist, *_ in to_sorted_rows(
        run_sql(data_dir, CLUSTER_TOP_ARTISTS)
    ):
        pool[cluster_id].add(artist)
    requests = [
        row[:3]
        for row in to_sorted_rows(run_sql(data_dir, clusters_sql.NEW_USER_CLUSTERS))
    ]
    assert sorted(row[:4] for row in slates) == sorted(
        (row_id, slot, user_id, cluster_id)
        for row_id, user_id, cluster_id in requests
        for slot in range(1, min(size, len(pool[cluster_id])) + 1)
    )
    assert len({(row.row_id, row.artist) for row in slates}) == len(slates)
    sample_counts = Counter((row.cluster_id, row.artist) for row in slates)
    assert all(artist in pool[cluster_id] for cluster_id, artist in sample_counts)
    for cluster_id, n in Counter(request[2] for request in requests).items():
        for artist in pool[cluster_id]:
            expected = n * min(1, size / len(pool[cluster_id]))
            assert abs(sample_counts[cluster_id, artist] - expected) <= 2 * n**0.5


@pytest.mark.parametrize("size", [5, 12])
def test_slates_are_sampled_uniformly_from_cluster_pool(spark, messy_dir, size):
    slates = recommendations.new_user_slates(
        spark, messy_dir, slate_size=size
    ).collect()
    assert_slates_sampled_uniformly(slates, messy_dir, size)


def test_slate_depends_on_seed_but_not_on_other_requests(spark, messy_dir):
    user_subset = make_messy_tables()["new_users"][:20]
    all_slates = set(recommendations.new_user_slates(spark, messy_dir).collect())
    assert (
        set(
            recommendations.new_user_slates(
                spark, messy_dir, rows=user_subset
            ).collect()
        )
        < all_slates
    )
    reseeded = set(recommendations.new_user_slates(spark, messy_dir, seed=1).collect())
    assert len(reseeded & all_slates) < len(all_slates) / 5


def test_cold_start_recommendations_match_stored_clusters(
    spark, messy_dir, output, tmp_path
):
    slates = recommendations.cold_start_recommendations(
        spark, messy_dir, output=output
    ).collect()
    release = get_current_release(spark, output)
    fitted_centers = release.read("cluster_centers").toArrow().to_pylist()
    fitted_dir = write_tables(
        tmp_path, **make_messy_tables() | {"cluster_centers": fitted_centers}
    )
    assert_tables_equal(release.read("pools"), run_sql(fitted_dir, CLUSTER_TOP_ARTISTS))
    assert_slates_sampled_uniformly(slates, fitted_dir, 5)


def test_republished_pools_replace_the_previous_ones(spark, messy_dir, output):
    pools.cluster_top_artists(spark, messy_dir, output=output)
    pools.cluster_top_artists(spark, messy_dir, pool_size=1, output=output)
    assert {
        row.place for row in get_current_release(spark, output).read("pools").collect()
    } == {1}


def test_pool_candidates_include_all_scores_only_when_member_score_drops(spark):
    def create_scores_df(*rows):
        return create_literal_df(
            spark, rows, "cluster_id bigint, artist string, score double"
        )

    pool = create_scores_df((0, "member", 5.0), (1, "member", 5.0))
    changed_scores = create_scores_df((0, "member", 1.0), (1, "riser", 4.0))
    scores = changed_scores.union(
        create_scores_df((0, "outsider", 3.0), (1, "member", 5.0), (1, "outsider", 3.0))
    )
    assert to_sorted_rows(
        consensus.get_pool_candidates(pool, changed_scores, scores, "cluster_id")
    ) == [
        (0, "member", 1.0),
        (0, "outsider", 3.0),
        (1, "member", 5.0),
        (1, "riser", 4.0),
    ]
