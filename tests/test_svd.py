import math

import numpy as np
import pytest

from earshot.operators.factorization import layout, resident
from earshot.operators.factorization.lanczos import decompose_above_threshold
from earshot.operators.factors import FactorModel
from earshot.operators.matrix import FilledMatrix
from earshot.plans import svd
from earshot.plans.inputs_sql import CELLS
from earshot.sources.outputs import get_current_release
from tests.checks import DenseRatingMatrix, rms, to_sorted_rows, run_sql
from tests.datasets import make_cells_df, make_random_cells


def singular_values(dense: DenseRatingMatrix) -> np.ndarray:
    return np.linalg.svd(dense.filled, compute_uv=False)


def compute_optimal_rmse(dense: DenseRatingMatrix, rank: int) -> float:
    return rms(dense.filled - dense.best_approximation(rank))


def test_spectrum_matches_dense_svd(spark, data_dir):
    dense = DenseRatingMatrix.of_cohort(data_dir)
    components, sigma, rmse = zip(*sorted(svd.svd_spectrum(spark, data_dir).collect()))
    assert components == tuple(range(1, 31))
    assert sigma == pytest.approx(singular_values(dense)[:30], rel=1e-3)
    assert rmse == pytest.approx(
        [compute_optimal_rmse(dense, rank) for rank in components], rel=1e-3
    )


def test_threshold_sweep_counts_singular_values_above_each_scaled_threshold(
    spark, sample_dir
):
    dense = DenseRatingMatrix.of_cohort(sample_dir)
    sweep = sorted(svd.svd_threshold_sweep(spark, sample_dir).collect())
    assert [row.trial for row in sweep] == list(range(1, 40))
    assert [row.trial for row in sweep if row.chosen] == [6]
    assert {row.truncated for row in sweep} == {False, True}
    for row in sweep:
        assert row.threshold == pytest.approx(
            10 / row.trial * math.sqrt(dense.filled.size) / 300
        )
        assert row.n_factors == np.sum(singular_values(dense)[:30] > row.threshold)
        assert row.truncated == (row.n_factors == 30)
        assert row.rmse == pytest.approx(
            compute_optimal_rmse(dense, row.n_factors), rel=1e-3
        )


def test_factors_are_balanced_orthogonal_and_reloadable(spark, data_dir, output):
    dense = DenseRatingMatrix.of_cohort(data_dir)
    user_factors, artist_factors = dense.factors(
        svd.svd_factors(spark, data_dir, output=output)
    )
    sigma = np.diag(singular_values(dense)[:14])
    np.testing.assert_allclose(
        user_factors.T @ user_factors, sigma, rtol=1e-4, atol=1e-7
    )
    np.testing.assert_allclose(
        artist_factors.T @ artist_factors, sigma, rtol=1e-4, atol=1e-7
    )
    assert rms(artist_factors @ user_factors.T - dense.best_approximation(14)) < 1e-3

    release = get_current_release(spark, output)
    np.testing.assert_array_equal(
        dense.factors(FactorModel.load(release).entries())[0], user_factors
    )
    assert release.read("singular_values").count() == 14
    assert release.notes["rmse"] == pytest.approx(
        compute_optimal_rmse(dense, 14), rel=1e-4
    )


def test_observed_fit_reconstructs_every_cell(spark, messy_dir):
    dense = DenseRatingMatrix.of_cohort(messy_dir)
    expected = dense.best_approximation(14)
    rows = svd.svd_observed_fit(spark, messy_dir).collect()
    assert len(rows) == np.sum(~np.isnan(dense.observed))
    for artist, user, observed, fit, deviation in rows:
        assert observed == dense.observed[dense.at(artist, user)]
        assert fit == pytest.approx(expected[dense.at(artist, user)], abs=1e-3)
        assert deviation == fit - observed


def test_fits_separate_model_per_age_group(spark, data_dir, output):
    cells = to_sorted_rows(run_sql(data_dir, f"{CELLS} FROM group_cells"))
    fits = svd.svd_models_per_age_group(spark, data_dir, output=output).collect()
    models = FactorModel.load(get_current_release(spark, output))
    assert {fit.age_group for fit in fits} == {cell[0] for cell in cells}
    for fit in fits:
        dense = DenseRatingMatrix.of_cells(
            [cell[1:] for cell in cells if cell[0] == fit.age_group]
        )
        assert (fit.n_artists, fit.n_users) == dense.filled.shape
        assert fit.n_factors == min(14, *dense.filled.shape)
        assert fit.top_sigma == pytest.approx(singular_values(dense)[0], rel=1e-6)
        assert fit.rmse == pytest.approx(
            round(compute_optimal_rmse(dense, 14), 6), rel=1e-4, abs=0
        )
        user_factors, artist_factors = dense.factors(
            models.of_matrix(fit.age_group).entries()
        )
        assert rms(artist_factors @ user_factors.T - dense.filled) == pytest.approx(
            fit.rmse, abs=1e-5
        )


@pytest.mark.parametrize(
    ("tables", "threshold"), [("sample_dir", 5 / 3), ("messy_dir", 30)]
)
def test_threshold_determines_rank_of_scoring_model(
    spark, request, output, tables, threshold
):
    data_dir = request.getfixturevalue(tables)
    dense = DenseRatingMatrix.of_cohort(data_dir)
    rank = np.sum(
        singular_values(dense) > threshold * math.sqrt(dense.filled.size) / 300
    )
    expected = dense.best_approximation(rank)
    rows = svd.threshold_rank_model(
        spark, data_dir, threshold=threshold, output=output
    ).collect()
    requests = run_sql(
        data_dir, "SELECT DISTINCT request_id, user_id, artist FROM score_requests"
    )
    assert len(rows) == len(requests) and {row[:3] for row in rows} == set(
        to_sorted_rows(requests)
    )
    for _, user, artist, status, n_factors, prediction in rows:
        assert n_factors == rank
        if user in dense.users and artist in dense.artists:
            assert (
                status == "scored"
                and abs(prediction - expected[dense.at(artist, user)]) < 0.01
            )
        else:
            assert status == (
                "unknown_artist" if user in dense.users else "unknown_user"
            )
            assert prediction is None
    release = get_current_release(spark, output)
    assert release.read("singular_values").count() == rank
    assert release.notes["rmse"] == pytest.approx(
        compute_optimal_rmse(dense, rank), rel=1e-3, abs=1e-6
    )


@pytest.mark.parametrize(
    ("cells", "bar", "rank"),
    [
        ([(f"a{n // 2}", f"u{n}", 1.0 + 4 * (n % 2)) for n in range(80)], 1, 40),
        ([("a", "u", 4.0)], 1, 1),
        ([("a", "u", 0.0), ("b", "v", 0.0)], 1, 0),
        ([("a", "u", 3.0), ("a", "v", 1.0), ("b", "u", 1.0), ("b", "v", 3.0)], 3, 1),
    ],
    ids=["one value 39 times", "one cell", "all zero", "full"],
)
def test_finds_all_singular_values_above_threshold_including_repeats_with_one_layout(
    spark, monkeypatch, cells, bar, rank
):
    original_settle = layout.BlockLayout.settle
    calls = []
    monkeypatch.setattr(
        layout.BlockLayout,
        "settle",
        lambda *args: calls.append(1) or original_settle(*args),
    )
    dense = DenseRatingMatrix.of_cells(cells)
    matrix = FilledMatrix.impute(make_cells_df(spark, cells))
    result = decompose_above_threshold(matrix, bar * 300 / math.sqrt(dense.filled.size))
    assert (
        result.converged
        and len(calls) == 1
        and np.sum(singular_values(dense) > bar) == rank
    )
    assert result.spectrum.sigma == pytest.approx(singular_values(dense)[:rank])
    if rank:
        user_factors, artist_factors = dense.factors(result.model.entries())
        np.testing.assert_allclose(
            artist_factors @ user_factors.T, dense.best_approximation(rank), atol=1e-6
        )


def test_threshold_decomposition_reports_non_convergence_at_max_steps(spark):
    matrix = FilledMatrix.impute(make_cells_df(spark, make_random_cells(60, 70, 0.2)))
    assert not decompose_above_threshold(matrix, 1, max_steps=1).converged


@pytest.mark.parametrize("size", [40, 300])
def test_leading_block_is_sliced_after_imputation_and_matches_dense_svd(
    spark, messy_dir, output, size
):
    dense = DenseRatingMatrix.of_cohort(messy_dir)
    block = dense.filled[:size, :size]
    left, sigma, right = np.linalg.svd(block, full_matrices=False)
    rank = np.sum(sigma > 5 / 3)
    reconstructed = (left[:, :rank] * sigma[:rank]) @ right[:rank]

    rows = svd.leading_block_predictions(
        spark, messy_dir, size=size, output=output
    ).collect()
    assert len({(row.artist, row.user_id) for row in rows}) == len(rows) == block.size
    for row in rows:
        index = dense.at(row.artist, row.user_id)
        assert row.n_factors == rank
        assert abs(row.filled - block[index]) < 1e-12
        assert abs(row.prediction - reconstructed[index]) < 6e-7
        if np.isnan(dense.observed[index]):
            assert (row.observed, row.fit, row.deviation) == (None, None, None)
        else:
            assert (row.observed, row.fit) == (dense.observed[index], row.prediction)
            assert abs(row.deviation - (reconstructed[index] - row.observed)) < 6e-7

    sweep = sorted(
        get_current_release(spark, output).read("sweep").drop("truncated").collect()
    )
    assert [row.n_factors for row in sweep] == [
        np.sum(sigma > 10 / t) for t in range(1, 40)
    ]
    for row in sweep:
        squared_error = np.sum(sigma[row.n_factors :] ** 2)
        assert row.rmse == pytest.approx(
            math.sqrt(squared_error / block.size), abs=1e-12
        )


def test_shuffles_few_vectors_when_few_components_can_exceed_threshold(
    spark, monkeypatch
):
    cells = [
        *make_random_cells(60, 70, 0.05),
        ("loud", "fan", 400.0),
        ("loud", "other", 0.0),
    ]
    dense = DenseRatingMatrix.of_cells(cells)
    original_exchange = resident.TrainingState._exchange
    widths = []

    def record_exchange(training_state, messages):
        widths.extend(len(state["moments"]) for _, state in messages.collect() if state)
        return original_exchange(training_state, messages)

    monkeypatch.setattr(resident.TrainingState, "_exchange", record_exchange)
    threshold = 0.95 * singular_values(dense)[1] * 300 / math.sqrt(dense.filled.size)
    result = decompose_above_threshold(
        FilledMatrix.impute(make_cells_df(spark, cells)), threshold
    )
    assert result.spectrum.sigma == pytest.approx(singular_values(dense)[:2])
    assert max(widths) < 10
