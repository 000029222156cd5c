"""Singular value decomposition (SVD) of the imputed matrix, and rank selection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from earshot.functions.ages import DEFAULT_COHORT
from earshot.operators.factorization import svd
from earshot.operators.factorization.alternating import require_converged
from earshot.operators.factorization.lanczos import decompose_above_threshold
from earshot.operators.factors import DEFAULT_RANK, FactorModel
from earshot.operators.matrix import FilledMatrix
from earshot.operators.reshape import BLOCK_SIZE, leading_block
from earshot.operators.scoring import compare_predictions, predict, score_requests
from earshot.plans.inputs import (
    load_cells_per_age_group,
    load_cohort_cells,
    load_cohort_matrix,
    load_score_requests,
)
from earshot.session import run_concurrently
from earshot.sources.outputs import Release, get_current_release, publish
from earshot.sources.tables import create_literal_df
from earshot.sources.workspace import materialize

# Number of singular values to compute for rank selection.
MAX_RANK = 30

SPECTRUM_SCHEMA = "component int, sigma double, rmse double"
SWEEP_SCHEMA = "trial int, threshold double, n_factors int, rmse double, truncated boolean, chosen boolean"


def svd_spectrum(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    max_rank: int = MAX_RANK,
) -> DataFrame:
    """Return the leading singular values of the full matrix and the RMSE at each rank."""
    spectrum = _compute_cohort_spectrum(spark, data_dir, age_group, max_rank)
    return create_literal_df(spark, spectrum.components(), SPECTRUM_SCHEMA)


def svd_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    max_rank: int = MAX_RANK,
) -> DataFrame:
    """Return the rank and RMSE for each of 39 singular value thresholds."""
    spectrum = _compute_cohort_spectrum(spark, data_dir, age_group, max_rank)
    return create_literal_df(spark, spectrum.sweep(scaled=True), SWEEP_SCHEMA)


def svd_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    rank: int = DEFAULT_RANK,
    output: str | None = None,
) -> DataFrame:
    """Publish the SVD of the full matrix, truncated to ``rank``, and return its factors."""
    decomposition = svd.decompose(load_cohort_matrix(spark, data_dir, age_group), rank)
    with publish(spark, output) as release:
        return write_decomposition(release, decomposition).entries()


def svd_observed_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Compare each observed rating with its reconstruction from the SVD of the full matrix."""
    matrix = load_cohort_matrix(spark, data_dir, age_group)
    model = require_converged(svd.decompose(matrix, rank)).compacted().model
    return predict(matrix.cells, model).selectExpr(
        "artist",
        "user_id",
        "rating AS observed",
        "prediction AS fit",
        "prediction - rating AS deviation",
    )


def svd_models_per_age_group(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = DEFAULT_RANK,
    output: str | None = None,
) -> DataFrame:
    """Publish a model per age group and return fit metrics. Small groups are batched together."""
    cells = materialize(load_cells_per_age_group(spark, data_dir))
    decomposition = svd.decompose_in_turn(
        FilledMatrix.impute(cells, by=["age_group"]), rank
    )
    fit_metrics = [
        (
            group,
            fit.n_artists,
            fit.n_users,
            len(fit.sigma),
            fit.sigma[0],
            round(fit.rmse(rank), 6),
        )
        for (group,), fit in decomposition.spectra.items()
    ]
    schema = (
        "age_group string, n_artists bigint, n_users bigint, n_factors int, top_sigma double, "
        "rmse double"
    )
    with publish(spark, output) as release:
        decomposition.model.save(release)
        release.notes["converged"] = decomposition.converged
        return release.write("fits", create_literal_df(spark, fit_metrics, schema))


def leading_block_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    size: int = BLOCK_SIZE,
    threshold: float = svd.THRESHOLDS[svd.CHOSEN_TRIAL],
    output: str | None = None,
) -> DataFrame:
    """Reconstruct the leading block from its components above ``threshold``, as a quick check.

    Writes ``sweep``, with the results for all thresholds, and ``comparison``, with every entry of
    the block and its prediction.
    """
    block = leading_block(load_cohort_matrix(spark, data_dir, age_group), size)
    decomposition = svd.decompose_block(block, threshold)
    sweep = create_literal_df(
        spark, decomposition.spectrum.sweep(scaled=False), SWEEP_SCHEMA
    )
    comparison = compare_predictions(block, decomposition.model, block.users).select(
        "artist",
        "user_id",
        lit(decomposition.model.rank).alias("n_factors"),
        "observed",
        "filled",
        *(F.round(name, 6).alias(name) for name in ("prediction", "fit", "deviation")),
    )
    with publish(spark, output) as release:
        stored_comparison, _ = run_concurrently(
            spark,
            partial(release.write, "comparison", comparison),
            partial(release.write, "sweep", sweep),
        )
    return stored_comparison


def threshold_rank_model(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    threshold: float = svd.THRESHOLDS[svd.CHOSEN_TRIAL],
    output: str | None = None,
) -> DataFrame:
    """Publish a model of all components above ``threshold`` and score ``score_requests`` with it.

    The threshold is calibrated for a 300 x 300 matrix and scales with the square root of the
    matrix size.
    """
    decomposition = decompose_above_threshold(
        load_cohort_matrix(spark, data_dir, age_group), threshold
    )
    with publish(spark, output) as release:
        write_decomposition(release, decomposition)
        scaled_threshold = threshold * decomposition.spectrum.scale
        release.notes.update(threshold=threshold, scaled_threshold=scaled_threshold)
    model = FactorModel.load(get_current_release(spark, release.output))
    scores = score_requests(load_score_requests(spark, data_dir), model)
    return scores.select(
        *scores.columns[:-1], lit(model.rank).alias("n_factors"), "prediction"
    )


def write_decomposition(
    release: Release, decomposition: svd.Decomposition
) -> FactorModel:
    """Write the factors and ``singular_values``, record the RMSE, and return the stored model.

    Use the returned model instead of ``decomposition.model``, whose disk space is freed.
    """
    spectrum = decomposition.spectrum
    singular_values = create_literal_df(
        release.spark, spectrum.components(), SPECTRUM_SCHEMA
    )
    model, _ = run_concurrently(
        release.spark,
        partial(decomposition.model.save, release),
        partial(release.write, "singular_values", singular_values),
    )
    decomposition.discard()
    release.notes.update(
        rmse=spectrum.rmse(model.rank), converged=decomposition.converged
    )
    return model


def _compute_cohort_spectrum(
    spark: SparkSession, data_dir: str, age_group: str, rank: int
) -> svd.Spectrum:
    """Compute an age group's leading singular values, then delete the matrix and vectors."""
    with FilledMatrix.disposable(
        load_cohort_cells(spark, data_dir, age_group)
    ) as matrix:
        decomposition = svd.decompose(matrix, rank)
    decomposition.discard()
    return require_converged(decomposition).spectrum
