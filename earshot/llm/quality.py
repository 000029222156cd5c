"""A text quality classifier trained by positive-unlabelled (PU) learning.

Trusted texts are the positives and the corpus is unlabelled. If a fraction ``prior`` of the corpus
is positive, the loss on negatives equals the loss on the corpus minus ``prior`` times the loss on
the trusted texts. A flexible model can drive this difference below zero by overfitting, so it is
clipped at zero (Kiryo et al., 2017). With scores s from 0 to 1:

    risk = prior * mean(1 - s | trusted) + max(0, mean(s | corpus) - prior * mean(s | trusted))

Each training step is one aggregation over the statistics of all texts, without sampling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    pmod,
    tanh,
    when,
    xxhash64,
)

from earshot.llm.text_stats import STAT_NAMES
from earshot.llm.toxicity import sigmoid
from earshot.sources.workspace import materialize

# The margin is a sum of piecewise linear functions, one per statistic, with knots at these values.
KNOTS = (0.0, 0.25, 0.5)
N_WEIGHTS = 1 + len(STAT_NAMES) * len(KNOTS)
STEP_SIZES = (0.125, 0.5, 2.0, 8.0)
INITIAL_SLOPES = (0.0, 4.0, 8.0)
ROWS_PER_TASK = 1 << 16
MIN_PENALTY = 1e-5

# Prior estimation: the ridge penalty, range and bin count for the density ratio, and the
# confidence level of each bin's upper bound.
RATIO_RIDGE = 0.01
RATIO_RANGE = 8.0
RATIO_BINS = 1024
CONFIDENCE = 0.9


@dataclass(frozen=True)
class QualityModel:
    """The fitted ``weights``, with the class ``prior``, final risk and convergence status."""

    weights: np.ndarray
    prior: float
    risk: float
    converged: bool

    def score(self, stats: Column) -> Column:
        """Score ``text_stats`` from 0 (low quality) to 1 (high). A text with no words scores 0."""
        has_words = (stats[STAT_NAMES.index("size")] > 0).cast("double")
        return has_words * (0.5 + 0.5 * tanh(0.5 * _margin(stats, self.weights)))


def fit_quality(
    trusted: DataFrame,
    corpus: DataFrame,
    prior: float | None = None,
    shrinkage: float = 0.04,
    tolerance: float = 2e-4,
    max_steps: int = 40,
) -> QualityModel:
    """Fit the classifier by minimising the non-negative PU risk.

    Both inputs must hold their ``text_stats`` in a ``stats`` column. The trusted texts may be part
    of the corpus. ``prior`` is estimated if omitted. The L2 penalty scales with ``shrinkage``
    divided by the number of trusted texts, to avoid overfitting a small trusted set. Training
    stops when a step reduces the risk by less than ``tolerance``; ``converged`` is false if it
    reaches ``max_steps`` first.

    Duplicate rows each count, rows with null ``stats`` are skipped, and other columns are ignored.
    If either input is empty there is no negative evidence, so every text with words scores 1.
    """
    if prior is not None and not 0 < prior <= 1:
        raise ValueError("the prior must be above 0 and at most 1")
    combined_df = trusted.selectExpr("stats", "1 AS side").union(
        corpus.selectExpr("stats", "0 AS side")
    )
    train_df = materialize(combined_df.filter("stats IS NOT NULL"))
    row_counts = dict(train_df.groupBy("side").count().collect())
    if len(row_counts) < 2:
        return QualityModel(
            np.array([math.inf] + [0.0] * (N_WEIGHTS - 1)), 1.0, 0.0, True
        )
    train_df = train_df.coalesce(math.ceil(sum(row_counts.values()) / ROWS_PER_TASK))
    prior = estimate_prior(train_df) if prior is None else prior
    penalty = MIN_PENALTY + shrinkage / row_counts[1]
    penalties = np.array([0.0] + [penalty] * (N_WEIGHTS - 1))

    # Warm-start the weights: the risk is flat where all scores are near 1, which can stall the fit.
    initial_weights = prior * _fit_density_ratio(train_df) - 0.5 * np.eye(N_WEIGHTS)[0]
    candidates = np.outer(INITIAL_SLOPES, initial_weights)
    best = None
    for _ in range(max_steps):
        scores, curvatures = _compute_score_moments(train_df, candidates)
        negative_risks = scores[0] - prior * scores[1]
        risks = (
            prior * (1 - scores[1])
            + np.maximum(negative_risks, 0)
            + candidates**2 @ penalties / 2
        )
        best_idx = int(risks.argmin())
        improvement = math.inf if best is None else best.risk - risks[best_idx]
        if improvement > 0:
            best = QualityModel(
                candidates[best_idx], prior, float(risks[best_idx]), False
            )
        if improvement < tolerance:
            return QualityModel(best.weights, prior, best.risk, True)
        # The first feature is constant, so row 0 of a curvature matrix is the score's gradient.
        corpus_grad, trusted_grad = curvatures[:, best_idx, 0]
        gradient = penalties * best.weights - prior * trusted_grad
        if negative_risks[best_idx] > 0:
            gradient += corpus_grad - prior * trusted_grad
        step = np.linalg.solve(
            curvatures[0, best_idx] + penalty * np.eye(N_WEIGHTS), -gradient
        )
        candidates = best.weights + np.outer(STEP_SIZES, step)
    return best


def estimate_prior(df: DataFrame) -> float:
    """Estimate the positive fraction of the corpus by best-bin estimation (Garg et al., 2021).

    For any set of texts, its fraction of the corpus is at least ``prior`` times its fraction of
    the trusted texts, with equality if the set is all positive. Each of two folds is ranked by a
    least-squares density ratio fitted on the other fold. The estimate is the ratio of the two
    fractions above the threshold that minimises its upper confidence bound.
    """

    def predict_density_ratio(train_filter: Column) -> Column:
        return _margin(col("stats"), _fit_density_ratio(df.filter(train_filter)))

    in_first_fold = pmod(xxhash64("stats"), lit(2)) == 0
    ratio = when(in_first_fold, predict_density_ratio(~in_first_fold)).otherwise(
        predict_density_ratio(in_first_fold)
    )
    raw_bin = floor(ratio / RATIO_RANGE * RATIO_BINS)
    bin_col = greatest(lit(0), least(raw_bin, lit(RATIO_BINS - 1))).alias("bin")
    counts = np.zeros((2, RATIO_BINS))
    for side, bin_idx, count in df.groupBy("side", bin_col).count().collect():
        counts[side, bin_idx] = count
    tail_counts = np.cumsum(counts[:, ::-1], axis=1)
    if not tail_counts[:, -1].all():
        return 1.0
    corpus_frac, trusted_frac = (tail_counts / tail_counts[:, -1:])[
        :, tail_counts.all(axis=0)
    ]
    error_bound = np.sqrt(
        math.log(4 / (1 - CONFIDENCE)) / (2 * tail_counts[:, -1])
    ).sum()
    cutoff = ((corpus_frac + error_bound) / trusted_frac).argmin()
    return min(float(corpus_frac[cutoff] / trusted_frac[cutoff]), 1.0)


def _fit_density_ratio(df: DataFrame) -> np.ndarray:
    """Fit least-squares weights for the trusted-to-corpus density ratio."""
    _, curvatures = _compute_score_moments(df, np.zeros((1, N_WEIGHTS)))
    corpus_moments, trusted_moments = curvatures[:, 0]
    return np.linalg.solve(
        corpus_moments + RATIO_RIDGE * np.eye(N_WEIGHTS), trusted_moments[0]
    )


def _margin(stats: Column, weights: np.ndarray) -> Column:
    slopes = weights[1:].reshape(len(KNOTS), len(STAT_NAMES)).tolist()
    terms = (
        greatest(stats[stat_idx].cast("double") - knot, lit(0.0)) * slope
        for knot, knot_slopes in zip(KNOTS, slopes)
        for stat_idx, slope in enumerate(knot_slopes)
    )
    return sum(terms, lit(float(weights[0])))


def _compute_score_moments(
    df: DataFrame, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Average the score s and the matrix s (1 - s) x x^T per side and candidate weight vector."""
    shape = (2, len(candidates), 2 + N_WEIGHTS**2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            stats = (
                batch["stats"]
                .flatten()
                .to_numpy()
                .reshape(-1, len(STAT_NAMES))
                .astype(float)
            )
            hinges = [np.maximum(stats - knot, 0) for knot in KNOTS]
            design = np.hstack([np.ones((len(stats), 1)), *hinges])
            for side in (0, 1):
                x = design[batch["side"].to_numpy() == side]
                for candidate_idx, scores in enumerate(sigmoid(candidates @ x.T)):
                    curvature = (x.T * (scores * (1 - scores))) @ x
                    sums[side, candidate_idx] += np.r_[
                        len(x), scores.sum(), curvature.ravel()
                    ]
        yield pa.record_batch({"place": np.arange(sums.size), "amount": sums.ravel()})

    partial_sums = df.mapInArrow(
        aggregate_partition, "place bigint, amount double"
    ).filter("amount != 0")
    merged_sums = (
        partial_sums.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[merged_sums["place"].to_numpy()] = merged_sums["amount"].to_numpy()
    means = totals / np.maximum(totals[..., :1], 1)
    return means[..., 1], means[..., 2:].reshape(
        2, len(candidates), N_WEIGHTS, N_WEIGHTS
    )
