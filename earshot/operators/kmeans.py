"""K-means clustering of demographic profiles.

Every function takes the materialized result of :func:`features.count_profiles`: weighting each
distinct profile by its row count gives the same objective as clustering the rows themselves.
MLlib's k-means is not used because it cannot warm-start from stored centers, and its
initialization depends on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    desc,
    expr,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from earshot.functions.vectors import build_vector
from earshot.operators.clusters import ClusterModel
from earshot.operators.features import AGE, CATEGORIES, DemographicEncoder, feature_of
from earshot.sources.tables import SCHEMAS, create_literal_df
from earshot.sources.workspace import materialize

DEFAULT_CLUSTERS = 5
DEFAULT_SEED = 42
MAX_ITERATIONS = 300

# A profile's feature vector: its age, then the active one-hot feature name (or None) per category.
Vector = tuple
_VECTOR = ("age_value", *map(feature_of, CATEGORIES))


def fit_clusters(
    profiles: DataFrame,
    encoder: DemographicEncoder,
    n_clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> ClusterModel:
    """Fit non-empty clusters, numbered from 0 in ascending order of age.

    The model has ``n_clusters`` clusters unless there are fewer distinct feature vectors.
    """
    return fit_cluster_counts(profiles, encoder, [n_clusters], seed, max_iterations)[0]


def fit_cluster_counts(
    profiles: DataFrame,
    encoder: DemographicEncoder,
    counts: Sequence[int],
    seed: int = DEFAULT_SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> list[ClusterModel]:
    """Fit one model per cluster count, as in :func:`fit_clusters`, sharing passes over the data."""
    seed_centers = _spread_out(profiles, encoder, max(counts), seed)
    initial_centers = [seed_centers[:count] for count in counts]
    center_ranges = [
        range(end - len(vectors), end)
        for vectors, end in zip(initial_centers, accumulate(map(len, initial_centers)))
    ]
    centers = _build_centers_df(
        profiles,
        dict(enumerate(vector for vectors in initial_centers for vector in vectors)),
    )
    combined_model = ClusterModel.from_centers(encoder, centers)
    combined_model, all_sizes = _run_lloyd_iterations(
        profiles, combined_model, center_ranges, max_iterations
    )

    models = []
    for center_range in center_ranges:
        model = _select_centers(combined_model, center_range)
        sizes = all_sizes[center_range.start : center_range.stop]
        for _ in center_range:
            if 0 not in sizes:
                break
            reseeded_model = ClusterModel.from_centers(
                encoder, _reseed_center(profiles, model, sizes.index(0))
            )
            model, sizes = refine_clusters(profiles, reseeded_model, max_iterations)
        models.append(
            _select_centers(model, sorted(model.ids, key=model.ages.__getitem__))
        )
    return models


def refine_clusters(
    profiles: DataFrame, model: ClusterModel, max_iterations: int = MAX_ITERATIONS
) -> tuple[ClusterModel, list[int]]:
    """Run Lloyd's algorithm from the given centers and return the final model and cluster sizes.

    Converges when no cluster assignment changes. Centers of empty clusters are left unchanged.
    """
    return _run_lloyd_iterations(
        profiles, model, [range(len(model.ids))], max_iterations
    )


def compute_cluster_inertia(profiles: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute each cluster's ``n_rows``, ``mean_age`` and ``spread`` (sum of squared distances)."""
    return (
        model.label(profiles)
        .groupBy("cluster_id")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(age_value * n_rows) / sum(n_rows) AS mean_age"),
            expr("sum(squared_distance * n_rows) AS spread"),
        )
    )


def _spread_out(
    profiles: DataFrame, encoder: DemographicEncoder, n_centers: int, seed: int
) -> list[Vector]:
    """Choose initial centers with k-means++ (Arthur and Vassilvitskii, 2007).

    Each center is a weighted sample of the profiles, drawn with exponential variates derived from
    a hash. Stops early if no distinct vector is left.
    """
    age, *indicators = columns = [expr(column) for column in _VECTOR]

    def squared_distance(center: Vector) -> Column:
        differences = (
            when(indicator == center_indicator, 0).otherwise(
                indicator.isNotNull().cast("int") + (1 if center_indicator else 0)
            )
            for indicator, center_indicator in zip(indicators, center[1:])
        )
        return sum(differences, F.pow(age - center[0], 2))

    imputed = encoder.impute_age(profiles)
    centers = []
    for draw in range(n_centers):
        min_sq_distance = (
            array_min(array(*map(squared_distance, centers))) if centers else lit(1)
        )
        sample_hash = pmod(
            xxhash64(lit(seed), lit(draw), "age", *indicators), lit(2**52)
        )
        priority = col("n_rows") * min_sq_distance / -log((sample_hash + 0.5) / 2**52)
        sampled_row = (
            imputed.filter(min_sq_distance > 0)
            .orderBy(priority.desc(), *columns)
            .select(*columns)
            .first()
        )
        if sampled_row is None:
            break
        centers.append(tuple(sampled_row))
    return centers


def _run_lloyd_iterations(
    profiles: DataFrame,
    model: ClusterModel,
    center_ranges: Sequence[range],
    max_iterations: int,
) -> tuple[ClusterModel, list[int]]:
    """Run Lloyd's algorithm on each range of centers, using one aggregation per iteration."""
    previous_membership, sizes = None, [0] * len(model.ids)
    for _ in range(max_iterations if model.ids else 0):
        totals = _aggregate_cluster_totals(profiles, model, center_ranges)
        membership = dict(
            totals.filter("startswith(feature, '#')").drop("weights").collect()
        )
        if not membership or membership == previous_membership:
            break
        previous_membership, sizes = membership, [
            int(size) for size in membership["#rows"]
        ]
        means = build_vector(
            f"totals[{center}] / {size}" if size else f"weights[{center}]"
            for center, size in enumerate(sizes)
        )
        updated_weights = totals.filter("NOT startswith(feature, '#')").withColumn(
            "weights", means
        )
        model = ClusterModel.from_weights(
            model.encoder, model.ids, updated_weights.drop("totals")
        )
    return model, sizes


def _aggregate_cluster_totals(
    profiles: DataFrame, model: ClusterModel, center_ranges: Sequence[range]
) -> DataFrame:
    """Return each ``feature`` with its current ``weights`` and per-cluster ``totals``.

    Two extra rows hold each cluster's size ('#rows') and a checksum of its profiles ('#members').
    """
    amounts = {
        "'#rows'": "n_rows",
        "'#members'": f"hash(age, {', '.join(map(feature_of, CATEGORIES))})",
        f"'{AGE}'": "age_value * n_rows",
        **{feature_of(category): "n_rows" for category in CATEGORIES},
    }
    stack_args = ", ".join(
        f"{feature}, double({amount})" for feature, amount in amounts.items()
    )
    nearest_exprs, sum_exprs = [], []
    for model_index, center_range in enumerate(center_ranges):
        distances = f"slice(distances, {center_range.start + 1}, {len(center_range)})"
        nearest_exprs.append(
            f"array_position({distances}, array_min({distances})) - 1 AS nearest_{model_index}"
        )
        sum_exprs += [
            f"sum(if(nearest_{model_index} = {center}, amount, 0))"
            for center in range(len(center_range))
        ]
    current_weights = build_vector(
        f"max(weights[{center}])" for center in range(len(model.ids))
    )
    totals = (
        model.with_distances(model.encoder.impute_age(profiles))
        .selectExpr(*profiles.columns, "age_value", *nearest_exprs)
        .selectExpr("*", f"stack({len(amounts)}, {stack_args}) AS (feature, amount)")
        .filter("feature IS NOT NULL")
        .unionByName(model.weights, allowMissingColumns=True)
        .groupBy("feature")
        .agg(build_vector(sum_exprs).alias("totals"), current_weights.alias("weights"))
    )
    if model.encoder.salts:
        return materialize(totals)
    return totals.sparkSession.createDataFrame(totals.toArrow(), totals.schema)


def _reseed_center(
    profiles: DataFrame, model: ClusterModel, cluster_id: int
) -> DataFrame:
    """Return the centers with ``cluster_id`` reset to the profile farthest from its own center."""
    farthest_first = model.label(profiles).orderBy(
        desc("squared_distance"), "age_value", *CATEGORIES
    )
    new_center = _build_centers_df(
        profiles, {cluster_id: farthest_first.selectExpr(*_VECTOR).first()}
    )
    return model.centers().filter(f"cluster_id != {cluster_id}").union(new_center)


def _build_centers_df(profiles: DataFrame, vectors: dict[int, Vector]) -> DataFrame:
    rows = []
    for cluster_id, (age, *indicators) in vectors.items():
        rows += [
            (cluster_id, AGE, age),
            *((cluster_id, name, 1.0) for name in indicators if name),
        ]
    return create_literal_df(profiles.sparkSession, rows, SCHEMAS["cluster_centers"])


def _select_centers(model: ClusterModel, centers: Sequence[int]) -> ClusterModel:
    """Return a model with only the centers at these indices, renumbered from 0 in that order."""
    return replace(
        model,
        ids=list(range(len(centers))),
        weights=model.weights.withColumn(
            "weights", build_vector(f"weights[{c}]" for c in centers)
        ),
        ages=[model.ages[center] for center in centers],
        indicator_energy=[model.indicator_energy[center] for center in centers],
    )
