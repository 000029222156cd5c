"""Streaming jobs that serve and monitor incoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from earshot.functions.ages import DEFAULT_COHORT
from earshot.operators import consensus
from earshot.operators.scoring import prune_model, score_requests
from earshot.plans.inputs import stored_cluster_model, load_factor_model
from earshot.plans.pools import stored_cluster_scores
from earshot.sources.outputs import Release
from earshot.sources.tables import stream_table
from earshot.sources.workspace import materialize
from earshot.streaming.sinks import update_running_totals, publish_batches


def stream_new_user_slates(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = DEFAULT_COHORT,
    slate_size: int = consensus.SLATE_SIZE,
    seed: int = 0,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append one random slate per new user to ``slates``, matching the batch job's sampling."""
    model, scores = stored_cluster_scores(spark, data_dir, age_group)
    requests = model.label(_read_new_user_stream(spark, data_dir, files_per_batch))
    pools = consensus.build_artist_pools(scores, "cluster_id")
    slates = consensus.sample_slates(requests, pools, slate_size, seed)

    def write_batch(batch_df: DataFrame, release: Release) -> None:
        release.append("slates", batch_df)

    return publish_batches(slates, write_batch, output).read("slates")


def stream_cluster_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Update daily ``arrivals`` per cluster, with counts of imputed ages and unseen categories."""
    model = stored_cluster_model(spark, data_dir)
    arrivals = (
        model.label(_read_new_user_stream(spark, data_dir, files_per_batch))
        .groupBy(expr("date(requested_at) AS request_day"), "cluster_id")
        .agg(
            count("*").alias("n_requests"),
            count_if("age_imputed").alias("n_age_imputed"),
            count_if("unseen").alias("n_unseen"),
        )
    )

    def write_batch(totals_df: DataFrame, release: Release) -> None:
        release.write("arrivals", totals_df)

    return publish_batches(arrivals, write_batch, output, "complete").read("arrivals")


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score deduplicated requests, append to ``scored_requests`` and update ``hourly`` totals."""
    model = load_factor_model(spark, data_dir)
    agg_exprs = [
        expr("sum(n_requests) AS n_requests"),
        expr("sum(n_scored) AS n_scored"),
        expr("try_divide(sum(total_prediction), sum(n_scored)) AS mean_prediction"),
        expr("sum(total_prediction) AS total_prediction"),
    ]

    def write_batch(batch_df: DataFrame, release: Release) -> None:
        pairs = materialize(batch_df)
        predictions = score_requests(pairs, prune_model(model, pairs))
        scored_df = release.append("scored_requests", predictions)
        # Avoid date_trunc, which converts via the session time zone and is affected by DST gaps.
        midnight = "CAST(date(requested_at) AS timestamp_ntz)"
        increments_df = scored_df.selectExpr(
            f"{midnight} + make_dt_interval(0, hour(requested_at)) AS hour_start",
            "1L AS n_requests",
            "bigint(status = 'scored') AS n_scored",
            "prediction AS total_prediction",
        )
        update_running_totals(release, "hourly", increments_df, "hour_start", agg_exprs)

    requests = stream_table(spark, data_dir, "score_requests", files_per_batch)
    release = publish_batches(
        requests.dropDuplicates(["request_id"]), write_batch, output
    )
    return release.read("hourly").drop("total_prediction")


def _read_new_user_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return stream_table(spark, data_dir, "new_users", files_per_batch).dropDuplicates(
        ["row_id"]
    )
