"""Streaming jobs that incrementally update tables from listening data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from earshot.functions import ages
from earshot.operators.consensus import build_artist_pools, get_pool_candidates
from earshot.operators.updates import get_latest_versions
from earshot.plans.pools import load_consensus_inputs, score_artists_by_cluster
from earshot.sources import listen_csv
from earshot.sources.outputs import Release
from earshot.sources.tables import stream_table, with_signup_day
from earshot.sources.workspace import materialize
from earshot.streaming.sinks import update_running_totals, publish_batches


def stream_csv_plays_by_age_group(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Update ``plays_by_age_group`` from CSV lines, appending invalid lines to ``quarantine``."""
    agg_exprs = [
        expr("sum(n_rows) AS n_rows"),
        expr("try_divide(sum(total_plays), sum(n_counted)) AS mean_plays"),
        expr("max(max_plays) AS max_plays"),
        expr("sum(total_plays) AS total_plays"),
        expr("sum(n_counted) AS n_counted"),
    ]

    def write_batch(batch_df: DataFrame, release: Release) -> None:
        validated_df = materialize(batch_df)
        release.append("quarantine", listen_csv.get_rejected_lines(validated_df))
        increments_df = (
            listen_csv.get_accepted_rows(validated_df)
            .withColumn("age_group", ages.age_group())
            .dropna(subset="age_group")
            .selectExpr(
                "age_group",
                "1L AS n_rows",
                "plays AS max_plays",
                "double(plays) AS total_plays",
                "bigint(plays IS NOT NULL) AS n_counted",
            )
        )
        update_running_totals(
            release, "plays_by_age_group", increments_df, "age_group", agg_exprs
        )

    lines = stream_table(spark, data_dir, "listen_lines", files_per_batch)
    release = publish_batches(
        listen_csv.validate_archived_lines(lines), write_batch, output
    )
    return release.read("plays_by_age_group").drop("total_plays", "n_counted")


def stream_latest_listens(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert each row's latest version into ``latest_listens``, regardless of arrival order."""
    versions = (
        stream_table(spark, data_dir, "listen_updates", files_per_batch)
        .select("row_id", "update_id", "user_id", "artist", "plays", "counted_at")
        .dropDuplicates(["update_id"])
    )
    latest_versions = get_latest_versions(
        versions, extra=[count("*").alias("n_versions")]
    )

    def write_batch(updates_df: DataFrame, release: Release) -> None:
        release.upsert("latest_listens", updates_df, ["row_id"])

    return publish_batches(latest_versions, write_batch, output, "update").read(
        "latest_listens"
    )


def stream_cluster_top_artists(
    spark: SparkSession,
    data_dir: str,
    *,
    age_group: str = ages.DEFAULT_COHORT,
    feed_dir: str | None = None,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the artist ``pools`` of the stored clusters from streaming listens.

    The rating scale and clusters are static inputs loaded from ``data_dir``. Rows are streamed from
    the ``listens`` table in ``feed_dir``, which defaults to ``data_dir``. All ``scores`` are kept
    because a score decrease can let any artist re-enter a pool; they are only reread in that case.
    """
    listens = with_signup_day(
        stream_table(spark, feed_dir or data_dir, "listens", files_per_batch)
    )
    scores = score_artists_by_cluster(
        listens, *load_consensus_inputs(spark, data_dir, age_group)
    )

    def write_batch(updates_df: DataFrame, release: Release) -> None:
        updates_df = materialize(updates_df)
        candidates = release.upsert("scores", updates_df, ["cluster_id", "artist"])
        if release.previous:
            previous_pools = release.previous.read("pools")
            candidates = get_pool_candidates(
                previous_pools, updates_df, candidates, "cluster_id"
            )
        release.write("pools", build_artist_pools(candidates, "cluster_id"))

    return publish_batches(scores, write_batch, output, "update").read("pools")
