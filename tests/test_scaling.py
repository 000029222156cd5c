"""Scalability tests for jobs running on large, skewed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import asc_nulls_last, count, desc, spark_partition_id

from earshot.operators import joins
from earshot.operators.features import DemographicEncoder, count_profiles
from earshot.operators.joins import (
    join_dimensions,
    narrow_to,
    cross_join_requested,
    with_group_totals,
)
from earshot.operators.ranking import number_rows
from earshot.plans import clusters, matrix, pools, profile, recommendations, scoring
from earshot.sources import workspace
from tests.checks import assert_tables_equal, to_sorted_rows


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable automatic broadcast joins and AQE so small partitions are not coalesced."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key in a third of its rows and null keys in another third."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key"
    return spark.range(6000).selectExpr("id", key_expr)


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_reduces_skew(
    spark, as_on_a_cluster, skewed, how
):
    dim_df = spark.range(400).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS value"
    )
    plain_df = skewed.join(dim_df, "key", how)
    salted_df = join_dimensions(skewed, {"key": dim_df}, how)
    assert_tables_equal(salted_df, plain_df)
    assert (
        largest_partition_share(salted_df)
        < 0.2
        < 0.33
        < largest_partition_share(plain_df)
    )


def test_row_numbers_are_consecutive_and_partitions_stay_balanced(
    as_on_a_cluster, skewed
):
    order = [asc_nulls_last("key"), desc("id")]
    expected = sorted(
        skewed.collect(), key=lambda row: (row.key is None, row.key, -row.id)
    )
    global_df = number_rows(skewed, order, "place")
    assert sorted(global_df.collect()) == sorted(
        (*row, n) for n, row in enumerate(expected)
    )

    grouped_df = number_rows(skewed, [desc("id")], "place", start=1, by=["key"])
    key_counts = Counter()
    for _, key, row_number in sorted(grouped_df.collect(), reverse=True):
        key_counts[key] += 1
        assert row_number == key_counts[key]
    assert max(map(largest_partition_share, [global_df, grouped_df])) < 0.2


def test_cross_join_returns_all_pairs_when_broadcast_or_sharded(
    spark, as_on_a_cluster, skewed, monkeypatch, capsys
):
    candidates_df = spark.range(2).toDF("candidate")
    expected = [
        (*row, candidate) for row in to_sorted_rows(skewed) for candidate in (0, 1)
    ]
    broadcast_join_df = cross_join_requested(skewed, candidates_df)
    assert to_sorted_rows(broadcast_join_df) == expected
    assert "hashpartitioning" not in get_explain_output(broadcast_join_df, capsys)

    monkeypatch.setattr(workspace, "BROADCAST_ROWS", 1)
    sharded_join_df = cross_join_requested(skewed, candidates_df)
    assert to_sorted_rows(sharded_join_df) == expected
    assert largest_partition_share(sharded_join_df) < 0.2


@pytest.mark.parametrize(("limit", "is_broadcast"), [(501, True), (500, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    as_on_a_cluster, skewed, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr(workspace, "BROADCAST_ROWS", limit)
    totals_df = with_group_totals(skewed.dropna(), ["key"], n=count("*"))
    assert (
        "BroadcastExchange" in get_explain_output(totals_df, capsys)
    ) == is_broadcast
    assert to_sorted_rows(totals_df.filter("key = 'hot'").groupBy("n").count()) == [
        (2000, 2000)
    ]


@pytest.mark.parametrize(
    "job",
    [
        profile.rows_per_user,
        matrix.holdout_split,
        matrix.observed_coordinates,
        scoring.factor_residuals,
        pools.cluster_artist_scores,
        pools.cluster_ratings_ranked,
        recommendations.new_user_slates,
    ],
)
def test_large_result_plans_avoid_cross_joins_windows_and_python_udfs(
    spark, messy_dir, as_on_a_cluster, capsys, job
):
    plan = get_explain_output(job(spark, messy_dir), capsys)
    assert not re.search("Cartesian|NestedLoop|Window|SinglePartition|EvalPython", plan)


@pytest.mark.parametrize(
    "job",
    [
        matrix.candidate_grid,
        matrix.candidate_history_pairs,
        scoring.watched_user_predictions,
    ],
)
def test_grid_uses_one_broadcast_cross_join_without_downstream_shuffle(
    spark, messy_dir, as_on_a_cluster, capsys, job
):
    plan_tree = get_explain_output(job(spark, messy_dir), capsys).split("\n\n")[0]
    downstream, upstream = plan_tree.split("BroadcastNestedLoopJoin Cross")
    assert "Exchange" not in downstream
    assert not re.search(
        "Cartesian|NestedLoop|Window|SinglePartition|EvalPython", downstream + upstream
    )


def test_encoder_salts_large_country_vocabulary_and_broadcasts_genders(
    spark, as_on_a_cluster, skewed, monkeypatch, capsys
):
    profiles_df = skewed.selectExpr(
        "id", "25D AS age", "if(id < 9, 'f', 'm') gender", "key country"
    )
    expected = (
        DemographicEncoder.fit(count_profiles(profiles_df))
        .encode(profiles_df)
        .toArrow()
    )
    monkeypatch.setattr(workspace, "BROADCAST_ROWS", 100)
    encoded_df = DemographicEncoder.fit(count_profiles(profiles_df)).encode(profiles_df)
    assert_tables_equal(encoded_df, expected)
    plan_tree = get_explain_output(encoded_df, capsys).split("\n\n")[0]
    assert plan_tree.count("SortMergeJoin") == 1
    assert largest_partition_share(encoded_df) < 0.2


def test_mildly_skewed_key_is_salted_with_many_shuffle_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "2000"})
    fact_df = spark.range(1_000_000).selectExpr("id", "if(id < 1000, 0, id) AS key")
    (n_salts,) = joins._build_salt_count_exprs(fact_df, [("key",)])
    salted_rows = fact_df.filter(f"{n_salts} > 1").select("key").collect()
    assert {row.key for row in salted_rows} == {0}


def test_wide_table_is_computed_once_and_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 10_000)
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    wide_df = (
        spark.range(20)
        .selectExpr("repeat('x', 2000) AS name")
        .mapInArrow(count_rows, "name string")
    )
    checkpointed_df = workspace.checkpoint_and_collect_if_small(wide_df)
    assert not checkpointed_df.isLocal()
    assert checkpointed_df.count() == rows_computed.value == 20


def test_narrow_to_filters_rows_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(workspace, "BROADCAST_ROWS", 10)
    large_df, small_df = (
        spark.range(n).selectExpr("string(id) AS key") for n in (20_000, 100)
    )
    retained_keys = {
        int(row.key) for row in narrow_to(large_df, small_df, "key").collect()
    }
    assert retained_keys >= set(range(100)) and len(retained_keys) < 110


def test_cohort_scan_uses_predicate_pushdown_and_column_pruning(
    spark, messy_dir, capsys
):
    plan = get_explain_output(matrix.top_artists_by_rating(spark, messy_dir), capsys)
    assert "GreaterThanOrEqual(age,20.0), LessThan(age,30.0)" in plan
    assert (
        "struct<user_id:string,artist:string,plays:bigint,age:double,signup_date:string>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_cluster_labelling_does_not_shuffle_listens(
    spark, messy_dir, as_on_a_cluster, capsys
):
    labels_df = clusters.listen_cluster_labels(spark, messy_dir)
    assert "hashpartitioning" not in get_explain_output(labels_df, capsys)


def test_top_n_applies_partial_limit_before_shuffle(spark, messy_dir, capsys):
    plan = get_explain_output(pools.country_top_artists(spark, messy_dir), capsys)
    assert "row_number(), 10, Partial" in plan
