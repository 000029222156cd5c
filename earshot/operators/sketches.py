"""Approximate statistics that shuffle fixed-size sketches instead of rows or labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, percentile_approx

# 2^14 registers give a relative standard error of 0.8%.
DISTINCT_PRECISION = 14
# A percentile's rank error is at most 1/10,000 of the row count.
PERCENTILE_ACCURACY = 10_000
MAX_EXACT_DOUBLE_INT = 2**53
# Values are hash-partitioned across this many frequency sketches to parallelize the merge.
NUM_FREQUENCY_SKETCHES = 64


def estimate_distinct(
    df: DataFrame, group_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return the exact ``n_rows`` and an approximate distinct count of each column per group.

    ``columns`` maps each output column name to the input column to count.
    """
    # Hash the values first because the sketch ignores empty strings.
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_sketch_agg("
            f"if({column} IS NULL, NULL, xxhash64({column})), {DISTINCT_PRECISION})) AS {alias}"
        )
        for alias, column in columns.items()
    ]
    return (
        df.filter(f"{group_col} IS NOT NULL")
        .groupBy(group_col)
        .agg(count("*").alias("n_rows"), *estimates)
    )


def estimate_percentiles(
    df: DataFrame, group_col: str, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of an integer column per group and ``pct``, with the exact ``n_rows``.

    Each estimate is a value that occurs in the group. The sketch stores doubles, which lose
    precision for very large integers, so a second scan maps those estimates back to actual values.
    That scan skips files that contain no such integers.
    """
    non_null_df = df.filter(f"{group_col} IS NOT NULL AND {column} IS NOT NULL")
    as_double = col(column).cast("double")
    estimates = percentile_approx(
        as_double, [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    large_int_lookup = (
        non_null_df.filter(
            f"{column} >= {MAX_EXACT_DOUBLE_INT} OR {column} <= -{MAX_EXACT_DOUBLE_INT}"
        )
        .groupBy(group_col, as_double.alias("value"))
        .agg(F.min(column).alias("real"))
    )
    return (
        non_null_df.groupBy(group_col)
        .agg(count("*").alias("n_rows"), estimates.alias("value"))
        .withColumn("pct", lit(list(percentiles)))
        .selectExpr(group_col, "n_rows", "inline(arrays_zip(pct, value))")
        .join(large_int_lookup, [group_col, "value"], "left")
        .selectExpr(
            group_col,
            "pct",
            "n_rows",
            f"coalesce(real, bigint(value)) AS approx_{column}",
        )
    )


def estimate_frequent_values(
    df: DataFrame, column: str, min_support: float
) -> DataFrame:
    """Find values that make up at least ``min_support`` of the non-null rows, in a single scan.

    The error in ``approx_rows`` is under 10% of that threshold, and values less than 20% below it
    may also be reported. ``total_rows`` is exact.
    """
    n_counters = max(round(40 / min_support / NUM_FREQUENCY_SKETCHES), 64)
    return (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(expr(f"pmod(xxhash64({column}), {NUM_FREQUENCY_SKETCHES})"))
        .agg(
            expr(f"approx_top_k({column}, {n_counters}, {n_counters}) AS top"),
            expr("count(*) AS n_rows"),
        )
        .selectExpr("flatten(collect_list(top)) AS top", "sum(n_rows) AS total_rows")
        .selectExpr(f"inline(top) AS ({column}, approx_rows)", "total_rows")
        .filter(f"approx_rows >= {0.9 * min_support} * total_rows")
    )
