"""Skew-aware joins for data where one artist or one account has a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from earshot.operators.bitmaps import filter_by_bitmap
from earshot.session import get_shuffle_partitions
from earshot.sources.workspace import broadcast_if_small, collect_if_small

# A key is hot if it would fill a quarter of a partition and has enough rows to cause a straggler.
# It is then salted into buckets small enough to distribute evenly across partitions.
HOT_FILL = 0.25
MIN_HOT_ROWS = 500
PIECES_PER_PARTITION = 32
# Keys are hashed into one small frequency sketch per partition, with at least this many sketches.
MIN_SKETCHES = 32
SKETCH_COUNTERS = 128
KEYS_PER_SKETCH = 16

SHARDS_PER_PARTITION = 16

JoinKey = str | tuple[str, ...]


def join_dimensions(
    facts: DataFrame, dimensions: Mapping[JoinKey, DataFrame], how: str = "left"
) -> DataFrame:
    """Join ``facts`` many-to-one to each dimension on its join key, salting the hot keys.

    One pass over ``facts`` finds the most frequent values of every key. Each hot value is salted in
    proportion to its row count, and only its dimension row is replicated. Adaptive query execution
    handles any remaining skew, and Spark still broadcasts a dimension that it measures as small.

    Args:
        facts: distinct rows containing all the join keys. They are read twice, so they should be
            stored or materialized.
        dimensions: for each join key, a table with at most one row per value.
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
    """
    keys = [(key,) if isinstance(key, str) else key for key in dimensions]
    joined = facts
    for key, n_salts_sql, dimension in zip(
        keys, _build_salt_count_exprs(facts, keys), dimensions.values()
    ):
        joined = salted_join(joined, dimension, key, n_salts_sql, facts.columns, how)
    return joined


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    n_salts_sql: str,
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join on ``key`` and a salt: the hash of a fact's ``salt_columns`` modulo ``n_salts_sql``."""
    salt_sql = f"int(pmod(xxhash64({', '.join(salt_columns)}), {n_salts_sql})) AS _salt"
    replicated = dimension.selectExpr(
        "*", f"explode(sequence(0, {n_salts_sql} - 1)) AS _salt"
    )
    return (
        facts.selectExpr("*", salt_sql)
        .join(replicated, [*key, "_salt"], how)
        .drop("_salt")
    )


def salt_count_sql(
    key: Sequence[str], counts: Iterable[tuple[int, int]], rows_per_partition: float
) -> str:
    """Build SQL for the number of salts per ``key`` value, given row ``counts`` by key hash."""
    salts_by_hash = {
        f"{key_hash}L": min(
            math.ceil(count / rows_per_partition * PIECES_PER_PARTITION), count
        )
        for key_hash, count in counts
        if count > max(HOT_FILL * rows_per_partition, MIN_HOT_ROWS)
    }
    hash_sql = f"xxhash64({', '.join(key)})"
    entries = ", ".join(
        f"{key_hash}, {n_salts}" for key_hash, n_salts in salts_by_hash.items()
    )
    return (
        f"if({hash_sql} IN ({', '.join(salts_by_hash)}), map({entries})[{hash_sql}], 1)"
        if salts_by_hash
        else "1"
    )


def is_hot_key(facts: DataFrame, key: str) -> Column | None:
    """Return a predicate for the keys :func:`join_dimensions` would salt; None if none are hot."""
    (n_salts_sql,) = _build_salt_count_exprs(facts, [(key,)])
    return None if n_salts_sql == "1" else expr(f"{n_salts_sql} > 1")


def narrow_to(large: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Drop rows of ``large`` that cannot match ``small`` before a join shuffles them.

    A small key set uses a broadcast semi join. A larger one uses a bitmap filter, which allows
    false positives.
    """
    distinct_keys = collect_if_small(small.select(key).distinct())
    if distinct_keys is None:
        return filter_by_bitmap(large, xxhash64(key), small.select(xxhash64(key)))
    return large.join(broadcast(distinct_keys), key, "left_semi")


def cross_join_requested(rows: DataFrame, requested: DataFrame) -> DataFrame:
    """Cross join ``rows`` with a small table of ``requested`` rows.

    Intended for reports whose output is itself a Cartesian product; no model is built on one. If
    ``requested`` is too large to broadcast, it is replicated to every shard of ``rows`` instead,
    which distributes the work just as evenly.
    """
    local_requested = collect_if_small(requested)
    if local_requested is not None:
        return rows.crossJoin(broadcast(local_requested))
    n_shards = SHARDS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    return salted_join(rows, requested, [], str(n_shards), rows.columns, "inner")


def with_group_totals(df: DataFrame, by: Sequence[str], **totals: Column) -> DataFrame:
    """Add aggregates over low-cardinality groups, or over the whole table, to every row.

    Unlike a window function, this never shuffles a whole group into one task.
    """
    summary = df.groupBy(*by).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    if by:
        return df.join(broadcast_if_small(summary), list(by))
    summary_row = summary.first()
    return df.withColumns(
        {
            field.name: lit(summary_row[field.name]).cast(field.dataType)
            for field in summary.schema
        }
    )


def _build_salt_count_exprs(
    facts: DataFrame, keys: Sequence[Sequence[str]]
) -> list[str]:
    """Build SQL for each join key's number of salts per value, which is 1 unless it is hot."""
    hash_exprs = [f"xxhash64({', '.join(key)})" for key in keys]
    n_partitions = get_shuffle_partitions(facts.sparkSession)
    sketches = (
        facts.selectExpr(f"posexplode(array({', '.join(hash_exprs)})) AS (key, value)")
        .groupBy("key", expr(f"pmod(value, {max(n_partitions, MIN_SKETCHES)})"))
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"approx_top_k(value, {KEYS_PER_SKETCH}, {SKETCH_COUNTERS}) AS top"),
        )
        .collect()
    )
    rows_per_partition = (
        sum(sketch.n_rows for sketch in sketches) / len(keys) / n_partitions
    )
    counts: list[list[tuple[int, int]]] = [[] for _ in keys]
    for sketch in sketches:
        counts[sketch.key] += sketch.top
    return [
        salt_count_sql(key, key_counts, rows_per_partition)
        for key, key_counts in zip(keys, counts)
    ]
