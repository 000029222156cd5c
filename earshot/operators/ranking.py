"""Sorting, row numbering and top-n. Every ``order`` should end in a unique key to break ties."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, struct

from earshot.sources.tables import create_literal_df
from earshot.sources.workspace import materialize

SortOrder = Sequence[Column | str]


def top_n_rows(
    df: DataFrame, order: SortOrder, n: int, name: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    return add_row_numbers(df.orderBy(*order).limit(n), order, name)


def add_row_numbers(df: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Number rows from 1 in a single partition. Use only for bounded data, such as a top-n list."""
    sorted_df = df.coalesce(1).sortWithinPartitions(*order)
    return sorted_df.selectExpr(
        f"int(monotonically_increasing_id() + 1) AS {name}", "*"
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, n: int, name: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, so no task gets a whole large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    other_columns = [column for column in df.columns if column not in by]
    return (
        df.withColumn(name, row_number)
        .filter(f"{name} <= {n}")
        .select(*by, name, *other_columns)
    )


def number_rows(
    df: DataFrame, order: SortOrder, name: str, start: int = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive row numbers, globally or within a few large groups defined by ``by``.

    ``row_number`` would sort a whole group in one task. Instead, this sorts across range
    partitions and offsets each partition's local row numbers by the count of preceding rows.
    """
    sorted_df = materialize(
        df.orderBy(*by, *order).selectExpr(
            "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _id"
        )
    )
    partition_stats = (
        sorted_df.groupBy("_part", *by).agg(F.min("_id"), count("*")).collect()
    )
    preceding_counts: Counter[tuple] = Counter()
    offsets = []
    for partition_id, *group, first_id, n_rows in sorted(
        partition_stats, key=lambda row: row["_part"]
    ):
        offsets.append(
            ((partition_id, *group), start + preceding_counts[tuple(group)] - first_id)
        )
        preceding_counts[tuple(group)] += n_rows

    keyed_df = sorted_df.withColumn("_run", struct("_part", *by))
    key_type = keyed_df.schema["_run"].dataType.simpleString()
    offsets_df = create_literal_df(
        df.sparkSession, offsets, f"_run {key_type}, _shift bigint"
    )
    return keyed_df.join(broadcast(offsets_df), "_run").selectExpr(
        *df.columns, f"_id + _shift AS {name}"
    )
