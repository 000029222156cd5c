"""Semi and anti joins with a bitmap prefilter, to avoid shuffling non-matching documents.

The join keys are mapped into a fixed-size bitmap, which is broadcast. A row whose bit is unset
cannot match and is not shuffled; only the remaining rows go through the exact join. A large key
set saturates the bitmap and sends more rows through the join, but does not change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from earshot.operators.bitmaps import filter_by_bitmap


def semi_join_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose bigint ``key`` is in ``keys``, a materialized single-column table."""
    keys_df = keys.toDF("listed")
    return filter_by_bitmap(df, key, keys_df).join(
        keys_df, key == keys_df[0], "left_semi"
    )


def anti_join_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join_keys`` excludes, including those with a null key."""
    keys_df = keys.toDF("listed")
    false_positives = filter_by_bitmap(df, key, keys_df).join(
        keys_df, key == keys_df[0], "left_anti"
    )
    return filter_by_bitmap(df, key, keys_df, "left_anti").union(false_positives)
