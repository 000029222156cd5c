"""Approximate membership tests for any number of keys, using a fixed-size broadcast bitmap.

There are no false negatives: a key whose bit is unset is not in the set. Prefiltering with the
bitmap before a join avoids most of the shuffle, and a saturated bitmap is only less selective.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
)

BITMAP_WORDS = 1 << 20


def build_bitmap(keys: DataFrame, n_words: int) -> DataFrame:
    """Build a bitmap of one bigint column as its non-zero 64-bit words (``word``, ``bits``)."""
    key = keys[0]
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), _bit_index(key))
    return keys.groupBy(_word_index(key, n_words).alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )


def filter_by_bitmap(
    rows: DataFrame, key: Column, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose bigint ``key`` may be in ``keys``, or all other rows with 'left_anti'."""
    bitmap = broadcast(build_bitmap(keys, BITMAP_WORDS))
    same_word = _word_index(key, BITMAP_WORDS) == bitmap["word"]
    return rows.join(
        bitmap, same_word & (bit_get(bitmap["bits"], _bit_index(key)) == 1), how
    )


def _word_index(key: Column, n_words: int) -> Column:
    return pmod(shiftright(key, 6), lit(n_words))


def _bit_index(key: Column) -> Column:
    return key.bitwiseAND(63).cast("int")
