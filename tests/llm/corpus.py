"""Synthetic text data for the corpus operator tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from earshot.sources.tables import create_literal_df

SYLLABLES = "ka lo mi ne ra su ti vo de ba gu pe".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "band bits bucket count coverage digest excerpt first group host key listed n n_shingles node "
    "place representative root row row_key score shard stats toxic word words _id _part"
).split()


def words(seed: int, n: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]


def prose(seed: int, n: int = 60, syllables: list[str] = SYLLABLES) -> str:
    """Generate ``n`` random words, grouped into sentences."""
    tokens = words(seed, n, syllables)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, n, 9)
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns whose names could collide with operator internals."""
    df = create_literal_df(spark, rows, schema)
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*(columns or df.columns)).collect())


VERY_LONG_TEXT = prose(-1, 150_000)
