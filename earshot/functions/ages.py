"""Bucketing of self-reported ages into ten-year age groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

GROUP_WIDTH = 10
AGE_LIMIT = 100
AGE_GROUPS = tuple(
    f"{low}-{low + GROUP_WIDTH - 1}" for low in range(0, AGE_LIMIT, GROUP_WIDTH)
)
DEFAULT_COHORT = "20-29"


def age_group(age_col: str = "age") -> Column:
    """Return the age group, '0-9' to '90-99', or null if the age is null, negative or >= 100."""
    return expr(
        f"if({age_col} >= 0 AND {age_col} < {AGE_LIMIT},"
        f" array{AGE_GROUPS}[int(int({age_col}) div {GROUP_WIDTH})], NULL)"
    )


def in_age_group(group: str, age_col: str = "age") -> Column:
    """Return a filter for one age group, as a range predicate to allow Parquet pushdown."""
    validate_age_group(group)
    min_age = AGE_GROUPS.index(group) * GROUP_WIDTH
    return expr(f"{age_col} >= {min_age} AND {age_col} < {min_age + GROUP_WIDTH}")


def validate_age_group(group: str) -> None:
    """Raise ValueError for an unknown age group, which would otherwise silently match no rows."""
    if group not in AGE_GROUPS:
        raise ValueError(
            f"unknown age group {group!r}; expected one of {', '.join(AGE_GROUPS)}"
        )
