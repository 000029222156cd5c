"""Missing numeric values. Spark sorts NaN above all numbers, so it is nulled before aggregating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def nan_to_null(column: str) -> Column:
    """Replace NaN with null."""
    return expr(f"nanvl({column}, double(NULL))")


def finite_or_null(column: str) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return expr(f"if(abs({column}) < double('inf'), {column}, NULL)")
