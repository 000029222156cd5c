"""Arithmetic on factor vectors held as ``array<double>``.

Vectors are short and their length is known, so the expressions are spelt out term by term. That
keeps them in generated code, where ``zip_with`` and ``aggregate`` would be interpreted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt


def dot(left: str, right: str, components: int | range) -> Column:
    """Compute the dot product over the first n components or a range; null if a vector is null."""
    indices = range(components) if isinstance(components, int) else components
    if not indices:
        return expr(f"if({left} IS NULL OR {right} IS NULL, NULL, 0D)")
    return expr(_balanced_sum([f"{left}[{k}] * {right}[{k}]" for k in indices]))


def norm(vector: str, components: int) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(dot(vector, vector, components))


def build_vector(terms: Iterable[str]) -> Column:
    """Build a vector from one SQL expression per component."""
    return expr(f"CAST(array({', '.join(terms)}) AS array<double>)")


def _balanced_sum(terms: list[str]) -> str:
    """Build a SQL sum, halving long lists to keep the expression tree shallow at any rank."""
    if len(terms) <= 32:
        return " + ".join(terms)
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])}) + ({_balanced_sum(terms[middle:])})"
