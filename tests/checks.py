"""Helpers for comparing results against DuckDB and dense NumPy reference implementations."""

from __future__ import annotations

import math
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earshot.plans.ratings_sql import COHORT_RATING_CELLS
from earshot.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return all rows as tuples, in a sort order that tolerates floating-point error."""

    def sort_key(row: tuple) -> tuple:
        exact = [value for value in row if not isinstance(value, (float, list))]
        return repr(exact), repr(
            [round(value, 6) for value in row if isinstance(value, float)]
        )

    return sorted(zip(*_to_arrow_table(table).to_pydict().values()), key=sort_key)


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    assert actual.schema.names == expected.schema.names
    assert [t.id for t in actual.schema.types] == [t.id for t in expected.schema.types]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _to_arrow_table(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _is_close(got, wanted) -> bool:
    if isinstance(got, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


@dataclass
class DenseRatingMatrix:
    """A dense artist-by-user rating matrix; missing ratings are NaN in ``observed``."""

    artists: list[str]
    users: list[str]
    observed: np.ndarray

    @classmethod
    def of_cells(cls, cells: list[tuple[str, str, float]]) -> DenseRatingMatrix:
        artists = sorted({cell[0] for cell in cells})
        users = sorted({cell[1] for cell in cells})
        matrix = cls(artists, users, np.full((len(artists), len(users)), np.nan))
        for artist, user, rating in cells:
            matrix.observed[matrix.at(artist, user)] = rating
        return matrix

    @classmethod
    def of_cohort(cls, data_dir: str) -> DenseRatingMatrix:
        return cls.of_cells(to_sorted_rows(run_sql(data_dir, COHORT_RATING_CELLS)))

    def at(self, artist: str, user: str) -> tuple[int, int]:
        return self.artists.index(artist), self.users.index(user)

    @property
    def filled(self) -> np.ndarray:
        mean = np.nanmean(self.observed)
        row_mean = np.nanmean(self.observed, axis=1, keepdims=True)
        fill_values = mean + (
            np.sign(row_mean - mean) * row_mean / (3 * mean) if mean else 0.0
        )
        return np.where(np.isnan(self.observed), fill_values, self.observed)

    def holdouts(self) -> list[tuple[int, int]]:
        """Return the position of the first rating of each artist with multiple ratings."""
        user_indices = [np.flatnonzero(~np.isnan(row)) for row in self.observed]
        return [
            (artist, users[0])
            for artist, users in enumerate(user_indices)
            if len(users) > 1
        ]

    def without(self, positions: list[tuple[int, int]]) -> DenseRatingMatrix:
        observed = self.observed.copy()
        observed[tuple(zip(*positions))] = np.nan
        return DenseRatingMatrix(self.artists, self.users, observed)

    def best_approximation(self, rank: int) -> np.ndarray:
        u, sigma, vt = np.linalg.svd(self.filled, full_matrices=False)
        return (u[:, :rank] * sigma[:rank]) @ vt[:rank]

    def factors(self, factors_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Pivot (side, label, component, factor) rows into user and artist factor matrices."""
        pdf = factors_df.toArrow().to_pandas()
        wide = pdf.pivot(index=["side", "label"], columns="component", values="factor")
        assert len(wide) == len(self.users) + len(self.artists)
        return (
            wide.loc["user"].loc[self.users].values,
            wide.loc["artist"].loc[self.artists].values,
        )

    def stored_factors(self, data_dir: str) -> tuple[np.ndarray, np.ndarray]:
        """Load the stored user and artist factors, filling missing vectors with 0.5."""
        user_factors = dict(to_sorted_rows(run_sql(data_dir, "FROM user_factors")))
        artist_factors = dict(to_sorted_rows(run_sql(data_dir, "FROM artist_factors")))
        return (
            np.array([user_factors.get(user, [0.5] * 14) for user in self.users]),
            np.array(
                [artist_factors.get(artist, [0.5] * 14) for artist in self.artists]
            ),
        )


def rms(values) -> float:
    """Return the root mean square, ignoring NaN."""
    return float(np.sqrt(np.nanmean(np.square(values))))
