"""Factor models: a vector per user and per artist, whose inner product predicts a rating."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from earshot.session import run_concurrently
from earshot.sources.outputs import Release
from earshot.sources.workspace import materialize

DEFAULT_RANK = 14
# Initial training value of every component for a label that has no stored vector.
DEFAULT_FACTOR = 0.5


@dataclass(frozen=True)
class FactorModel:
    """Two distributed tables of vectors with ``rank`` components.

    Attributes:
        users: ``user_id``, ``factors``.
        artists: ``artist``, ``factors``.
        by: additional key columns of both tables, if they hold the models of several matrices.
    """

    users: DataFrame
    artists: DataFrame
    rank: int = DEFAULT_RANK
    by: tuple[str, ...] = ()

    @property
    def user_vectors(self) -> DataFrame:
        """The users table with ``factors`` renamed to ``u``, for joining to artists."""
        return self.users.withColumnRenamed("factors", "u")

    @property
    def artist_vectors(self) -> DataFrame:
        """The artists table with ``factors`` renamed to ``v``, for joining to users."""
        return self.artists.withColumnRenamed("factors", "v")

    def materialized(self) -> FactorModel:
        """Return the model with both tables materialized for reuse."""
        users, artists = run_concurrently(
            self.users.sparkSession,
            partial(materialize, self.users),
            partial(materialize, self.artists),
        )
        return replace(self, users=users, artists=artists)

    def truncate(self, rank: int) -> FactorModel:
        """Return a model with only the first ``rank`` components."""
        truncated_factors = F.slice("factors", 1, rank)
        return FactorModel(
            self.users.withColumn("factors", truncated_factors),
            self.artists.withColumn("factors", truncated_factors),
            min(rank, self.rank),
            self.by,
        )

    def of_matrix(self, *key: object) -> FactorModel:
        """Select the model whose ``by`` columns equal ``key``; other partitions are pruned."""
        users, artists = self.users, self.artists
        for column, value in zip(self.by, key, strict=True):
            users = users.filter(col(column) == value).drop(column)
            artists = artists.filter(col(column) == value).drop(column)
        return FactorModel(users, artists, self.rank)

    def entries(self) -> DataFrame:
        """Return both tables in long format: ``side``, ``label``, ``component`` and ``factor``."""
        users = self.users.selectExpr(
            *self.by, "'user' AS side", "user_id AS label", "factors"
        )
        artists = self.artists.selectExpr(*self.by, "'artist'", "artist", "factors")
        return explode_factors(users.union(artists))

    def save(self, release: Release) -> FactorModel:
        """Write ``user_factors`` and ``artist_factors`` and return the model as stored."""
        users, artists = run_concurrently(
            release.spark,
            partial(release.write, "user_factors", self.users, self.by),
            partial(release.write, "artist_factors", self.artists, self.by),
        )
        release.notes["factors"] = {"rank": self.rank, "by": self.by}
        return replace(self, users=users, artists=artists)

    @classmethod
    def load(cls, release: Release) -> FactorModel:
        """Load a model written by :meth:`save`."""
        metadata = release.notes["factors"]
        users = release.read("user_factors")
        artists = release.read("artist_factors")
        return cls(users, artists, metadata["rank"], tuple(metadata["by"]))


def explode_factors(vectors: DataFrame) -> DataFrame:
    """Explode ``factors`` into rows of ``component`` (1-based) and ``factor``."""
    keys = [column for column in vectors.columns if column != "factors"]
    return vectors.selectExpr(*keys, "posexplode(factors)").selectExpr(
        *keys, "pos + 1 AS component", "col AS factor"
    )


def vector_or_default_sql(column: str, rank: int) -> str:
    """Build SQL that replaces nulls in ``column`` with the default initial vector."""
    return f"coalesce({column}, array_repeat({DEFAULT_FACTOR}D, {rank})) AS {column}"


def to_numpy(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), len(vectors[0]))


def to_arrow(vectors: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of :func:`to_numpy`."""
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.ListArray.from_arrays(offsets, vectors.ravel())
