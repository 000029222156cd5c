"""Bucketed storage of rating cells, profiles and factor vectors for lookup by user or artist.

Each axis has a label table and a copy of the cells, both bucketed and sorted by a hash of the
label. Hot labels are salted: their cells are split into *pieces*, each with its own key, and the
label row is replicated for every piece. Because the salt is part of the storage layout, each key
holds at most one piece, which keeps buckets balanced and avoids skew in joins with the store. Each
cell also stores its join key for the other axis.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull

from earshot.functions.vectors import dot
from earshot.operators.factors import FactorModel
from earshot.operators.joins import join_dimensions
from earshot.operators.matrix import build_dense_grid
from earshot.session import run_concurrently, get_shuffle_partitions
from earshot.sources.buckets import prune_buckets, read_bucketed, write_bucketed
from earshot.sources.outputs import Release
from earshot.sources.workspace import materialize

PIECE_CELLS = 65_536
BUCKET_CELLS = 4_000_000

OTHER_AXIS = {"artist": "user_id", "user_id": "artist"}
_LAYOUT = ("key", "other_key", "piece", "n_pieces")


@dataclass(frozen=True)
class KeyedStore:
    """Bucketed tables for exact-match label lookups on an ``axis`` ('artist' or 'user_id').

    Attributes:
        labels: per axis, one row per label and piece, with ``n_cells``, the factor vector ``u`` or
            ``v`` if available, and profile columns for users.
        cells: per axis, the cells bucketed by that axis's key.
    """

    labels: Mapping[str, DataFrame]
    cells: Mapping[str, DataFrame]
    rank: int

    @staticmethod
    def write(
        release: Release, cells: DataFrame, profiles: DataFrame, model: FactorModel
    ) -> None:
        """Write the materialized ``cells``, user ``profiles`` and model as bucketed tables."""
        spark = release.spark
        target_buckets = max(
            math.ceil(cells.count() / BUCKET_CELLS), get_shuffle_partitions(spark)
        )
        n_buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        size_dfs = run_concurrently(
            spark, *(partial(_compute_label_sizes, cells, axis) for axis in OTHER_AXIS)
        )
        label_sizes = dict(zip(OTHER_AXIS, size_dfs))
        dimensions = {
            "artist": model.artist_vectors,
            "user_id": profiles.join(model.user_vectors, "user_id", "full"),
        }
        keyed_cells = _with_bucket_keys(cells, label_sizes)
        tables = {}
        for axis, other_axis in OTHER_AXIS.items():
            key_exprs = f"{axis}_key AS key", f"{other_axis}_key AS other_key"
            tables[f"cells_by_{axis}"] = keyed_cells.selectExpr(
                *key_exprs, *cells.columns
            )
            tables[f"labels_by_{axis}"] = (
                dimensions[axis]
                .join(label_sizes[axis], axis, "full")
                .fillna({"n_cells": 0, "n_pieces": 1})
                .selectExpr("*", "explode(sequence(0, n_pieces - 1)) AS piece")
                .selectExpr(f"{_key(axis, 'piece')} AS key", "*")
            )
        writes = (
            partial(write_bucketed, release, *table, n_buckets)
            for table in tables.items()
        )
        run_concurrently(spark, *writes)
        release.notes["rank"] = model.rank

    @classmethod
    def open(cls, release: Release) -> KeyedStore:
        """Open the store that :meth:`write` saved to a release."""
        labels, cells = (
            {axis: read_bucketed(release, f"{kind}_by_{axis}") for axis in OTHER_AXIS}
            for kind in ("labels", "cells")
        )
        return cls(labels, cells, release.notes["rank"])

    def find(self, axis: str, requests: DataFrame) -> DataFrame:
        """Inner join ``requests`` to their label's ``n_cells``, vector and profile, if any."""
        return self._find(axis, requests).drop(*_LAYOUT)

    def cells_of(self, axis: str, requests: DataFrame) -> DataFrame:
        """Join each request to its label's cells, adding the user profile and ``prediction``.

        The prediction is null if the user or the artist has no factor vector.
        """
        other_axis = OTHER_AXIS[axis]
        matched = materialize(
            self._cells_of(axis, requests).withColumn("key", col("other_key"))
        )
        joined = _join_on_bucket_key(
            matched,
            prune_buckets(self.labels[other_axis], matched).drop("n_cells"),
            other_axis,
        )
        return joined.withColumn("prediction", dot("u", "v", self.rank)).drop(
            "u", "v", *_LAYOUT
        )

    def user_predictions(self, users: DataFrame) -> DataFrame:
        """Return each artist's ``prediction`` and any observed ``rating`` for a few ``users``."""
        user_ids = users.select("user_id").distinct()
        vectors = self.find("user_id", user_ids).select("user_id", "u")
        artists = self.labels["artist"].filter("piece = 0").select("artist", "v")
        grid = build_dense_grid(
            artists, vectors, self._cells_of("user_id", user_ids), "user_id"
        )
        prediction = dot("u", "v", self.rank).alias("prediction")
        return grid.select("user_id", "artist", "rating", prediction)

    def profiled_cells(self) -> DataFrame:
        """Join all cells to their user profiles. Matching bucketing avoids a shuffle."""
        profiles = self.labels["user_id"].drop("u", "n_cells")
        return _join_on_bucket_key(self.cells["user_id"], profiles, "user_id").drop(
            *_LAYOUT
        )

    def _find(self, axis: str, requests: DataFrame) -> DataFrame:
        probes = requests.filter(isnotnull(axis)).withColumn(
            "key", expr(_key(axis, "0"))
        )
        return _join_on_bucket_key(
            probes, prune_buckets(self.labels[axis], probes), axis
        )

    def _cells_of(self, axis: str, requests: DataFrame) -> DataFrame:
        salted_requests = self._find(axis, requests).withColumn(
            "piece", expr("explode(sequence(0, n_pieces - 1))")
        )
        keyed_requests = salted_requests.withColumn("key", expr(_key(axis, "piece")))
        probes = materialize(keyed_requests.drop("piece", "n_pieces", "n_cells"))
        return _join_on_bucket_key(
            probes, prune_buckets(self.cells[axis], probes), axis
        )


def _compute_label_sizes(cells: DataFrame, axis: str) -> DataFrame:
    n_pieces = expr(f"ceil(count(*) / {PIECE_CELLS}) AS n_pieces")
    return materialize(cells.groupBy(axis).agg(count("*").alias("n_cells"), n_pieces))


def _with_bucket_keys(
    cells: DataFrame, label_sizes: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each cell's ``<axis>_key``, salted by a hash of its label on the other axis."""
    hot_labels = {
        axis: sizes.filter("n_pieces > 1").selectExpr(
            axis, f"n_pieces AS {axis}_pieces"
        )
        for axis, sizes in label_sizes.items()
    }
    key_exprs = (
        _key(axis, f"pmod(xxhash64({other_axis}), coalesce({axis}_pieces, 1))")
        + f" AS {axis}_key"
        for axis, other_axis in OTHER_AXIS.items()
    )
    return join_dimensions(cells, hot_labels).selectExpr(*cells.columns, *key_exprs)


def _key(axis: str, salt_expr: str) -> str:
    """Return the SQL expression for a label's salted bucket key."""
    return f"xxhash64({axis}, bigint({salt_expr}))"


def _join_on_bucket_key(
    probes: DataFrame, bucketed_df: DataFrame, axis: str
) -> DataFrame:
    """Join on the bucket key and filter out hash collisions.

    The filter uses two inequalities because an equality would become a join key and force a shuffle.
    """
    joined = probes.join(bucketed_df.withColumnRenamed(axis, "_label"), "key")
    return joined.filter(f"{axis} >= _label AND {axis} <= _label").drop("_label")
