"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from earshot.sources.workspace import materialize

LINKS_AT_ONCE = 1 << 19


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, given edges as two bigint columns.

    The smallest node is the ``root`` and has no row of its own. Self-loops and edges with a null
    endpoint are ignored. Each task first contracts bounded batches of edges into stars. Stars from
    different batches are then merged with the large-star and small-star steps of Kiveris et al.
    (2014), which converge in a logarithmic number of rounds. Each step is an aggregation followed
    by a join that AQE can split on skew, so no task collects all neighbours of a high-degree node.
    """
    edges = materialize(edges_df.toDF("node", "root").filter("node != root"))
    n_partitions = max(math.ceil(edges.count() / LINKS_AT_ONCE), 1)
    stars = edges.coalesce(n_partitions).mapInArrow(
        _contract_batches, "node bigint, root bigint"
    )
    if n_partitions == 1:
        return materialize(stars)
    edges = materialize(stars.distinct())
    while True:
        for step in (_large_star, _small_star):
            min_neighbours = materialize(_min_neighbours(edges))
            if min_neighbours.isEmpty():
                return edges
            edges = materialize(step(edges, min_neighbours).distinct())


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= LINKS_AT_ONCE:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node reachable within this batch."""
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the ``lowest`` neighbour of each ``hub`` (a node that is neither root nor leaf)."""
    endpoints = edges.selectExpr(
        "stack(2, node, root, root, bigint(NULL)) AS (hub, lower)"
    )
    degrees = endpoints.groupBy("hub").agg(
        F.min("lower").alias("lowest"), count("*").alias("degree")
    )
    return degrees.filter("lowest IS NOT NULL AND degree > 1").drop("degree")


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Reconnect each hub's larger neighbours to its minimum neighbour."""
    joined = edges.join(lowest, col("root") == col("hub"), "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Reconnect each hub's smaller neighbours to its minimum neighbour."""
    joined = edges.join(lowest, col("node") == col("hub"), "left")
    return joined.selectExpr(
        "if(root > lowest, root, node) AS node", "coalesce(lowest, root) AS root"
    )
