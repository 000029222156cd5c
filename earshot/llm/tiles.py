"""Pairwise comparison within candidate groups, using tiles of bounded size.

A similarity join first assigns items to *buckets*, so that any two similar items share one. This
module verifies those candidates under any similarity measure. It works on two tables:

- ``members``: a bigint ``node`` and the ``group`` in which it must be compared.
- ``payloads``: each ``node`` with the ``payload`` to compare and its size ``n_bytes``.

Each group is split into shards, and a tile is one shard or a pair of shards, so a task never holds
more than two shards regardless of group size.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from earshot.llm.components import connected_components
from earshot.session import get_shuffle_partitions
from earshot.sources.workspace import materialize

SHARD_NODES = 1024
SHARD_BYTES = 4 << 20

# A matcher takes a tile's payloads and returns a function that maps a row index and candidate row
# indices to the matching indices and their scores.
MatchFinder = Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]
Matcher = Callable[[pa.Array], MatchFinder]
# A candidate filter takes rows of ``group``, ``node`` and ``payload`` and returns the group and
# node of *isolated* nodes: a subset in which no two nodes of the same group match.
CandidateFilter = Callable[[DataFrame], DataFrame]

# CORE nodes are already connected and isolated (LONER) nodes cannot match each other, so pairs
# within either kind are skipped.
OPEN, LONER, CORE = range(3)
# Look for isolated nodes only if more shards than this would need an all-pairs comparison.
FEW_SHARDS = 2


def with_representatives(items: DataFrame, content_col: str) -> DataFrame:
    """Add ``representative``: the smallest ``doc_id`` among rows with the same ``content_col``.

    A row with null content represents itself, and a row with a null id has no representative.
    """
    min_ids = materialize(
        items.groupBy(content_col).agg(F.min("doc_id").alias("first"))
    )
    representative = when(col("doc_id").isNotNull(), coalesce("first", "doc_id"))
    joined = items.join(min_ids, content_col, "left")
    return materialize(
        joined.select(*items.columns, representative.alias("representative"))
    )


def with_component_ids(
    items: DataFrame, links: DataFrame, output_col: str
) -> DataFrame:
    """Add the smallest ``doc_id`` connected to each item through exact duplicates and ``links``."""
    roots = connected_components(items.select("doc_id", "representative").union(links))
    joined = items.join(roots, col("doc_id") == col("node"), "left")
    return joined.select(*items.columns, coalesce("root", "doc_id").alias(output_col))


def merge_buckets(entries: DataFrame) -> DataFrame:
    """Convert ``bucket`` and ``node`` rows to members, keeping each shared bucket in one group.

    Near-duplicates share many buckets and would be compared in each. To avoid that, a bucket is
    assigned to the group of the lowest bucket containing any of its nodes. This is a single step,
    not a transitive closure, so groups cannot grow along chains of buckets. Entries that differ in
    any additional column are treated as separate nodes here.
    """
    key_cols = [column for column in entries.columns if column != "bucket"]
    node_buckets = materialize(
        entries.groupBy(*key_cols)
        .agg(collect_set("bucket").alias("buckets"))
        .selectExpr(
            "node", "array_min(buckets) AS lowest", "explode(buckets) AS bucket"
        )
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("lowest").alias("group"), count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter("n > 1").drop("n"))
    return materialize(
        node_buckets.join(shared_buckets, "bucket").select("group", "node").distinct()
    )


def find_matching_pairs(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the distinct matching pairs within groups as ``low``, ``high`` and ``measure``."""
    open_members = _with_load_bytes(members, payloads).withColumn("kind", lit(OPEN))
    return _match_within_tiles(
        _build_covering_tiles(materialize(open_members)), payloads, matcher, False
    ).distinct()


def find_spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Return a sparse set of links with the same connected components as ``find_matching_pairs``.

    Nodes that are already connected are not compared, so a large group of near-duplicates takes
    linear rather than quadratic time. Each group is first hash-sharded twice with different salts,
    and each shard is searched independently. In multi-shard groups, nodes outside the largest
    component so far are then compared with all others. A ``candidate_filter`` skips pairs of
    isolated nodes, so a large group that shares only a template also takes linear time.
    """
    sized_members = materialize(_with_load_bytes(members, payloads))
    shard_counts = sized_members.groupBy("group").agg(
        ceil(F.sum("load") / SHARD_BYTES).alias("n_shards")
    )
    large_groups = materialize(shard_counts.filter("n_shards > 1"))
    salted_members = sized_members.join(large_groups, "group", "left").selectExpr(
        "*", "explode(if(n_shards IS NULL, array(0), array(0, 1))) AS deal"
    )
    shard = expr("coalesce(deal * n_shards + pmod(xxhash64(node, deal), n_shards), 0)")
    tiles = salted_members.withColumns({"shard": shard, "other_shard": shard})
    links = _match_within_tiles(tiles, payloads, matcher, True).drop("measure")
    if large_groups.isEmpty():
        return links

    roots = connected_components(links)
    member_roots = materialize(
        sized_members.join(large_groups, "group", "left_semi")
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    component_loads = member_roots.groupBy("group", "root").agg(
        F.sum("load").alias("load")
    )
    cores = component_loads.groupBy("group").agg(
        max_by("root", struct("load", "root")).alias("core")
    )
    kind = expr(f"if(root = core, {CORE}, {OPEN})")
    labeled_members = materialize(
        member_roots.join(materialize(cores), "group").withColumn("kind", kind)
    )
    if candidate_filter:
        labeled_members = _mark_isolated_nodes(
            labeled_members, payloads, candidate_filter
        )
    remaining_links = _match_within_tiles(
        _build_covering_tiles(labeled_members), payloads, matcher, True
    )
    return remaining_links.drop("measure").union(roots)


def _with_load_bytes(members: DataFrame, payloads: DataFrame) -> DataFrame:
    """Add ``load``: the number of bytes each node counts toward its shard's size."""
    load = greatest(F.sum("n_bytes"), lit(SHARD_BYTES // SHARD_NODES))
    return members.join(payloads.groupBy("node").agg(load.alias("load")), "node")


def _mark_isolated_nodes(
    members: DataFrame, payloads: DataFrame, candidate_filter: CandidateFilter
) -> DataFrame:
    """Set ``kind`` to ``LONER`` for the isolated open nodes of groups with many open nodes."""
    open_members = members.filter(col("kind") == OPEN)
    loads = open_members.groupBy("group").agg(F.sum("load").alias("load"))
    large_groups = materialize(loads.filter(col("load") > FEW_SHARDS * SHARD_BYTES))
    if large_groups.isEmpty():
        return members
    candidates = open_members.join(large_groups, "group", "left_semi").join(
        payloads, "node"
    )
    isolated = candidate_filter(
        candidates.select("group", "node", "payload")
    ).withColumn("found", lit(LONER))
    joined = members.join(isolated, ["group", "node"], "left")
    return materialize(joined.withColumn("kind", coalesce("found", "kind")))


def _build_covering_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair of nodes in a group, unless both are isolated or both core."""
    shard_counts = (
        f"ceil(sum(if(kind = {k}, load, 0)) / {SHARD_BYTES})"
        for k in (OPEN, LONER, CORE)
    )
    offsets_sql = ", ".join(accumulate(shard_counts, "{} + {}".format, initial="0L"))
    shard_offsets = members.groupBy("group").agg(expr(f"array({offsets_sql}) AS edges"))
    shards_before = "slice(sequence(0, edges[kind]), 1, int(edges[kind]))"
    first_shard_after = f"if(kind = {OPEN}, 0, edges[kind + 1])"
    shards_after = f"array_remove(sequence({first_shard_after}, edges[3]), edges[3])"
    return members.join(
        materialize(shard_offsets.filter(f"edges[{CORE}] > 0")), "group"
    ).selectExpr(
        "group",
        "node",
        "edges[kind] + pmod(xxhash64(node), edges[kind + 1] - edges[kind]) AS shard",
        f"explode(concat({shards_before}, {shards_after})) AS other_shard",
    )


def _match_within_tiles(
    tiles: DataFrame, payloads: DataFrame, matcher: Matcher, spanning: bool
) -> DataFrame:
    """Find the matches within each tile. If ``spanning``, skip pairs that are already connected."""

    def match_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        shards = tile["shard"].to_numpy()
        other_shards = tile["other_shard"].to_numpy()
        find_matches = matcher(tile["payload"].combine_chunks())
        components = nodes.copy()
        matches = [(nodes[:0], nodes[:0], np.zeros(0))]
        for row in range(len(nodes) - 1):
            later_rows = slice(row + 1, None)
            is_candidate = (shards[later_rows] == other_shards[row]) & (
                components[later_rows] != components[row]
            )
            if not is_candidate.any():
                continue
            neighbors, scores = find_matches(
                row, row + 1 + np.flatnonzero(is_candidate)
            )
            if spanning and len(neighbors):
                matched_components, first_indices = np.unique(
                    components[neighbors], return_index=True
                )
                components[np.isin(components, matched_components)] = components[row]
                neighbors = neighbors[first_indices]
                scores = scores[first_indices]
            matches.append(
                (np.full(len(neighbors), nodes[row]), nodes[neighbors], scores)
            )
        columns = [np.concatenate(column) for column in zip(*matches)]
        return pa.table(columns, names=["low", "high", "measure"])

    keyed_tiles = tiles.select("group", "node", "shard", "other_shard").withColumns(
        {
            "first": least("shard", "other_shard"),
            "last": greatest("shard", "other_shard"),
        }
    )
    tile_payloads = keyed_tiles.join(payloads.select("node", "payload"), "node")
    # Tiles are compute-heavy for their size, so AQE must not coalesce their partitions.
    tile_key = ("group", "first", "last")
    repartitioned = tile_payloads.repartition(
        get_shuffle_partitions(tile_payloads.sparkSession), *tile_key
    )
    return repartitioned.groupBy(*tile_key).applyInArrow(
        match_tile, "low bigint, high bigint, measure double"
    )
