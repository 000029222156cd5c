"""Build and evaluate a graph of partial sums shared across queries.

A query's score is a sum over its terms, so a term set shared by several queries only needs to be
summed once per document. These sets are mined in two steps. Terms that occur in exactly the same
queries form a *base* node. Then, level by level, pairs of frequently co-occurring nodes are merged
into a new node that holds their sum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from earshot.llm.words import concat_ranges, row_offsets

# Number of merge candidates per node, taken from the same query's nodes closest in frequency.
MAX_MERGE_CANDIDATES = 8
# Stop mining once a level saves less than this fraction of the remaining additions.
MIN_SAVING = 0.002


@dataclass(frozen=True)
class SharingGraph:
    """A computation graph that aggregates term scores into query scores.

    Attributes:
        leaf_offsets: the start offset of each term's leaves. A leaf is a (term, frequency) pair.
        leaf_repeats, leaf_nodes: each leaf's query term frequency and the base node it is added to.
        levels: for each level, the pair of earlier nodes summed by each of its nodes.
        part_offsets, parts: for each query, the nodes that sum to its score.
    """

    n_bases: int
    leaf_offsets: np.ndarray
    leaf_repeats: np.ndarray
    leaf_nodes: np.ndarray
    levels: list[np.ndarray]
    part_offsets: np.ndarray
    parts: np.ndarray

    @classmethod
    def mine(cls, queries: np.ndarray, terms: np.ndarray) -> SharingGraph:
        """Build the graph from occurrences of ``terms`` in ``queries``. Both must use dense ids."""
        n_queries = queries.max() + 1
        n_terms = terms.max() + 1
        pairs, term_freqs = np.unique(terms * n_queries + queries, return_counts=True)
        terms, queries = np.divmod(pairs, n_queries)
        stride = term_freqs.max() + 1
        leaves, leaf_ids = np.unique(terms * stride + term_freqs, return_inverse=True)

        order = np.argsort(leaf_ids, kind="stable")
        queries_by_leaf = np.split(
            queries[order], row_offsets(leaf_ids[order], len(leaves))[1:-1]
        )
        bases: dict[bytes, int] = {}
        leaf_nodes = np.array(
            [
                bases.setdefault(query_ids.tobytes(), len(bases))
                for query_ids in queries_by_leaf
            ]
        )

        nodes, queries = np.divmod(
            np.unique(leaf_nodes[leaf_ids] * n_queries + queries), n_queries
        )
        levels = []
        n_nodes = len(bases)
        additions_saved = len(nodes)
        while additions_saved > MIN_SAVING * len(nodes):
            n_before = len(nodes)
            queries, nodes, level = _merge_pairs(queries, nodes, n_nodes)
            levels.append(level)
            n_nodes = n_nodes + len(level)
            additions_saved = n_before - len(nodes) - len(level)
        leaf_offsets = row_offsets(leaves // stride, n_terms)
        offsets = row_offsets(queries, n_queries)
        return cls(
            len(bases),
            leaf_offsets,
            leaves % stride,
            leaf_nodes,
            levels,
            offsets,
            nodes,
        )

    @property
    def n_nodes(self) -> int:
        return self.n_bases + sum(map(len, self.levels))

    @property
    def n_additions(self) -> int:
        """The number of accumulator additions per document."""
        return (
            self.n_nodes - self.n_bases + len(self.parts) - (len(self.part_offsets) - 1)
        )

    def evaluate(
        self, docs: np.ndarray, terms: np.ndarray, scores: np.ndarray, n_docs: int
    ) -> np.ndarray:
        """Sum per-document term ``scores`` into a queries-by-documents score matrix."""
        n_leaves = np.diff(self.leaf_offsets)[terms]
        leaves = concat_ranges(self.leaf_offsets[terms], n_leaves)
        sums = np.zeros((self.n_nodes, n_docs), np.int64)
        flat_indices = self.leaf_nodes[leaves] * n_docs + np.repeat(docs, n_leaves)
        np.add.at(
            sums.reshape(-1),
            flat_indices,
            np.repeat(scores, n_leaves) * self.leaf_repeats[leaves],
        )
        start = self.n_bases
        for level in self.levels:
            np.add(
                sums[level[:, 0]],
                sums[level[:, 1]],
                out=sums[start : start + len(level)],
            )
            start += len(level)
        return np.add.reduceat(sums[self.parts], self.part_offsets[:-1])


def _merge_pairs(
    queries: np.ndarray, nodes: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one level; return the updated queries and nodes, sorted by query, and the merged pairs.

    Within a query, two nodes are merged if neither is in a candidate pair with higher support.
    """
    order = np.lexsort((nodes, np.bincount(nodes)[nodes], queries))
    queries, nodes = queries[order], nodes[order]
    gaps = range(1, MAX_MERGE_CANDIDATES + 1)
    left_by_gap = [np.flatnonzero(queries[gap:] == queries[:-gap]) for gap in gaps]
    left = np.concatenate(left_by_gap)
    right = np.concatenate([indices + gap for indices, gap in zip(left_by_gap, gaps)])
    pairs, pair_ids, support = np.unique(
        nodes[left] * n_nodes + nodes[right], return_inverse=True, return_counts=True
    )
    priority = support[pair_ids] * len(pairs) + pair_ids
    max_priority = np.zeros(len(nodes), np.int64)
    np.maximum.at(max_priority, left, priority)
    np.maximum.at(max_priority, right, priority)
    is_selected = (priority == max_priority[left]) & (priority == max_priority[right])
    is_selected &= (
        np.bincount(pair_ids[is_selected], minlength=len(pairs))[pair_ids] > 1
    )

    merged_pair_ids, new_node_offsets = np.unique(
        pair_ids[is_selected], return_inverse=True
    )
    nodes[left[is_selected]] = n_nodes + new_node_offsets
    level = np.column_stack(np.divmod(pairs[merged_pair_ids], n_nodes))
    return (
        np.delete(queries, right[is_selected]),
        np.delete(nodes, right[is_selected]),
        level,
    )
