"""Corpus-wide counts, collected to the driver with a fixed upper bound on result size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from earshot.llm.words import chunk_batches
from earshot.operators.factors import to_arrow, to_numpy
from earshot.sources.workspace import materialize

SLOTS_PER_BLOCK = 1024
LEVELS_PER_DOUBLING = 4


def count_slots(
    docs: DataFrame, slot_fn: Callable[[pa.RecordBatch], np.ndarray], n_slots: int
) -> np.ndarray:
    """Count how often ``slot_fn`` returns each of ``n_slots`` indices over all chunks of ``docs``.

    Partial counts are shuffled in blocks, and each block is summed by a single task.
    """
    shape = (n_slots // SLOTS_PER_BLOCK + 1, SLOTS_PER_BLOCK)
    schema = "block bigint, counts array<bigint>"

    def to_sparse_batch(counts: np.ndarray) -> pa.RecordBatch:
        nonzero_blocks = np.flatnonzero(counts.any(axis=1))
        return pa.record_batch(
            {"block": nonzero_blocks, "counts": to_arrow(counts[nonzero_blocks])}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for chunk in chunk_batches(batches):
            np.add.at(counts.reshape(-1), slot_fn(chunk), 1)
        yield to_sparse_batch(counts)

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for batch in filter(len, batches):
            for block, block_counts in zip(
                batch["block"].to_numpy(), to_numpy(batch["counts"])
            ):
                counts[block] += block_counts
        return counts

    partial_counts = docs.mapInArrow(count_partition, schema).repartition("block")
    totals = partial_counts.mapInArrow(
        lambda batches: iter([to_sparse_batch(sum_blocks(batches))]), schema
    )
    return sum_blocks(totals.toArrow().to_batches()).reshape(-1)[:n_slots]


def find_frequent_terms(
    counts: DataFrame, min_count: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``n`` by hashed ``term`` and return the most frequent terms and totals, sorted by term.

    The cutoff comes from a histogram of the totals, so at most ``max_terms`` terms are collected to
    the driver and tied terms are either all kept or all dropped.
    """
    level = floor(log2("n") * LEVELS_PER_DOUBLING)
    summed = counts.groupBy("term").agg(F.sum("n").alias("n"))
    totals = materialize(
        summed.filter(col("n") >= min_count).withColumn("level", level)
    )
    remaining, cutoff_level = max_terms, -1
    for row in sorted(totals.groupBy("level").count().collect(), reverse=True):
        remaining -= row["count"]
        if remaining < 0:
            cutoff_level = row["level"]
            break
    top_terms = (
        totals.filter(col("level") > cutoff_level)
        .drop("level")
        .toArrow()
        .sort_by("term")
    )
    return top_terms["term"].to_numpy().astype(np.uint64), top_terms["n"].to_numpy()
