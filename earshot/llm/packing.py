"""Build training batches within a token budget, with length buckets chosen to minimize padding."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, lit, xxhash64

from earshot.llm.spelling import to_binary_array
from earshot.llm.tokens import Vocabulary
from earshot.llm.words import map_texts, sizes_to_offsets, utf8_bytes
from earshot.operators.ranking import number_rows
from earshot.sources.tables import create_literal_df
from earshot.sources.workspace import materialize


def pack_batches(
    lengths: DataFrame,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
    id_bytes: int = 0,
) -> DataFrame:
    """Assign every token of the documents in ``lengths`` (``doc_id``, ``n_tokens``) to a batch.

    Documents longer than ``max_length`` are split into multiple sequences. Each sequence is padded
    to its bucket's boundary, and the boundaries minimize total padding across the corpus. Within a
    bucket, sequences are shuffled using ``seed`` and grouped into the largest batches that fit
    ``token_budget`` after padding; only a bucket's last batch can be partial.

    Null lengths and lengths below 1 produce no sequences. Duplicate rows and rows with a null id
    are packed like any other. Other columns are not read, and empty input produces an empty result.

    Returns:
        One row per sequence: ``doc_id``, ``piece`` (0-based), ``token_offset`` and ``n_tokens``
        within the document, ``bucket`` (0-based), ``padded_length``, ``batch_id`` (consecutive from
        0) and the ``slot`` in that batch. If ``id_bytes`` is set, the binary ``token_ids`` column
        of ``lengths`` is also sliced per sequence, at that many bytes per token.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "a bucket is needed, and a sequence of max_length must fit the budget"
        )
    extra_cols = ["token_ids"] if id_bytes else []
    slice_expr = f"substring(token_ids, int(col) * {id_bytes} + 1, {max_length * id_bytes}) AS token_ids"
    sequences = materialize(
        lengths.selectExpr("doc_id", "bigint(n_tokens) AS total", *extra_cols)
        .selectExpr(
            "*",
            f"posexplode(if(total > 0, sequence(0, total - 1, {max_length}), NULL))",
        )
        .selectExpr(
            "doc_id",
            "pos AS piece",
            "col AS token_offset",
            f"least(total - col, {max_length}) AS n_tokens",
            *([slice_expr] if extra_cols else []),
        )
    )
    # Safe to collect and broadcast: the histogram and the plan have at most max_length rows.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    plan = create_literal_df(
        lengths.sparkSession,
        _build_bucket_plan(
            histogram, find_optimal_boundaries(histogram, n_buckets), token_budget
        ),
        "n_tokens bigint, bucket int, padded_length bigint, capacity bigint, first_batch bigint",
    )
    sort_keys = [xxhash64(lit(seed), "doc_id", "piece"), "doc_id", "piece", "n_tokens"]
    bucketed = sequences.join(broadcast(plan), "n_tokens")
    return number_rows(bucketed, sort_keys, "place", by=["bucket"]).selectExpr(
        *sequences.columns,
        "bucket",
        "padded_length",
        "first_batch + place div capacity AS batch_id",
        "int(place % capacity) AS slot",
    )


def pack_texts(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, **options
) -> DataFrame:
    """Tokenize full texts and run :func:`pack_batches`, adding a ``token_ids`` array per sequence.

    ``end_id`` is appended to every text, so a null or empty text produces only that token.
    """
    id_type = np.min_scalar_type(max(vocabulary.n_ids - 1, end_id)).newbyteorder("<")

    def encode(texts: pa.Array) -> pa.Array:
        ids, sizes = vocabulary.encoder().encode(texts)
        terminated_ids = np.insert(ids, sizes.cumsum(), end_id).astype(id_type)
        return to_binary_array(
            terminated_ids, sizes_to_offsets(sizes + 1) * id_type.itemsize
        ).cast(pa.binary())

    @arrow_udf("array<int>")
    def unpack_ids(packed: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(packed)
        starts = (offsets // id_type.itemsize).astype(np.int32)
        return pa.ListArray.from_arrays(starts, data.view(id_type).astype(np.int32))

    encoded = docs.select(
        "doc_id", map_texts("text", encode, "binary").alias("token_ids")
    )
    lengths = encoded.selectExpr(
        "*", f"length(token_ids) div {id_type.itemsize} AS n_tokens"
    )
    batches = pack_batches(lengths, id_bytes=id_type.itemsize, **options)
    return batches.select(
        *batches.drop("token_ids").columns, unpack_ids("token_ids").alias("token_ids")
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket boundaries that minimize total padding.

    Let ``cost[j]`` be the padded size of the j shortest lengths. Adding a bucket that ends at
    length j gives the minimum of ``cost[i] + length[j] * (count[j] - count[i])`` over all i < j.
    Each i is a line in ``length[j]``, so their lower envelope gives all j in linear time (the
    convex hull trick). Ties are broken by taking the later boundary.
    """
    lengths = sorted(histogram)
    counts = [0, *accumulate(histogram[length] for length in lengths)]
    costs = [count * length for count, length in zip(counts, [0, *lengths])]
    backpointers = [[0] * len(counts)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        costs, splits = _add_bucket(lengths, counts, costs)
        backpointers.append(splits)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _add_bucket(
    lengths: list[int], counts: list[int], costs: list[int]
) -> tuple[list[int], list[int]]:
    """Return each prefix's minimum cost with one more bucket, and that bucket's start index."""

    def evaluate(line: int, length: int) -> int:
        return costs[line] - counts[line] * length

    def is_dominated(left: int, line: int, right: int) -> bool:
        rise = costs[line] - costs[left]
        run = counts[line] - counts[left]
        return (costs[right] - costs[line]) * run <= rise * (
            counts[right] - counts[line]
        )

    envelope: deque[int] = deque()
    new_costs, splits = [0], [0]
    for i, length in enumerate(lengths):
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], i):
            envelope.pop()
        envelope.append(i)
        while len(envelope) > 1 and evaluate(envelope[1], length) <= evaluate(
            envelope[0], length
        ):
            envelope.popleft()
        new_costs.append(evaluate(envelope[0], length) + counts[i + 1] * length)
        splits.append(envelope[0])
    return new_costs, splits


def _build_bucket_plan(
    histogram: Mapping[int, int], boundaries: list[int], token_budget: int
) -> list[tuple[int, ...]]:
    """Map each length to its bucket and that bucket's boundary, batch size and first batch id."""
    rows = []
    bucket_sizes = Counter()
    bucket = 0
    first_batch = 0
    for length in sorted(histogram):
        capacity = token_budget // boundaries[bucket]
        rows.append((length, bucket, boundaries[bucket], capacity, first_batch))
        bucket_sizes[bucket] += histogram[length]
        if length == boundaries[bucket]:
            first_batch += -(-bucket_sizes[bucket] // capacity)
            bucket += 1
    return rows
