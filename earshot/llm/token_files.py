"""Parallel reads and writes of a tokenized corpus stored in seekable Zstandard files.

A folder contains the data files and a Parquet ``manifest`` with one row per file. Each task attempt
writes to unique file names, and the manifest is written last and lists only files from successful
attempts. At worst, a lost executor leaves an orphaned file that readers ignore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from earshot.llm.seekable import FrameReader, FrameWriter
from earshot.llm.tables import select_texts
from earshot.llm.tokens import Encoder, Vocabulary
from earshot.llm.words import slice_by_size, chunk_batches, look_up, sizes_to_offsets
from earshot.session import get_shuffle_partitions
from earshot.sources.files import list_folder, qualified_uri
from earshot.sources.tables import create_literal_df
from earshot.sources.workspace import materialize

TOKENS_PER_BATCH = 1 << 20

_FILES = (
    "part bigint, file string, first_id bigint, last_id bigint, "
    "n_docs bigint, n_tokens bigint, start bigint"
)
_DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


class _Frame(NamedTuple):
    """Documents and their concatenated token ids; ``start`` is the token offset in the partition."""

    start: int
    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    eos_id: int,
    frame_tokens: int = 1 << 14,
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and write the ids in ascending ``doc_id`` order.

    A frame holds whole documents up to ``frame_tokens`` tokens, or one longer document. Files are
    capped at roughly ``file_tokens``. Token ids use two bytes if they all fit, otherwise four.
    ``folder`` must be new and on a file system that PyArrow can open from every executor.

    A null or empty text is written as just ``eos_id``. Rows with duplicate ids are all written,
    ordered by text. Rows with a null id cannot be ordered and are dropped. Other columns are not
    read, and an empty table produces an empty manifest.

    Returns:
        The manifest: ``file``, ``first_id``, ``last_id``, ``n_docs``, ``n_tokens`` and
        ``start``, the file's token offset in the corpus.
    """
    spark = docs.sparkSession
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    if not 0 <= eos_id < 1 << 32:
        raise ValueError("the end id must fit an unsigned 32-bit integer")
    uri = qualified_uri(spark, folder)
    id_bytes = 2 if max(vocabulary.n_ids - 1, eos_id) < 1 << 16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _iter_frames(batches, vocabulary.encoder(), eos_id, frame_tokens)
        frames_by_file = groupby(frames, lambda frame: frame.start // file_tokens)
        files = [
            _write_file(uri, id_bytes, file_frames) for _, file_frames in frames_by_file
        ]
        for file in files:
            yield pa.RecordBatch.from_pylist([{"part": files[0]["first_id"], **file}])

    partitioned = (
        select_texts(docs).filter("doc_id IS NOT NULL").repartitionByRange("doc_id")
    )
    files = materialize(
        partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_partition, _FILES
        )
    )
    # ``part`` identifies a range partition by its first doc_id, so this collects one row per task.
    totals = dict(sorted(files.groupBy("part").sum("n_tokens").collect()))
    partition_offsets = zip(totals, accumulate(totals.values(), initial=0))
    offsets_df = broadcast(
        create_literal_df(spark, partition_offsets, "part bigint, earlier bigint")
    )
    manifest = files.join(offsets_df, "part").withColumn(
        "start", expr("start + earlier")
    )
    manifest.drop("part", "earlier").hint("rebalance").write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read all documents in a folder, or only those in ``doc_ids``. Unknown ids are ignored.

    Only files and frames containing a requested document are read, and each frame's checksum is
    verified. Returns ``doc_id``, ``start`` (the document's token offset in the corpus),
    ``n_tokens``, and ``token_ids`` as little-endian unsigned 32-bit integers.
    """
    uri = qualified_uri(spark, folder)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_file(file: dict) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        with fs.open_input_file(f"{root}/{file['file']}") as stream:
            reader = FrameReader(stream)
            lengths = np.diff(reader.starts)
            doc_indices, _ = look_up(
                reader.doc_ids if requested_ids is None else requested_ids,
                reader.doc_ids,
            )
            for batch_slice in slice_by_size(lengths[doc_indices], TOKENS_PER_BATCH):
                batch_indices = doc_indices[batch_slice]
                ids = [
                    ids.astype("<u4").tobytes()
                    for ids in reader.documents(batch_indices)
                ]
                starts = file["start"] + reader.starts[batch_indices]
                columns = [
                    reader.doc_ids[batch_indices],
                    starts,
                    lengths[batch_indices],
                    ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "token_ids"]
                )

    def should_read_file(file: dict) -> bool:
        if requested_ids is None:
            return True
        return requested_ids.searchsorted(
            file["first_id"]
        ) < requested_ids.searchsorted(file["last_id"], "right")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in filter(should_read_file, batch.to_pylist()):
                yield from read_file(file)

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, _DOCUMENTS
    )


def _iter_frames(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int, frame_tokens: int
) -> Iterator[_Frame]:
    token_offset = 0
    for chunk in chunk_batches(batches):
        ids, lengths = encoder.encode(chunk["text"])
        ids = np.insert(ids, np.cumsum(lengths), eos_id)
        lengths = lengths + 1
        doc_ids = chunk["doc_id"].to_numpy()
        offsets = sizes_to_offsets(lengths)
        for doc_slice in slice_by_size(lengths, frame_tokens):
            token_ids = ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
            yield _Frame(
                token_offset, doc_ids[doc_slice], lengths[doc_slice], token_ids
            )
            token_offset += len(token_ids)


def _write_file(folder_uri: str, id_bytes: int, frames: Iterator[_Frame]) -> dict:
    """Write one or more frames to a new file and return its manifest entry."""
    fs, root = FileSystem.from_uri(folder_uri)
    fs.create_dir(root)
    first_frame, n_docs = next(frames), 0
    file_name = f"from-{first_frame.doc_ids[0]}-{uuid.uuid4().hex}.zst"
    with fs.open_output_stream(f"{root}/{file_name}", compression=None) as stream:
        writer = FrameWriter(stream, id_bytes)
        for last_frame in chain([first_frame], frames):
            writer.add_frame(last_frame.doc_ids, last_frame.lengths, last_frame.ids)
            n_docs += len(last_frame.doc_ids)
        writer.finish()
    return {
        "file": file_name,
        "first_id": int(first_frame.doc_ids[0]),
        "last_id": int(last_frame.doc_ids[-1]),
        "n_docs": n_docs,
        "n_tokens": last_frame.start + len(last_frame.ids) - first_frame.start,
        "start": first_frame.start,
    }
