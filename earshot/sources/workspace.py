"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import gc
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from earshot.sources.files import remove_folder

BROADCAST_ROWS = 50_000
BROADCAST_BYTES = 32 << 20

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="earshot-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/earshot-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so it can be reused without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup on query completion for queries built in this context."""
    was_disabled = spark.conf.get(SHUFFLE_CLEANUP).lower() == "false"
    if was_disabled:
        spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP, False)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` that uses Parquet files deleted on exit."""
    scratch_dir = new_temp_path(spark)

    def materialize_to_parquet(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        with shuffles_freed(spark):
            df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize_to_parquet
    finally:
        remove_folder(spark, scratch_dir)


def drop_checkpoint(rdd: RDD) -> None:
    """Unpersist an RDD and delete its checkpoint.

    Only use this on RDDs that the current run created and no longer needs.
    """
    rdd.unpersist()
    if checkpoint_path := rdd.getCheckpointFile():
        remove_folder(SparkSession.active(), checkpoint_path)


def trigger_shuffle_cleanup(spark: SparkSession) -> None:
    """Force garbage collection, since Spark only deletes unreferenced shuffle files after GC."""
    gc.collect()
    spark._jvm.System.gc()


def fits_broadcast(n_rows: int, n_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast thresholds."""
    return n_rows <= BROADCAST_ROWS and n_bytes <= BROADCAST_BYTES


def collect_if_small(df: DataFrame) -> DataFrame | None:
    """Collect ``df`` into a driver-local DataFrame, or return None if too large to broadcast."""
    head = df.limit(BROADCAST_ROWS + 1).toArrow()
    if not fits_broadcast(head.num_rows, head.nbytes):
        return None
    return df.sparkSession.createDataFrame(head, df.schema)


def checkpoint_and_collect_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` unless it is local, then collect it if it is small enough to broadcast."""
    materialized_df = df if df.isLocal() else materialize(df)
    local_df = collect_if_small(materialized_df)
    return materialized_df if local_df is None else local_df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough."""
    materialized_df = checkpoint_and_collect_if_small(df)
    return broadcast(materialized_df) if materialized_df.isLocal() else materialized_df
