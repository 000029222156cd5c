"""Streaming sink helpers that commit each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from earshot.sources.outputs import Release, get_current_release, publish
from earshot.sources.workspace import new_temp_path

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def publish_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Release], object],
    output: str | None,
    output_mode: str = "append",
) -> Release:
    """Publish each available micro-batch via ``write_batch`` and return the latest release.

    A release commits all of a batch's tables atomically and records the batch ID. A batch that
    Spark replays after a restart is therefore skipped if already committed, and rewritten if not.
    """
    spark = stream_df.sparkSession
    output = output or new_temp_path(spark)
    last_published: Release | None = None

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_published
        current_release = last_published or get_current_release(spark, output)
        if current_release and current_release.notes["batch"] == batch_id:
            # A replayed batch must still be executed so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
            return
        if current_release and current_release.notes["batch"] > batch_id:
            raise RuntimeError(
                f"the tables in {output} are ahead of the stream's checkpoint"
            )
        with publish(spark, output, after=last_published) as release:
            write_batch(batch_df, release)
            release.notes["batch"] = batch_id
        last_published = release

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(publish_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(availableNow=True)
    )
    _start_with_rocksdb_default(stream_df, writer).awaitTermination()
    if get_current_release(spark, output) is None:
        publish_batch(spark.createDataFrame([], stream_df.schema), -1)
    return get_current_release(spark, output)


def update_running_totals(
    release: Release,
    table_name: str,
    df: DataFrame,
    group_col: str,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Aggregate ``df`` with the previous release's totals and write them to ``table_name``."""
    if release.previous:
        df = df.unionByName(release.previous.read(table_name).select(*df.columns))
    return release.write(table_name, df.groupBy(group_col).agg(*agg_exprs))


def _start_with_rocksdb_default(
    stream_df: DataFrame, writer: DataStreamWriter
) -> StreamingQuery:
    """Start the query with the RocksDB state store unless the session configures a provider.

    State grows with the number of distinct keys, so it is kept off-heap by default.
    """
    conf = stream_df.sparkSession.conf
    if conf.get(STATE_STORE_PROVIDER_KEY, None) is not None:
        return writer.start()
    conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE_PROVIDER_KEY)
