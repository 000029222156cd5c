"""Release tables that are bucketed and sorted by a bigint ``key``.

A key lookup reads only the files of the matching buckets, and within them only the pages whose
min/max range covers the keys. Joining on the key shuffles only the other side.

Spark keeps bucketing metadata in its catalog, so a table is registered there temporarily under a
unique name. The files belong to the release, so any later session can read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earshot.sources.files import absolute_path
from earshot.sources.outputs import Release

# Maximum number of keys to push down into a scan. More would touch most of its pages anyway.
MAX_PUSHED_KEYS = 1000


def write_bucketed(release: Release, name: str, df: DataFrame, n_buckets: int) -> None:
    """Write ``df`` as the table ``name``, with one file per bucket."""
    path = absolute_path(release.spark, release.path(name))
    writer = (
        df.repartition(n_buckets, "key").write.bucketBy(n_buckets, "key").sortBy("key")
    )
    with _temp_table_name(release.spark) as temp_table:
        writer.saveAsTable(temp_table, "parquet", path=path)
    release.adopt(name, name, df.schema)
    release.tables[name]["n_buckets"] = n_buckets


def read_bucketed(release: Release, name: str) -> DataFrame:
    """Read a table written by :func:`write_bucketed`, exposing its bucketing to Spark."""
    spark, table = release.spark, release.tables[name]
    location = (
        absolute_path(spark, release.path(name))
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temp_table_name(spark) as temp_table:
        spark.sql(
            f"CREATE TABLE {temp_table} ({StructType.fromJson(table['schema']).toDDL()}) USING parquet"
            f" CLUSTERED BY (key) SORTED BY (key) INTO {table['n_buckets']} BUCKETS"
            f" LOCATION '{location}'"
        )
        return spark.table(temp_table)


def prune_buckets(table: DataFrame, probes: DataFrame) -> DataFrame:
    """Filter a bucketed table to the keys in ``probes``, unless there are too many to push down."""
    keys = [
        f"{key}L"
        for (key,) in probes.select("key").distinct().take(MAX_PUSHED_KEYS + 1)
    ]
    if len(keys) > MAX_PUSHED_KEYS:
        return table
    return table.filter(f"key IN ({', '.join(keys)})" if keys else "false")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table. Dropping the table on exit preserves its files."""
    table_name = f"earshot_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
