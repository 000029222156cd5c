"""Schemas and readers for the input tables, each stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.functions.dates import parse_signup_date

_LISTEN_SCHEMA = (
    "row_id bigint, user_id string, artist_id string, artist string, plays bigint, "
    "gender string, age double, country string, signup_date string"
)

SCHEMAS = {
    "listens": _LISTEN_SCHEMA,
    "listen_lines": "line_id bigint, file_name string, line_no bigint, raw_line binary",
    "listen_updates": f"update_id bigint, {_LISTEN_SCHEMA}, counted_at timestamp_ntz",
    "new_users": f"{_LISTEN_SCHEMA}, requested_at timestamp_ntz",
    "score_requests": (
        "request_id bigint, user_id string, artist string, requested_at timestamp_ntz"
    ),
    "cell_probes": "probe_id bigint, artist_pos bigint, user_pos bigint",
    "user_factors": "user_id string, factors array<double>",
    "artist_factors": "artist string, factors array<double>",
    "cluster_centers": "cluster_id bigint, feature string, weight double",
    "watchlist": "entry_id bigint, artist string, user_id string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming source must be a folder or a glob; this glob also matches a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def with_signup_day(listens: DataFrame) -> DataFrame:
    """Replace the raw ``signup_date`` string with the ``signup_day`` date that operators expect."""
    signup_day = parse_signup_date(col("signup_date"))
    return listens.withColumn("signup_day", signup_day).drop("signup_date")


def read_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listens table and parse its signup dates."""
    return with_signup_day(read_table(spark, data_dir, "listens"))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame with exact size statistics from a few driver-side rows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def users_from_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with the ``new_users`` schema from ``rows``; missing columns are null."""
    columns = StructType.fromDDL(SCHEMAS["new_users"]).names
    rows = list(rows)
    for row in rows:
        if unknown_columns := set(row) - set(columns):
            raise ValueError(
                f"new users have no column {', '.join(sorted(unknown_columns))}"
            )
        if row.get("row_id") is None:
            raise ValueError("every new user needs a row_id")
    values = ([row.get(column) for column in columns] for row in rows)
    return create_literal_df(spark, values, SCHEMAS["new_users"])


def read_new_users(
    spark: SparkSession, data_dir: str, rows: Iterable[Mapping[str, Any]] | None = None
) -> DataFrame:
    """Return deduplicated cold-start requests from ``rows`` if given, else from ``new_users``."""
    if rows is None:
        requests = read_table(spark, data_dir, "new_users")
    else:
        requests = users_from_rows(spark, rows)
    return requests.dropDuplicates(["row_id"])
