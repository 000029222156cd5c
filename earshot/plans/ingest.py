"""Jobs for ingesting CSV exports of the listens table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from earshot.functions.dates import date_key
from earshot.session import run_concurrently
from earshot.sources import listen_csv
from earshot.sources.outputs import Release, publish
from earshot.sources.tables import read_table


def ingest_listen_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load CSV files into the typed ``listens`` table, and write invalid lines to ``quarantine``.

    If ``csv_folder`` is omitted, the files are first restored from the ``listen_lines`` archive.
    """
    with publish(spark, output) as release:
        return write_ingested(release, data_dir, csv_folder)


def csv_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each archived file's lines by outcome: accepted, skipped, or the rejection reason."""
    validated = listen_csv.validate_archived_lines(
        read_table(spark, data_dir, "listen_lines")
    )
    return validated.groupBy("file_name", "outcome").agg(count("*").alias("n_lines"))


def write_ingested(
    release: Release, data_dir: str, csv_folder: str | None
) -> DataFrame:
    """Validate each line once, write ``listens`` and ``quarantine``, and return ``listens``.

    The validated lines are written once, partitioned by outcome. The accepted partition is reused
    as ``listens`` without a rewrite, unless a file's header parses as data and must be filtered out.
    """
    spark = release.spark
    if csv_folder is None:
        csv_folder = release.path("export")
        listen_csv.restore_export(
            read_table(spark, data_dir, "listen_lines"), csv_folder
        )
    lines = listen_csv.scan_export(spark, csv_folder).withColumns(
        {
            "raw_line": expr("if(outcome = 'accepted', NULL, raw_line)"),
            "signup_key": date_key("signup_day"),
        }
    )
    validated = listen_csv.with_file_names(release.write("lines", lines, ["outcome"]))
    well_formed = validated.filter("raw_line IS NULL")
    outcomes, _ = run_concurrently(
        spark,
        well_formed.select("outcome").distinct().collect,
        partial(release.write, "quarantine", listen_csv.get_rejected_lines(validated)),
    )
    listens = listen_csv.get_accepted_rows(well_formed)
    if outcomes == [("accepted",)]:
        return release.adopt("listens", "lines/outcome=accepted", listens.schema)
    return release.write("listens", listens)
