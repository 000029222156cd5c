"""Versioned job outputs that are published atomically.

Every run of a job writes its Parquet tables into a new versioned folder, a *release*, and commits
it by writing a manifest last::

    <output>/v000001/ratings/...
    <output>/v000001/_manifest.json
    <output>/v000002/ratings/...        no manifest: incomplete, never visible to readers

Readers use the latest release that has a manifest. A rerun therefore replaces all of a job's tables
together, an interrupted run leaves the old ones readable, and nothing is overwritten or deleted.
An output folder supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.types import StructType

from earshot.sources import files
from earshot.sources.workspace import new_temp_path

MANIFEST = "_manifest.json"

# An upserted table is fully compacted once it has accumulated this many change sets.
MAX_CHANGE_SETS = 8
# This many parts of an appended table, each covering the same number of appends, are compacted
# into one.
PARTS_PER_MERGE = 16


@dataclass
class Release:
    """The output tables of one run, with its settings and metrics in ``notes``."""

    spark: SparkSession
    output: str
    version: str
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    previous: Release | None = None

    def path(self, name: str) -> str:
        """Return the path of the table or folder ``name`` in this release."""
        return f"{self.output}/{self.version}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the table ``name`` as of this release."""
        table = self.tables[name]
        reader = self.spark.read.schema(StructType.fromJson(table["schema"]))
        paths = [f"{self.output}/{part}" for part in table["parts"]]
        if "key" not in table or len(paths) == 1:
            return reader.parquet(*paths)
        base, *change_sets = (reader.parquet(path) for path in paths)
        return _upsert(_get_latest_rows(change_sets, table["key"]), base, table["key"])

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a full snapshot of the table ``name`` and return the stored table."""
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        return self.adopt(name, name, df.schema)

    def adopt(self, name: str, folder: str, schema: StructType) -> DataFrame:
        """Register the Parquet files in this release's ``folder`` as the table ``name``."""
        self.tables[name] = {
            "schema": schema.jsonValue(),
            "parts": [f"{self.version}/{folder}"],
        }
        return self.read(name).select(*schema.names)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the previous release's table and return only those rows, as stored.

        Parts are merged by tiered compaction, so both the number of parts and the number of times
        a row is rewritten grow only logarithmically with the number of appends.
        """
        added_rows = self._add_part(name, rows)
        table = self.tables[name]
        n_previous_appends = (
            self.previous.tables[name].get("n_appends", 0) if self.previous else 0
        )
        table["n_appends"] = counter = n_previous_appends + 1
        n_merged = 1
        while counter % PARTS_PER_MERGE == 0:
            counter, n_merged = (
                counter // PARTS_PER_MERGE,
                n_merged + PARTS_PER_MERGE - 1,
            )
        if n_merged > 1:
            paths = [f"{self.output}/{part}" for part in table["parts"][-n_merged:]]
            merged = self.spark.read.schema(rows.schema).parquet(*paths)
            merged.write.parquet(self.path(f"{name}.merged"))
            table["parts"][-n_merged:] = [f"{self.version}/{name}.merged"]
        return added_rows

    def upsert(self, name: str, changes: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``changes`` into the previous release's table by ``key``; return the new table.

        Usually only the changes are written, and :meth:`read` applies them (merge-on-read).
        """
        previous_parts = self._previous_parts(name)
        if len(previous_parts) > MAX_CHANGE_SETS:
            return self.write(name, _upsert(changes, self.previous.read(name), key))
        self._add_part(name, changes)
        self.tables[name]["key"] = list(key)
        return self.read(name)

    def _add_part(self, name: str, rows: DataFrame) -> DataFrame:
        added_rows = self.write(name, rows)
        self.tables[name]["parts"][:0] = self._previous_parts(name)
        return added_rows

    def _previous_parts(self, name: str) -> list[str]:
        return self.previous.tables[name]["parts"] if self.previous else []


@contextmanager
def publish(
    spark: SparkSession, output: str | None = None, after: Release | None = None
) -> Iterator[Release]:
    """Open the next release of ``output`` and commit it if the block exits without error.

    ``output`` defaults to a new folder in the shared checkpoint folder. A writer that has just
    published a release can pass it as ``after`` to avoid listing all earlier releases.
    """
    output = output or new_temp_path(spark)
    if after is None:
        number = max(_list_version_numbers(spark, output), default=0) + 1
        previous = get_current_release(spark, output)
    else:
        number = int(after.version[1:]) + 1
        previous = replace(after, previous=None)
    release = Release(spark, output, _format_version(number), previous=previous)
    yield release
    manifest = {"tables": release.tables, "notes": release.notes}
    files.write_text(spark, release.path(MANIFEST), json.dumps(manifest, indent=1))


def get_current_release(spark: SparkSession, output: str) -> Release | None:
    """Return the latest committed release of ``output``, or None if there is none."""
    for number in sorted(_list_version_numbers(spark, output), reverse=True):
        manifest = files.read_text(
            spark, f"{output}/{_format_version(number)}/{MANIFEST}"
        )
        if manifest is not None:
            return Release(
                spark, output, _format_version(number), **json.loads(manifest)
            )
    return None


def _get_latest_rows(change_sets: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    if len(change_sets) == 1:
        return change_sets[0]
    numbered_changes = (
        changes.selectExpr(*key, "struct(*) AS _row", f"{number} AS _number")
        for number, changes in enumerate(change_sets)
    )
    grouped = reduce(DataFrame.union, numbered_changes).groupBy(*key)
    return grouped.agg(max_by("_row", "_number").alias("_row")).select("_row.*")


def _upsert(changes: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    return changes.unionByName(target.join(changes, list(key), "left_anti"))


def _format_version(number: int) -> str:
    return f"v{number:06d}"


def _list_version_numbers(spark: SparkSession, output: str) -> list[int]:
    names = files.list_folder(spark, output)
    return [int(name[1:]) for name in names if re.fullmatch(r"v\d{6,}", name)]
