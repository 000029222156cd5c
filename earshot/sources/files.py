"""Helpers for small files and listings on any Hadoop file system (local, HDFS, object store)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def read_text(spark: SparkSession, file: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, file)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, path = _resolve_hadoop_path(spark, file)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"could not create {file}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder of intermediate results created by this run."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.delete(path, True)


def fingerprint(spark: SparkSession, location: str) -> str:
    """Return a string that changes when a file, or the set of files in a folder, changes."""
    fs, path = _resolve_hadoop_path(spark, location)
    summary = fs.getContentSummary(path)
    modified_at = fs.getFileStatus(path).getModificationTime()
    return f"{location}: {summary.getFileCount()} files, {summary.getLength()} bytes, {modified_at}"


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return an absolute URI that resolves the same way in Spark tasks and other libraries."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, for use where a relative path would resolve differently."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
