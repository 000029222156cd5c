"""Corpus table schemas and readers. Each table is stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from earshot.llm.words import sanitize_text
from earshot.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, so other columns are pruned and cannot collide."""
    return docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` of ``n_folds`` stable folds; false if null."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)
