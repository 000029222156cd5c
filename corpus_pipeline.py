"""Pipeline from raw documents to training batches: filter, deduplicate, decontaminate, redact, pack.

Every stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema, including extra columns, and every stage
returns an empty DataFrame for empty input. Texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from earshot.llm.decontamination import Contamination
from earshot.llm.jaccard import SimilarityConfig, drop_near_duplicates
from earshot.llm.jobs import GOOD_SCORE, fit_quality_from_labels
from earshot.llm.packing import pack_texts
from earshot.llm.secret_scan import redact_secrets
from earshot.llm.tables import read_corpus_table
from earshot.llm.tokens import Vocabulary
from earshot.sources.files import fingerprint
from earshot.sources.outputs import get_current_release, publish
from earshot.sources.tables import table_path
from earshot.sources.workspace import new_temp_path

INPUT_TABLES = ("documents", "labels", "benchmark")
END_ID = 2


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the trusted documents and drop the rows it rejects.

    Rows are scored on their text alone, so duplicates get the same score. Texts that are null or
    have no words are dropped. If no document is labeled as trusted, all remaining rows are kept.
    """
    model, stats, _ = fit_quality_from_labels(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.score(stats) >= GOOD_SCORE)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (five-word shingles, Jaccard >= 0.8).

    Rows sharing an id are reduced to one. Rows with no words or a null id never count as duplicates.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item.

    Each row, including duplicates, is checked on its own text. Null and empty texts are kept.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return Contamination.find(docs, benchmark).remove_from(docs)


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder in each row. No rows are dropped.

    If an ``n_chars`` column exists, it is recomputed, and is null for a null text.
    """
    updated_cols = (
        {"n_chars": length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    )
    return redact_secrets(docs).withColumns(updated_cols)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the token ids into batched sequences.

    A null or empty text yields only the end token, and a long text spans several sequences.
    """
    return pack_texts(docs, Vocabulary.load(spark), END_ID)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training batches.

    Each stage publishes its result as Parquet to ``<output>/<stage>``, where the next stage reads
    it. A rerun with the same ``output`` and unchanged inputs resumes after the last completed
    stage. ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output or new_temp_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    lineage = [fingerprint(spark, table_path(sf_dir, table)) for table in INPUT_TABLES]
    for name, stage in STAGES:
        release = get_current_release(spark, f"{output_dir}/{name}")
        if release is None or release.notes["sources"] != lineage:
            with publish(spark, f"{output_dir}/{name}") as release:
                release.write("rows", stage(spark, docs, sf_dir))
                release.notes["sources"] = lineage
        docs = release.read("rows")
        lineage = [*lineage, release.version]
    return docs
