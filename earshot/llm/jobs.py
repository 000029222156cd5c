"""Jobs that run each operator over the full corpus tables in a data directory."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from earshot.llm.chat import expand_replies
from earshot.llm.collocations import mine_collocations
from earshot.llm.decontamination import Contamination
from earshot.llm.extraction import extract_main_text
from earshot.llm.familiarity import fit_ngram_novelty
from earshot.llm.jaccard import JaccardJoin, SimilarityConfig
from earshot.llm.language import fit_language_model
from earshot.llm.packing import pack_batches
from earshot.llm.quality import QualityModel, fit_quality
from earshot.llm.search import search
from earshot.llm.secret_scan import SECRET_RULES, find_secrets
from earshot.llm.sieve import semi_join_keys
from earshot.llm.simhash import HammingJoin, fingerprint
from earshot.llm.tables import in_fold, read_corpus_table, select_texts
from earshot.llm.text_stats import text_stats
from earshot.llm.token_files import read_token_files, write_token_files
from earshot.llm.tokens import Vocabulary
from earshot.llm.toxicity import fit_toxicity
from earshot.sources.workspace import new_temp_path, materialize

TOXIC_SCORE = 0.5
GOOD_SCORE = 0.7


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, max_examples: int = 200_000
) -> DataFrame:
    """Score every document for toxicity; a fifth of them are ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, labels.filter(~held_out), max_examples)
    return _predict_held_out(docs, held_out, model.score("text"), TOXIC_SCORE)


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    output_dir = output or new_temp_path(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, Vocabulary.load(spark, tokenizer_file), end_id)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Report whether each document contains a benchmark item, and its highest-coverage item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return Contamination.find(docs, benchmark, min_match, threshold).report()


def near_duplicate_components(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 4,
    threshold: float = 0.85,
) -> DataFrame:
    """Label every document with the smallest id in its connected component of near duplicates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin.of(docs, SimilarityConfig(shingle_words, threshold)).components()


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of them are ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = fit_language_model(docs.filter(~held_out)).identify("text")
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def fingerprint_classes(
    spark: SparkSession, data_dir: str, *, radius: int = 3
) -> DataFrame:
    """Fingerprint every document and cluster those within a Hamming distance of ``radius``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text").alias("fingerprint"))
    )
    return HammingJoin.of(fingerprints, radius).classes()


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; the labels of a quarter of them are ``held_out``."""
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = in_fold(2, 4)
    docs = read_corpus_table(spark, data_dir, "documents")
    model, _, stats_df = fit_quality_from_labels(docs, labels.filter(~held_out))
    return _predict_held_out(stats_df, held_out, model.score(col("stats")), GOOD_SCORE)


def length_bucket_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Pack all document tokens into length-bucketed training batches that minimize padding."""
    lengths = compute_token_lengths(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file
    )
    return pack_batches(lengths, max_length, n_buckets, token_budget)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ``spans`` of every document's secrets, and count and hash the plaintext findings.

    A span covers the full match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", find_secrets("text").alias("findings")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_RULES
        ),
        sha2(format_spans(filter_by_kind(*SECRET_RULES)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def reply_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every assistant turn into a training example, with the preceding turns as context."""
    return expand_replies(read_corpus_table(spark, data_dir, "conversations"))


def best_matching_documents(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return the top ``n`` documents for each benchmark item, ranked by BM25."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return search(docs, read_corpus_table(spark, data_dir, "benchmark"), n)


def phrase_collocations(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 2000,
    max_words: int = 4,
    min_count: int = 30,
) -> DataFrame:
    """Return the top ``n`` collocations for each language, ranked by association score."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mine_collocations(docs, n, max_words, min_count)


def fit_quality_from_labels(
    docs: DataFrame, labels: DataFrame
) -> tuple[QualityModel, Column, DataFrame]:
    """Fit a quality model using documents with ``quality`` 1 as positives. Labels of 0 are ignored.

    Also returns the model's feature expression and a DataFrame of ``stats`` by ``doc_id``.
    """
    positive_ids = labels.filter("quality = 1 AND doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id)"
    )
    texts = select_texts(docs)
    stats = text_stats(
        "text", fit_ngram_novelty(semi_join_keys(texts, texts["doc_id"], positive_ids))
    )
    stats_df = materialize(docs.select("doc_id", stats.alias("stats")))
    model = fit_quality(stats_df.join(positive_ids, "doc_id", "left_semi"), stats_df)
    if not model.converged:
        warnings.warn(
            f"the quality fit reached its step limit at risk {model.risk}", stacklevel=2
        )
    return model, stats, stats_df


def compute_token_lengths(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``, including the end-of-document token."""
    n_tokens = (
        Vocabulary.load(docs.sparkSession, tokenizer_file).token_count("text") + 1
    )
    return docs.select("doc_id", n_tokens.alias("n_tokens"))


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
