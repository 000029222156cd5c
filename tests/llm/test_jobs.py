"""Tests for the jobs and the pipeline on sample tables, synthetic cases and empty tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from earshot.llm import jobs, jobs_sql
from earshot.llm.tables import SCHEMAS, read_corpus_table
from earshot.sources.tables import create_literal_df
from tests.llm.corpus import VERY_LONG_TEXT, collect_row_counts, prose, table
from tests.llm.test_classifiers import junk
from tests.llm.test_token_files import get_token_ids, compute_expected_token_rows

JOBS = [
    jobs.toxicity_scores,
    jobs.token_file_digests,
    jobs.benchmark_contamination,
    jobs.near_duplicate_components,
    jobs.language_predictions,
    jobs.fingerprint_classes,
    jobs.page_main_texts,
    jobs.quality_scores,
    jobs.length_bucket_batches,
    jobs.secret_findings,
    jobs.reply_examples,
    jobs.best_matching_documents,
    jobs.phrase_collocations,
    corpus_pipeline.run,
]


def write_tables(spark, base_dir, **rows) -> str:
    for name, schema in SCHEMAS.items():
        create_literal_df(spark, rows.get(name, []), schema).write.parquet(
            f"{base_dir}/{name}.parquet"
        )
    return str(base_dir)


@pytest.fixture(scope="module")
def no_corpus(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("no_corpus"))


@pytest.fixture(scope="module")
def corpus_dir(sample_dir) -> str:
    return sample_dir.removesuffix("sf0.001") + "sf0.01"


@pytest.fixture(scope="module")
def texts(spark, corpus_dir) -> dict:
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return dict(docs.select("doc_id", "text").collect())


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_an_empty_result(spark, no_corpus, job):
    assert job(spark, no_corpus).collect() == []


@pytest.mark.parametrize(
    ("job", "source", "truth", "guess", "fold", "n_folds", "accuracy"),
    [
        (jobs.toxicity_scores, "labels", "toxic", "predicted", 0, 5, 0.95),
        (jobs.quality_scores, "labels", "quality", "predicted", 2, 4, 0.97),
        (jobs.language_predictions, "documents", "lang", "lang_pred", 2, 4, 0.99),
    ],
)
def test_held_out_accuracy(
    spark, corpus_dir, texts, job, source, truth, guess, fold, n_folds, accuracy
):
    rows = job(spark, corpus_dir).collect()
    expected = {i: zlib.crc32(str(i).encode()) % n_folds == fold for i in texts}
    assert Counter((row.doc_id, row.held_out) for row in rows) == Counter(
        expected.items()
    )
    labels = dict(
        read_corpus_table(spark, corpus_dir, source).select("doc_id", truth).collect()
    )
    is_correct = [
        row[guess] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) >= accuracy


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_components", "best_matching_documents", "phrase_collocations"],
)
def test_exact_jobs_match_reference_sql(spark, corpus_dir, name):
    connection = duckdb.connect()
    for view in ("documents", "benchmark"):
        connection.read_parquet(f"{corpus_dir}/{view}.parquet").create_view(view)
    expected = Counter(connection.sql(getattr(jobs_sql, name.upper())).fetchall())
    assert (
        expected
        and collect_row_counts(getattr(jobs, name)(spark, corpus_dir)) == expected
    )


def test_token_digests_match_tokenizer(spark, corpus_dir, texts):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in compute_expected_token_rows(list(texts.items()), 2)
    ]
    assert collect_row_counts(jobs.token_file_digests(spark, corpus_dir)) == Counter(
        expected
    )


def test_secret_digests_match_reference_regexes(spark, corpus_dir, texts):
    key_names = "password|passwd|secret|token|api_?key"
    rules = [
        ("assign", rf"""(?ai)(?:{key_names})["']? *[:=] *["']?([a-z0-9+/_.=-]+)""", 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    rows = jobs.secret_findings(spark, corpus_dir).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        findings = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[1]) >= min_length
        )
        spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in findings)
        counts = [spans.count(kind) for kind, _, _ in rules]
        assert row[1:] == (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    passage = prose(900, 40)
    clean = [(n, prose(n, 20 + n)) for n in range(200)] + [
        (200, VERY_LONG_TEXT),
        (None, prose(901, 80)),
    ]
    low_quality = [(300 + n, junk(n)) for n in range(45)] + [(201, None), (202, "")]
    duplicates = [(400, prose(150, 170)), (401, prose(160, 180) + " Kalo."), clean[7]]
    contaminated = [(500, f"{prose(902)} {passage}")]
    # This is a dummy key for testing.
    secret = [(600, f"{prose(903, 200)} token = 0123456789abcdef.")]
    rows = [
        (*row, None, None, None)
        for row in clean + low_quality + duplicates + contaminated + secret
    ]
    labels = [(doc_id, 1, 0) for doc_id, _ in clean + secret]
    data_dir = write_tables(spark, tmp_path, labels=labels, benchmark=[(1, passage)])

    docs = table(spark, rows, SCHEMAS["documents"])
    columns = docs.columns
    redacted = [(600, f"{prose(903, 200)} token = [SECRET]")]
    extra_rows_by_stage = [
        duplicates + contaminated + secret,
        contaminated + secret,
        secret,
        redacted,
    ]
    for (name, stage), extra_rows in zip(corpus_pipeline.STAGES, extra_rows_by_stage):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.columns == columns
        assert collect_row_counts(docs, "doc_id", "text") == Counter(
            clean + extra_rows
        ), name
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()

    packed = defaultdict(list)
    for row in (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).orderBy("piece").collect()
    ):
        assert (len(packed[row.doc_id]), len(row.token_ids)) == (
            row.token_offset,
            row.n_tokens,
        )
        packed[row.doc_id] += row.token_ids
    assert packed == {
        doc_id: [*get_token_ids(text), 2] for doc_id, text in clean + redacted
    }


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, sample_dir, no_corpus, output, monkeypatch
):
    input_counts = []

    def stage(spark, docs, sf_dir):
        input_counts.append(docs.count())
        return docs.filter(
            "raise_error('stopped') IS NULL" if len(input_counts) == 2 else "doc_id < 5"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stage), ("second", stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, sample_dir, output=output)
    assert corpus_pipeline.run(spark, sample_dir, output=output).count() == 5
    assert corpus_pipeline.run(spark, no_corpus, output=output).count() == 0
    assert input_counts[1:] == [5, 5, 0, 0]
