import io
import os
import struct
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from earshot.llm import token_files, tokens
from earshot.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from earshot.llm.token_files import read_token_files, write_token_files
from earshot.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import VERY_LONG_TEXT, documents, prose

if "TOKENIZER_DIR" not in os.environ:
    pytest.fail(
        "set TOKENIZER_DIR to the folder that holds the vocabularies", pytrace=False
    )
TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_JSON = (TOKENIZER_DIR / tokens.DEFAULT_VOCABULARY).read_text()
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = Encoder(TOKENIZER_JSON)
TEXT_FRAGMENTS = [
    *"aB'sT.,!*7 \n\x0b\x1c\xa0\0ΣİßÉ你\N{COMBINING ACUTE ACCENT}",
    "'re",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=15).map("".join)


def get_token_ids(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encoder_matches_tokenizer(
    tokenizer: Tokenizer, encoder: Encoder, texts: list[str]
):
    ids, lengths = encoder.encode(pa.array(texts))
    expected = [get_token_ids(text, tokenizer) for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def collect_token_rows(df) -> list[tuple]:
    rows = sorted(df.collect(), key=lambda row: row.start)
    assert all(4 * row.n_tokens == len(row.token_ids) for row in rows)
    return [
        (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in rows
    ]


def compute_expected_token_rows(rows: list[tuple], end_id: int) -> list[tuple]:
    sorted_docs = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    ids = [[*get_token_ids(text), end_id] for _, text in sorted_docs]
    return list(
        zip(
            (doc_id for doc_id, _ in sorted_docs),
            accumulate(map(len, ids), initial=0),
            ids,
        )
    )


@search_settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_encoder_with_word_cache_matches_tokenizer(texts):
    assert ENCODER.caches_words
    assert_encoder_matches_tokenizer(TOKENIZER, ENCODER, texts)


def test_cache_resets_when_full(monkeypatch):
    for name, size in {
        "CACHE_SLOTS": 256,
        "CACHE_IDS": 300,
        "WORDS_AT_ONCE": 64,
    }.items():
        monkeypatch.setattr(tokens, name, size)
    assert_encoder_matches_tokenizer(
        TOKENIZER, Encoder(TOKENIZER_JSON), [prose(1, 2000), "x1" * 900, prose(1, 99)]
    )


def test_whitespace_preserving_tokenizer_bypasses_word_cache():
    tokenizer_json = (TOKENIZER_DIR / "byte_bpe_50k.json").read_text()
    encoder = Encoder(tokenizer_json)
    assert not encoder.caches_words
    assert_encoder_matches_tokenizer(
        Tokenizer.from_str(tokenizer_json), encoder, [prose(1), "", "a  b\n"]
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_round_trip_returns_sorted_documents_with_offsets(
    spark, settings, output, end_id
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n * 37 % 101 - 50, prose(n, n)) for n in range(101)]
    rows += [
        (200, None),
        (201, ""),
        (60, VERY_LONG_TEXT),
        (None, "no place"),
        (7, "again"),
        rows[0],
    ]
    docs = documents(spark, rows)
    manifest = write_token_files(
        docs, output, Vocabulary.load(spark), end_id, 200, 1000
    )
    expected = compute_expected_token_rows(rows, end_id)
    assert manifest.count() > 8
    assert collect_token_rows(read_token_files(spark, output)) == expected
    expected_subset = [row for row in expected if row[0] in (-50, 7, 201)]
    assert (
        collect_token_rows(read_token_files(spark, output, [201, 7, 7, -50, 999]))
        == expected_subset
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, output, Vocabulary.load(spark), end_id)


def test_files_from_failed_task_attempts_are_ignored(spark, monkeypatch, tmp_path):
    write_file = token_files._write_file

    def fail_once(*args):
        file_metadata = write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")
        return file_metadata

    monkeypatch.setattr(token_files, "_write_file", fail_once)
    rows = [(n, prose(n)) for n in range(10)]
    output_dir = tmp_path / "with space"
    manifest = write_token_files(
        documents(spark, rows), str(output_dir), Vocabulary.load(spark), 2
    )
    assert len(list(output_dir.glob("*.zst"))) == 2 * manifest.count()
    assert collect_token_rows(
        read_token_files(spark, str(output_dir))
    ) == compute_expected_token_rows(rows, 2)


@pytest.fixture
def three_frames() -> tuple[bytes, np.ndarray]:
    ids = np.random.default_rng(0).integers(50_000, size=(3, 100))
    stream = io.BytesIO()
    writer = FrameWriter(stream, 2)
    for frame, content in enumerate(ids):
        writer.add_frame(
            np.array([2 * frame, 2 * frame + 1]), np.array([30, 70]), content
        )
    writer.finish()
    return stream.getvalue(), ids


def test_standard_zstd_decoder_reads_raw_token_ids(three_frames):
    content, ids = three_frames
    reader = zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    )
    assert reader.read() == ids.astype("<u2").tobytes()
    assert struct.unpack("<IBI", content[-9:]) == (4, 0x80, 0x8F92EAB1)


def test_corruption_is_detected_and_isolated_to_one_frame(three_frames):
    content, ids = three_frames
    corrupted = bytearray(content)
    corrupted[50] ^= 1
    reader = FrameReader(io.BytesIO(corrupted))
    assert next(reader.documents(np.array([3]))).tolist() == ids[1, 30:].tolist()
    with pytest.raises(CorruptFileError, match="checksum"):
        next(reader.documents(np.array([0])))
    for truncated in (content[:-1], content[:4]):
        with pytest.raises(CorruptFileError):
            FrameReader(io.BytesIO(truncated))
