import base64
import bz2
import gzip
import io
import lzma
import random
import tracemalloc
import zipfile
import zlib
from collections import Counter

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import decoding
from earshot.llm.secret_scan import find_secrets, redact_secrets, scan_text
from earshot.llm.streams import DecompressedChunk
from tests.llm.corpus import VERY_LONG_TEXT, collect_row_counts, documents, prose

# All credentials in this file are dummy values for testing.
ACCESS_KEY = "AKIA" + "MADEUP4TESTS0000"
ASSIGNMENT = "password = 'not-a-real-password'"


def make_zip_archive(text: str) -> bytes:
    """Return a ZIP archive whose second member contains the text."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in [("readme.txt", "nothing here"), ("settings", text)]:
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(char):04X}" for char in text),
    "references": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "full width": lambda text: "".join(chr(ord(char) + 0xFEE0) for char in text),
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "url-safe base64": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "wrapped base64": lambda text: base64.encodebytes(
        b" " * 50 + text.encode()
    ).decode(),
    "utf-16": lambda text: base64.b64encode(text.encode("utf-16-le")).decode(),
    "hex": lambda text: text.encode().hex().upper(),
    "gzip": lambda text: base64.b64encode(
        gzip.compress(text.encode(), mtime=0)
    ).decode(),
    "zlib": lambda text: base64.b64encode(zlib.compress(text.encode())).decode(),
    "deflate": lambda text: base64.b64encode(
        zlib.compress(text.encode())[2:-4]
    ).decode(),
    "zip": lambda text: base64.b64encode(make_zip_archive(text)).decode(),
    "bzip2": lambda text: base64.b64encode(bz2.compress(text.encode())).decode(),
    "xz": lambda text: base64.b64encode(
        lzma.compress(text.encode(), preset=0)
    ).decode(),
    "zstd": lambda text: base64.b64encode(zstandard.compress(text.encode())).decode(),
}
ASCII_ENCODINGS = sorted(set(ENCODERS) - {"full width"})


def secrets_in(text: str) -> list[tuple[str, str]]:
    return [
        (finding.kind, text[finding.value_start : finding.end])
        for finding in scan_text(text)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('"API_Key" :  "abcdefghijkl"', [("assign", "abcdefghijkl")]),
        ("apikey=abcdefghijk token\t= abcdefghijkl", []),
        ("to\N{KELVIN SIGN}en=abcdefghijkl", []),
        ("token=secret: abcdefghijkl", []),
        (f"x{ACCESS_KEY}y {ACCESS_KEY[:17]}", [("access", ACCESS_KEY)]),
        (
            "\U0001f600 g0123456789abcdefg 0123456789abcde",
            [("hex", "0123456789abcdef")],
        ),
        (
            "token=0123456789abcdef",
            [("assign", "0123456789abcdef"), ("hex", "0123456789abcdef")],
        ),
        (prose(1) + " 50% of C:\\new &amp; Donaudampfschifffahrtsgesellschaft", []),
    ],
)
def test_detects_plaintext_secrets(text, expected):
    assert secrets_in(text) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(ASCII_ENCODINGS), max_size=2),
    st.sampled_from(sorted(ENCODERS)),
)
def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(
    inner_encodings, outer_encoding
):
    encoded = ACCESS_KEY
    for name in [*inner_encodings, outer_encoding]:
        encoded = ENCODERS[name](encoded.replace("\n", ""))
    finding = next(
        match
        for match in scan_text(f"é: {encoded} end")
        if match.kind == "encoded_access"
    )
    assert 3 <= finding.start < finding.end <= 3 + len(encoded)


def test_spans_cover_only_the_encoded_secret():
    assert secrets_in("?token%3Dabc%252Bdefghijkl&b") == [
        ("encoded_assign", "abc%252Bdefghijkl")
    ]
    encoded = base64.b64encode(f"{'.' * 30}{ACCESS_KEY}X{'.' * 30}".encode()).decode()
    (finding,) = scan_text(f"see x/{encoded}")
    assert (finding.start, finding.end, finding.encodings) == (
        6 + 40,
        6 + 68,
        ["base64"],
    )
    nested = ENCODERS["url"](ENCODERS["gzip"](ASSIGNMENT))
    assert scan_text(nested)[0].encodings == ["url", "base64", "gzip"]


@pytest.mark.parametrize("name", ["token = '", "%74oken%3D"])
def test_assignment_span_starts_at_key_name(name):
    (finding,) = scan_text(f"é {name}not-a-real-token")
    assert (finding.start, finding.value_start, finding.end) == (
        2,
        2 + len(name),
        18 + len(name),
    )


def test_plaintext_secret_next_to_escape_is_reported_once():
    assert secrets_in(f"a%20b {ACCESS_KEY}") == [("access", ACCESS_KEY)]


def test_decoding_stops_when_layer_decodes_to_itself(monkeypatch):
    def identity_inflate(kind, chunks):
        return [DecompressedChunk(content := "".join(chunks), len(content), True)]

    monkeypatch.setattr(decoding, "inflate", identity_inflate)
    layers = list(
        decoding.decode_layers(ENCODERS["gzip"]("a stream that holds itself"))
    )
    assert [layer.encoding for layer in layers].count("gzip") <= 1


@pytest.mark.parametrize("compress", [gzip.compress, bz2.compress, zstandard.compress])
def test_decompression_bomb_is_reported_as_unread(compress):
    bomb = base64.b64encode(compress(b" " * 20_000_000)).decode()
    findings = scan_text(f"{bomb} {ENCODERS['gzip'](ACCESS_KEY)}", allowance=10**7)
    assert [finding.kind for finding in findings] == ["unread", "encoded_access"]


@pytest.mark.parametrize("wrapping", ["zip", "deflate"])
def test_zip_and_raw_deflate_are_scanned_within_decompression_limit(wrapping):
    (finding,) = scan_text(ENCODERS[wrapping](ASSIGNMENT))
    assert (finding.kind, finding.encodings) == ("encoded_assign", ["base64", wrapping])
    bomb = ENCODERS[wrapping](" " * 20_000_000)
    assert "unread" in {finding.kind for finding in scan_text(bomb, allowance=10**7)}


def test_scans_both_ends_of_large_stream_with_bounded_memory():
    encoded = ENCODERS["gzip"](ASSIGNMENT + " " * 50_000_000 + ACCESS_KEY)
    tracemalloc.start()
    kinds = [finding.kind for finding in scan_text(encoded)]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kinds == ["encoded_assign", "encoded_access"] and peak < 30_000_000


@pytest.mark.parametrize("wrapping", ASCII_ENCODINGS)
def test_windowed_scan_matches_single_window_scan(monkeypatch, wrapping):
    filler = prose(0, 300)
    texts = [
        ENCODERS["gzip"](
            ". " * shift + ENCODERS[wrapping](ENCODERS["zlib"](filler + secret))
        )
        for shift, secret in [(0, ACCESS_KEY), (217, ASSIGNMENT), (301, "")]
    ]
    encoded = ENCODERS[wrapping](ASSIGNMENT)
    texts += [
        ENCODERS["gzip"](f"{'.' * offset} {encoded} {filler}")
        for offset in range(200, 600, 23)
    ]
    expected = list(map(secrets_in, texts))
    kinds = [
        {kind for kind, _ in findings} - {"encoded_hex"} for findings in expected[:4]
    ]
    assert kinds == [{"encoded_access"}, {"encoded_assign"}, set(), {"encoded_assign"}]
    monkeypatch.setattr(decoding, "WINDOW", 301)
    monkeypatch.setattr(decoding, "MARGIN", 128)
    assert list(map(secrets_in, texts)) == expected


@pytest.mark.parametrize(
    "escape", ["%" + "25" * 300 + "41", "\\" + "x5c" * 300 + "x41"]
)
def test_deeply_nested_escape_does_not_copy_full_line_per_layer(escape):
    line = f"{prose(1, 4000)} {escape} {prose(2, 4000)}"
    _, *layers = decoding.decode_layers(line)
    assert max(len(layer.content) for layer in layers) < 1000
    assert any(" A " in layer.content for layer in layers)
    assert all(
        finding.end - finding.start <= len(escape) for finding in scan_text(line)
    )


def test_random_base64_has_no_false_positives():
    rng = random.Random(0)
    payloads = (
        base64.b64encode(rng.randbytes(rng.randrange(15, 200))) for _ in range(2000)
    )
    assert scan_text(b" ".join(payloads).decode()) == []


def test_edge_case_rows_are_scanned_and_redacted_independently(spark):
    cases = [
        (None, None),
        ("", ""),
        ("3.14159265358979323846", "3.14159265358979323846"),
        (ACCESS_KEY, "[SECRET]"),
        (ACCESS_KEY, "[SECRET]"),
        (f"{VERY_LONG_TEXT} {ASSIGNMENT}.", f"{VERY_LONG_TEXT} password = '[SECRET]'."),
        (
            "é token=0123456789abcdefx " + ENCODERS["url"](ACCESS_KEY),
            "é token=[SECRET] [SECRET]",
        ),
    ]
    docs = documents(spark, [(None, text) for text, _ in cases])
    finding_counts = [
        len(row[0]) for row in docs.select(find_secrets("text")).collect()
    ]
    assert finding_counts == [0, 0, 1, 1, 1, 1, 3]
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert collect_row_counts(redacted, "text") == Counter((text,) for _, text in cases)
