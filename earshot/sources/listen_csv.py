"""Parsing and validation for CSV exports of the listens table.

Spark's CSV reader is too permissive to account for every line: it silently repairs stray quotes,
replaces undefined bytes and drops whitespace-only lines. The files are therefore split by the text
reader, and each line is decoded, validated and cast here with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    decode,
    expr,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    translate,
    try_url_decode,
    when,
)

from earshot.functions.dates import date_key, parse_signup_date
from earshot.sources.workspace import broadcast_if_small, materialize

# The export format: encoding, header, and the column name and type of each field.
ENCODING = "windows-1252"
HEADER = ",userId,artistId,artist,plays,gender,age,country,signupDate"
FIELDS = {
    "row_id": "bigint",
    "user_id": "string",
    "artist_id": "string",
    "artist": "string",
    "plays": "bigint",
    "gender": "string",
    "age": "double",
    "country": "string",
    "signup_day": "date",
}

REJECTION_REASONS = ("encoding", "structure", "number", "date")
LINES_PER_CHUNK = 1_000_000

_CHUNK_PATH_PATTERN = r"/file_name=([^/]+)/piece=([^/]+)/[^/]+\z"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_NUMBER_PATTERNS = {
    "bigint": r"\A-?[0-9]{1,18}\z",
    "double": r"\A-?[0-9]++(?:\.[0-9]++)?\z",
}
# One RFC 4180 field. Possessive quantifiers keep matching linear however long the line is.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def restore_export(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write archived lines (``listen_lines``) back out as CSV files, preserving their bytes.

    Each file becomes a partition ``file_name=<name>``. Large files are split into chunks
    (``piece=<n>``) so that no single task writes all of one. In order, the chunks contain exactly
    the file's lines. Chunk 0 starts with line 1, so a file missing that line starts at chunk 1.
    """
    headerless_files = (
        lines.groupBy("file_name")
        .agg(expr("int(NOT bool_or(line_no = 1)) AS first_piece"))
        .filter("first_piece = 1")
    )
    chunk_index = f"floor((line_no - 1) / {lines_per_piece})"
    (
        lines.join(broadcast_if_small(headerless_files), "file_name", "left")
        .selectExpr(
            "*",
            f"{chunk_index} + if(line_no > 0, coalesce(first_piece, 0), 0) AS piece",
        )
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .selectExpr("file_name", "piece", "string(raw_line) AS value")
        .write.partitionBy("file_name", "piece")
        .text(folder)
    )


def read_export(
    spark: SparkSession, folder: str, encoding: str = ENCODING
) -> DataFrame:
    """Read and validate every line of the CSV files under ``folder``, adding its ``file_name``.

    The first line of each file gets the outcome 'header', regardless of its content. For a chunked
    file, that is the first line of chunk 0.
    """
    return with_file_names(materialize(scan_export(spark, folder, encoding)))


def scan_export(
    spark: SparkSession, folder: str, encoding: str = ENCODING
) -> DataFrame:
    """Validate every line, adding its ``path`` and, in a file's first split, its ``position``.

    Positions are only valid within one scan, so materialize the result before comparing them.
    """
    lines = (
        spark.read.schema("value string")
        .text(folder, recursiveFileLookup=True)
        .selectExpr(
            "_metadata.file_path AS path",
            "if(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS position",
            "binary(value) AS raw_line",
        )
    )
    return validate_lines(lines, encoding)


def with_file_names(scanned_lines: DataFrame) -> DataFrame:
    """Add ``file_name`` to the materialized result of :func:`scan_export` and mark its headers."""
    chunk_index = regexp_extract(_url_decode(col("path")), _CHUNK_PATH_PATTERN, 2)
    files = scanned_lines.groupBy("path").agg(
        when(chunk_index.isin("", "0"), F.min("position")).alias("header_position"),
        _extract_file_name(col("path")).alias("file_name"),
    )
    joined = scanned_lines.join(broadcast_if_small(files), "path", "left")
    return _mark_headers(joined, "position = header_position")


def validate_archived_lines(lines: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Like :func:`read_export`, for a table or a stream with the ``listen_lines`` schema."""
    return _mark_headers(validate_lines(lines, encoding), "line_no = 1")


def validate_lines(lines: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Parse each ``raw_line`` into typed fields and add its validation ``outcome``.

    The outcome is the first match among 'blank', the ``REJECTION_REASONS`` in order, and
    'accepted'. ``encoding`` is any single-byte encoding that extends ASCII.
    """
    latin1_chars, target_chars = _build_translation_table(encoding)
    latin1 = decode("raw_line", "ISO-8859-1")
    is_ascii = octet_length(latin1) == length("raw_line")
    text = when(is_ascii, latin1).otherwise(
        translate(latin1, latin1_chars, target_chars)
    )
    decoded = lines.withColumn("text", concat(text, lit(",")))
    fields = when(
        col("text").rlike(rf"\A(?:{_FIELD_PATTERN},){{{len(FIELDS)}}}\z"),
        regexp_extract_all("text", lit(f"({_FIELD_PATTERN}),")),
    )
    parsed = _with_columns_evaluated_once(decoded, {"fields": fields}).withColumns(
        {
            f"{name}_text": _unquote_field(f"fields[{i}]")
            for i, name in enumerate(FIELDS)
        }
    )
    typed = _with_columns_evaluated_once(
        parsed,
        {
            name: _cast_field(col(f"{name}_text"), dtype)
            for name, dtype in FIELDS.items()
        },
    )
    outcome = f"""
        CASE WHEN length(raw_line) = 0 THEN 'blank'
             WHEN contains(text, '{_REPLACEMENT_CHAR}') THEN 'encoding'
             WHEN fields IS NULL THEN 'structure'
             WHEN row_id IS NULL
               OR plays IS NULL AND plays_text IS NOT NULL
               OR age IS NULL AND age_text IS NOT NULL THEN 'number'
             WHEN signup_day IS NULL THEN 'date'
             ELSE 'accepted'
        END AS outcome
    """
    return typed.selectExpr(*lines.columns, *FIELDS, outcome)


def get_accepted_rows(validated_lines: DataFrame) -> DataFrame:
    """Return the typed listens table, with one row per accepted line."""
    accepted = validated_lines.filter("outcome = 'accepted'")
    return accepted.select(*FIELDS, date_key("signup_day").alias("signup_key"))


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine: ``file_name``, ``reason`` and the original ``raw_line``."""
    rejected = validated_lines.filter(col("outcome").isin(*REJECTION_REASONS))
    return rejected.selectExpr("file_name", "outcome AS reason", "raw_line")


def _mark_headers(validated_lines: DataFrame, header_condition: str) -> DataFrame:
    outcome = f"if({header_condition}, 'header', outcome) AS outcome"
    return validated_lines.selectExpr("file_name", "raw_line", *FIELDS, outcome)


def _build_translation_table(encoding: str) -> tuple[str, str]:
    """Return the non-ASCII bytes decoded as Latin-1 and as ``encoding``.

    Spark decodes Latin-1 in any session, but other single-byte encodings only in legacy mode.
    """
    if len("é€あ".encode(encoding, "replace")) != 3:
        raise ValueError(f"{encoding} is not a single-byte encoding")
    non_ascii_bytes = bytes(range(128, 256))
    return non_ascii_bytes.decode("latin-1"), non_ascii_bytes.decode(
        encoding, "replace"
    )


def _with_columns_evaluated_once(
    df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Add expensive columns through a generator, so that downstream filters reuse their values.

    Predicate pushdown through a plain projection re-evaluates the expression at every reference.
    """
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(row)))


def _unquote_field(field: str) -> Column:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')""")


def _cast_field(text: Column, dtype: str) -> Column:
    if dtype == "date":
        return parse_signup_date(text)
    if dtype in _NUMBER_PATTERNS:
        return when(text.rlike(_NUMBER_PATTERNS[dtype]), text.try_cast(dtype))
    return text


def _extract_file_name(path: Column) -> Column:
    """Return the basename, or the original file name for a chunk from :func:`restore_export`."""
    original_name = regexp_extract(_url_decode(path), _CHUNK_PATH_PATTERN, 1)
    basename = substring_index(_url_decode(path), "/", -1)
    return when(original_name != "", _url_decode(original_name)).otherwise(basename)


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
