"""All CSV lines in these tests, including the corrupt ones, are synthetic."""

from datetime import date

import pytest

from earshot.plans.ingest import ingest_listen_csv
from earshot.sources import listen_csv
from earshot.sources.outputs import get_current_release
from earshot.sources.tables import read_table
from tests.checks import assert_tables_equal, to_sorted_rows
from tests.datasets import (
    make_listen_lines,
    make_arrow_table,
    csv_line,
    make_listen_row,
)

HEADER = listen_csv.HEADER.encode()
DATE_FIELD = b'"Mar 7, 2006"'


def make_csv_line(
    row_id=b"1", artist=b"band", plays=b"3", age=b"25.0", day=DATE_FIELD
) -> bytes:
    return b",".join([row_id, b"user", b"", artist, plays, b"f", age, b"Norland", day])


LINES_BY_OUTCOME = {
    "accepted": [
        make_csv_line(),
        make_csv_line(row_id=b'"-007"', plays=b'""', age=b""),
        make_csv_line(plays=b"9" * 18, age=b"-3"),
        make_csv_line(artist=b'"' + b'a,""' * 20_000 + b'"'),
        make_csv_line(artist=b'"ends in \\"'),
        make_csv_line(artist=b"\x00\x85"),
        make_csv_line(day=b'"FEB 29, 2008"'),
    ],
    "blank": [b""],
    "encoding": [
        make_csv_line(artist=bytes([byte])) for byte in b"\x81\x8d\x8f\x90\x9d"
    ]
    + [b"\x81"],
    "structure": [
        b" ",
        make_csv_line() + b",",
        make_csv_line() + b" ",
        make_csv_line()[:-1],
        make_csv_line()[2:],
        make_csv_line(artist=b'mid"quote'),
        make_csv_line(artist=b'"a"b'),
        make_csv_line(artist=b' "a"'),
        make_csv_line(artist=b'"a\\"b"'),
    ],
    "number": [
        HEADER,
        b",,,,,,,,",
        b"\xef\xbb\xbf" + make_csv_line(),
        *(
            make_csv_line(row_id=text)
            for text in (b"", b"+1", b"1.0", b" 1", b"1" * 19, b"\xb2")
        ),
        *(make_csv_line(plays=text) for text in (b"1e3", b"-", b"3 ", b"3\x85")),
        *(make_csv_line(age=text) for text in (b"nan", b"25.", b".5", b"2e1", b"25d")),
    ],
    "date": [
        make_csv_line(day=text)
        for text in (
            b"",
            b'"Feb 30, 2007"',
            b'"March 7, 2006"',
            b'"Mar 7, 2006 "',
            b"2006-03-07",
        )
    ],
}


def validate_lines(spark, lines: list[bytes]):
    table = make_arrow_table(
        "listen_lines", make_listen_lines({"f.csv": [HEADER, *lines]})
    )
    return listen_csv.validate_archived_lines(spark.createDataFrame(table))


def test_validation_assigns_first_matching_outcome(spark):
    expected = {
        raw: outcome for outcome, lines in LINES_BY_OUTCOME.items() for raw in lines
    }
    validated_df = validate_lines(spark, list(expected)).filter("outcome != 'header'")
    assert dict(to_sorted_rows(validated_df.select("raw_line", "outcome"))) == expected


def test_decoding_preserves_field_values(spark):
    all_chars = bytes(range(14, 256)).decode("windows-1252", "ignore")
    artists = [all_chars, " padded ", '"', '""', "a,b", "back\\slash", "zoë’s", "NULL"]
    lines = [
        csv_line(make_listen_row(n, "u", artist, None))
        for n, artist in enumerate(artists)
    ]
    rows = sorted(listen_csv.get_accepted_rows(validate_lines(spark, lines)).collect())
    assert [row.artist for row in rows] == artists
    assert rows[0][4:] == (None, "f", 25.0, "Norland", date(2006, 3, 7), 20060307)


def test_restore_export_preserves_bytes_and_line_order(spark, tmp_path):
    lines = [
        b"any \x81 header",
        *(raw for group in LINES_BY_OUTCOME.values() for raw in group),
    ]
    table = make_arrow_table("listen_lines", make_listen_lines({"f.csv": lines})[::-1])
    listen_csv.restore_export(spark.createDataFrame(table), str(tmp_path / "export"))
    (part_file,) = (tmp_path / "export").rglob("part-*")
    assert part_file.read_bytes() == b"\n".join(lines) + b"\n"


@pytest.mark.parametrize("first_line", [1, 2])
def test_part_files_contain_exactly_the_source_lines(spark, tmp_path, first_line):
    lines = [HEADER, *(make_csv_line(b"%d" % n) for n in range(2, 9))]
    table = make_arrow_table(
        "listen_lines", make_listen_lines({"f.csv": lines})[first_line - 1 :]
    )
    export_dir = tmp_path / "export"
    listen_csv.restore_export(
        spark.createDataFrame(table), str(export_dir), lines_per_piece=3
    )
    parts = [part_file.read_bytes() for part_file in sorted(export_dir.rglob("part-*"))]
    assert len(parts) == 3
    assert b"".join(parts).splitlines() == lines[first_line - 1 :]
    accepted_df = listen_csv.get_accepted_rows(
        listen_csv.read_export(spark, str(export_dir))
    )
    assert sorted(row.row_id for row in accepted_df.collect()) == list(range(2, 9))


def test_read_export_preserves_lines_across_input_splits(
    spark, messy_dir, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "3000"})
    lines_df = read_table(spark, messy_dir, "listen_lines")
    listen_csv.restore_export(lines_df, str(tmp_path / "export"), lines_per_piece=100)
    export_df = listen_csv.read_export(spark, str(tmp_path / "export"))
    assert (
        export_df.rdd.getNumPartitions()
        > len(list((tmp_path / "export").rglob("part-*")))
        > 3
    )
    assert_tables_equal(
        export_df.filter("outcome != 'header'"),
        listen_csv.validate_archived_lines(lines_df).filter("outcome != 'header'"),
    )


def test_reingesting_csv_directory_overwrites_listens_and_quarantine(
    spark, tmp_path, output
):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "empty.csv").write_bytes(b"")

    def ingest(lines: list[bytes]):
        (csv_dir / "day 1.csv").write_bytes(b"\r\n".join(lines))
        ingest_listen_csv(spark, "unused", csv_folder=str(csv_dir), output=output)
        release = get_current_release(spark, output)
        row_ids_df = release.read("listens").select("row_id")
        return to_sorted_rows(row_ids_df), to_sorted_rows(release.read("quarantine"))

    assert ingest(
        [make_csv_line(b"1"), make_csv_line(b"2"), b"", b" ", make_csv_line(b"2")]
    ) == (
        [(2,), (2,)],
        [("day 1.csv", "structure", b" ")],
    )
    assert ingest([b"", make_csv_line(b"3")]) == ([(3,)], [])


def test_read_export_supports_only_single_byte_encodings(spark, tmp_path):
    (tmp_path / "f.csv").write_bytes(
        HEADER + b"\n" + make_csv_line(artist="Кино".encode("koi8-r"))
    )
    validated_df = listen_csv.read_export(spark, str(tmp_path), "koi8-r")
    assert listen_csv.get_accepted_rows(validated_df).first().artist == "Кино"
    with pytest.raises(ValueError, match="single-byte"):
        listen_csv.read_export(spark, str(tmp_path), "utf-8")
