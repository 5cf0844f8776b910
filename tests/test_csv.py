"""Tests for writing and reading CSV extracts and validating delivered files."""

import gzip
import random
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from dockhand.functions.columns import column
from dockhand.operators.ordered import GROUP_ROWS_SETTING
from dockhand.sources import extracts, strict_csv
from dockhand.sources.blocks import FILE_BYTES_SETTING
from dockhand.sources.delivered import (
    parse_delivery,
    parse_flat_files,
    read_delivered_files,
    read_delivery,
)
from dockhand.sources.dialects import EXTRACT_DIALECT, FLAT_FILE
from dockhand.sources.extracts import ExtractFormat
from dockhand.sources.pieces import OpenFiles
from tests.awkward import EDGE_CASE_STRINGS, VENDOR_HEADER
from tests.support import parse_timestamp, sort_rows, to_sorted_rows

FILE_SCHEMA = "file_path string, modified_at timestamp_ntz, content binary"
RECORD = '"1","7","Ada",,"007","1.5","2","No","2024-02-29 10:00:00"'


@pytest.fixture(params=["whole", "in pieces"])
def either_way(request, configure):
    if request.param == "in pieces":
        configure({FILE_BYTES_SETTING: 1})


def vendor_file(
    body: str, run_id: int = 1, part: int = 0, day: int = 1, header=VENDOR_HEADER
):
    path = f"{day:02}-01-2024/VENDORS-RunID-{run_id}-{day:02}012024120000.{part}.csv"
    return path, parse_timestamp(f"2024-01-{day:02} 12:05"), (header + body).encode()


def make_edge_case_strings(count: int) -> list[str | None]:
    rng = random.Random(1)
    characters = ['"', "\\", ",", ";", "\n", "\r", " ", "N", "\0", "é"]
    random_strings = ("".join(rng.choices(characters, k=n % 7)) for n in range(count))
    return [None, *EDGE_CASE_STRINGS, '\\"' * 50_000, *random_strings]


@pytest.mark.parametrize(
    "extract_format", [ExtractFormat(), ExtractFormat(";", "gzip")]
)
def test_round_trip_preserves_all_values(spark, table, folder, extract_format):
    texts = make_edge_case_strings(3000)
    doubles = [None, 0.1 + 0.2, -1.7976931348623157e308, 5e-324, 2e23]
    timestamps = [
        None,
        parse_timestamp("1899-12-30"),
        parse_timestamp("2024-03-10 02:30:00.000001"),
        parse_timestamp("2024-01-01 00:00:00.5"),
    ]
    other_values = [(None, None, None), (True, date(1900, 1, 1), Decimal("-0.10"))]
    rows = [
        (
            text,
            n - 2**63,
            doubles[n % 5],
            timestamps[n % 4],
            *other_values[n % 2],
            texts[-n],
        )
        for n, text in enumerate(texts)
    ] + [(None,) * 8]
    schema = "a string, b bigint, c double, d timestamp_ntz, e boolean, f date, g decimal(9,2)"
    source_df = table(schema + ", h string", *rows)
    assert extract_format.write(source_df, folder / "out") == len(rows)
    assert to_sorted_rows(
        extract_format.read(spark, source_df.schema, folder / "out")
    ) == sort_rows(rows)


def test_each_file_has_header_and_quotes_non_null_values(table, tmp_path):
    df = table('id int, `say "x"` string', (1, None), (2, ""), (3, 'a"\\'))
    ExtractFormat("|", "gzip").write(df.repartition(2), tmp_path / "out")
    files = [
        gzip.decompress(file.read_bytes()).decode()
        for file in tmp_path.glob("out/part-*")
    ]
    assert {file.partition("\n")[0] for file in files} == {'"id"|"say \\"x\\""'}
    records = sorted(line for file in files for line in file.splitlines()[1:])
    assert records == ['"1"|', '"2"|""', '"3"|"a\\"\\\\"']


def test_large_partition_is_split_into_files_with_headers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(extracts, "RECORDS_PER_FILE", 4)
    ExtractFormat().write(spark.range(0, 18, 1, 2), tmp_path / "out")
    files = [file.read_text().split() for file in sorted(tmp_path.glob("out/part-*"))]
    assert {file[0] for file in files} == {'"id"'}
    assert [len(file) - 1 for file in files] == [0, 4, 4, 1, 4, 4, 1]


def test_empty_dataframe_writes_header_only_file(spark, table, tmp_path):
    assert ExtractFormat().write(table("a int, b int"), tmp_path / "out") == 0
    assert [file.read_text() for file in tmp_path.glob("out/part-*")] == ['"a","b"\n']
    assert ExtractFormat().read(spark, "a int, b int", tmp_path / "out").collect() == []


def test_rejects_invalid_delimiter_and_unsupported_type(table, tmp_path):
    with pytest.raises(ValueError, match="delimiter"):
        ExtractFormat('"')
    with pytest.raises(TypeError, match="cannot hold"):
        ExtractFormat().write(table("a int, b binary"), tmp_path / "out")


@pytest.mark.parametrize("record", ['"1"', '"1","2","3"', '"1","two"'])
def test_read_fails_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "part.csv").write_text(f'"a","b"\n{record}\n')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        ExtractFormat().read(spark, "a int, b int", tmp_path).collect()


def reference_parse_csv(body: str, is_flat: bool) -> list[list[str | None]] | None:
    """Parse a headerless CSV body character by character. Return None if quoting is invalid."""
    records, fields = [], []
    while body or fields:
        if is_flat and not fields and body.startswith(("\n", "\r\n")):
            body = body.partition("\n")[2]
            continue
        value = None
        if body.startswith('"'):
            value, body = "", body[1:]
            while (escaped := body.startswith('""' if is_flat else "\\")) or body[
                :1
            ] != '"':
                if len(body) <= escaped:
                    return None
                value = value + body[escaped]
                body = body[escaped + 1 :]
            body = body[1:]
        else:
            while is_flat and body and body[0] not in '",\r\n':
                value, body = (value or "") + body[0], body[1:]
        fields.append(value or None if is_flat else value)
        if body.startswith(","):
            body = body[1:]
        elif not body or body.startswith(("\n", "\r\n")):
            records = [*records, fields]
            fields = []
            body = body.partition("\n")[2]
        else:
            return None
    return records


@pytest.mark.parametrize("dialect", [EXTRACT_DIALECT, FLAT_FILE])
def test_strict_reader_matches_reference_parser_on_random_files(
    table, either_way, dialect
):
    # Most of these files are intentionally malformed.
    fragments = ['"a","b"\n', ",\r\n", '"\n",""\n'] * 3 + [
        '"',
        '""',
        "\\",
        ",",
        "\n",
        "\r",
        "x",
        '"y"',
    ]
    rng = random.Random(9)
    bodies = {str(n): "".join(rng.choices(fragments, k=n % 9)) for n in range(3000)}
    valid_files = {}
    for path, body in bodies.items():
        records = reference_parse_csv(body, dialect is FLAT_FILE)
        if records is not None and all(len(record) == 2 for record in records):
            valid_files[path] = records
    assert 500 < len(valid_files) < 2500

    files_df = table(
        FILE_SCHEMA,
        *((path, None, f"a,b\n{body}".encode()) for path, body in bodies.items()),
    )
    parsed = strict_csv.StrictReader({"a": column, "b": column}, dialect).parse(
        files_df
    )
    expected_counts = (
        (path, len(valid_files[path]) if path in valid_files else None)
        for path in bodies
    )
    assert to_sorted_rows(parsed.verdicts(), "file_path", "records") == sort_rows(
        expected_counts
    )
    expected = (
        (path, *record) for path, records in valid_files.items() for record in records
    )
    assert to_sorted_rows(parsed.records("file_path")) == sort_rows(expected)


def test_reads_flat_files_with_arbitrary_text_from_directory(
    spark, tmp_path, either_way
):
    texts = [text for text in make_edge_case_strings(2000) if text]
    records = (
        '{:05},"{}"'.format(n, text.replace('"', '""')) for n, text in enumerate(texts)
    )
    inbox = tmp_path / "drop zone" / "inbox"
    inbox.mkdir(parents=True)
    (inbox / "NOTES.1.csv").write_bytes(
        "\n".join(['Note Id,"Text (long)"', *records]).encode()
    )
    (inbox / "NOTES.2.csv").write_bytes(b"Text (long),Note Id\na,1\n")
    (inbox / "NOTES_OLD.1.csv").write_bytes(b"Note Id,Text (long)\n1,a\n")
    files = read_delivered_files(spark, inbox.parent)
    parsed = parse_flat_files(files, "NOTES", ["Note Id", "Text (long)"])
    expected = [(f"{n:05}", text) for n, text in enumerate(texts)]
    assert to_sorted_rows(parsed.records(), "note_id", "text_long") == expected
    rejected = to_sorted_rows(parsed.rejected(), "file_path", "reason")
    assert rejected == [("inbox/NOTES.2.csv", "unexpected header")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_delivered_file_is_read_in_bounded_chunks(
    spark, tmp_path, configure, line_end
):
    small_limits = {FILE_BYTES_SETTING: 30_000, GROUP_ROWS_SETTING: 10}
    configure(small_limits | {"spark.sql.files.maxPartitionBytes": 100_000})
    texts = [text for text in make_edge_case_strings(40_000) if text]
    records = (
        '{:05},"{}"'.format(n, text.replace('"', '""')) for n, text in enumerate(texts)
    )
    (tmp_path / "large").write_bytes(line_end.join(["Id,Text", *records]).encode())
    (tmp_path / "small").write_bytes(b"Id,Text\n99999,last")
    files = read_delivery(spark, tmp_path)
    chunks_df = OpenFiles.of(files, FLAT_FILE).pieces
    assert chunks_df.where("length(content) > 300000").isEmpty()
    expected = [*((f"{n:05}", text) for n, text in enumerate(texts)), ("99999", "last")]
    assert to_sorted_rows(parse_delivery(files).records()) == expected


def test_infers_most_common_header_when_none_is_declared(table):
    contents = [
        b"",
        b"",
        b"",
        b"<html>Sign in</html>",
        b"Id,Name\n1,a",
        b'"Id","Name"\n2,b',
    ]
    files = (
        (f"inbox/F.{n}.csv", parse_timestamp("2024-01-01"), content)
        for n, content in enumerate(contents)
    )
    parsed = parse_flat_files(table(FILE_SCHEMA, *files), "F")
    assert to_sorted_rows(parsed.records(), "id", "name") == [("1", "a"), ("2", "b")]


def test_header_uses_same_quoting_rules_as_records(table, either_way):
    content = '\N{BOM}"Id","Name,\r\n\nlong","The ""x""",\n1,"a,b",c,d'.encode()
    records_df = parse_flat_files(
        table(FILE_SCHEMA, ("inbox/F.csv", None, content)), "F"
    ).records()
    assert records_df.columns == ["id", "name_long", "the_x", "column_4"]
    assert to_sorted_rows(records_df) == [("1", "a,b", "c", "d")]
