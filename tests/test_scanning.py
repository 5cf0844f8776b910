"""Bulk splitting of large-file chunks into records, checked against a reference CSV parser.

All inputs are synthetic, and many are intentionally malformed.
"""

import random

import pytest

from dockhand.sources.dialects import EXTRACT_DIALECT, FLAT_FILE, UnreadableFileError
from dockhand.sources.extracts import ExtractFormat
from dockhand.sources.scanning import split_records
from dockhand.sources.strict_csv import StrictReader, build_field_parsers
from tests.support import to_sorted_rows
from tests.test_csv import reference_parse_csv

PIECE_SCHEMA = "file_path string, is_first boolean, defect string, content binary"


def try_split_records(text: str, dialect, width: int) -> list | str:
    try:
        return split_records(text.encode(), dialect, width).to_pylist()
    except UnreadableFileError as error:
        return str(error)


@pytest.mark.parametrize("width", [1, 2])
@pytest.mark.parametrize(
    "dialect", [EXTRACT_DIALECT, FLAT_FILE], ids=["extract", "flat file"]
)
def test_split_records_matches_reference_parser_on_random_chunks(dialect, width):
    escaped = '"\\\\\\"\\é\\\\"' if dialect is EXTRACT_DIALECT else '"""""\\é"""'
    fields = ["", '""', '"null"', '" \0,\r"', '"\r\n\N{BOM}😀"', escaped] * 5
    fields += ["x", "\\", '"', "\r"]
    rng, outcomes = random.Random(3), set()
    for i in range(1500):
        field_counts = rng.choices([width] * 9 + [3 - width], k=i % 5)
        lines = (",".join(rng.choices(fields, k=count)) for count in field_counts)
        body = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
        body = body[: len(body) - i % 3]
        expected = reference_parse_csv(body, dialect is FLAT_FILE)
        if expected is None:
            expected = "broken quoting"
        elif any(len(record) != width for record in expected):
            expected = "wrong number of fields"
        assert (
            try_split_records(f'\N{BOM}"a",b\n{body}', dialect, width) == expected
        ), body
        outcomes.add(expected if isinstance(expected, str) else None)
    assert len(outcomes) == 3


@pytest.mark.parametrize("delimiter", "\t|+*?(§€")
def test_splits_wide_records_with_custom_delimiter(delimiter):
    record = delimiter.join([f'"{delimiter}¢"', "", '""'] * 400)
    actual = try_split_records(
        f"header\n{record}", ExtractFormat(delimiter).dialect, 1200
    )
    assert actual == [[f"{delimiter}¢", None, ""] * 400]


def test_chunks_are_parsed_into_typed_records_without_per_field_regex(table, capsys):
    chunks_df = table(PIECE_SCHEMA, ("f", False, None, b'\n"1","a\xff"\n"x",\n,\n'))
    reader = StrictReader(build_field_parsers("id int, name string"))
    parsed = reader.parse_pieces(chunks_df)

    parsed.rows.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out
    assert to_sorted_rows(parsed.records()) == [
        (None, None),
        (1, "a\N{REPLACEMENT CHARACTER}"),
    ]
    expected_statuses = [("f", None, 3), ("f", "unreadable value", None)]
    assert to_sorted_rows(parsed.verdicts()) == expected_statuses
    assert (
        to_sorted_rows(
            reader.parse_pieces(chunks_df, with_records=False).rows.drop("record")
        )
        == expected_statuses
    )
