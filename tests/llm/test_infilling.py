"""Tests for fill-in-the-middle (FIM) examples against a pure-Python reference implementation."""

import hashlib
import random
import re

import numpy as np
import pytest

from dockhand.llm.infilling import Infilling
from dockhand.llm.queries import infilling_digests
from dockhand.llm.skip_list import SkipList
from tests.llm.texts import DOCUMENT_SCHEMA, prose, with_conflicting_columns
from tests.support import sort_rows, to_sorted_rows

UNIT_PATTERN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infill(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = UNIT_PATTERN.findall(text)
    id_hash = digest(f"42:{'' if doc_id is None else doc_id}")
    cut_a, cut_b, fim_draw, spm_draw = (
        int(id_hash[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or fim_draw % 100 >= 50:
        return doc_id, len(units), "plain", None, None, digest(text), digest(text)
    low, high = sorted([cut_a % (len(units) + 1), cut_b % (len(units) + 1)])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form = "spm" if spm_draw % 100 < 80 else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    output_digest = digest(f"{context}<M>{middle}")
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        output_digest,
        digest(text),
    )


@pytest.mark.parametrize("count", [0, 1, 2, 9, 5000])
@pytest.mark.parametrize("seed", range(3))
def test_skip_list_returns_exact_offset_for_every_rank(count, seed):
    widths = np.random.default_rng(count).integers(1, 30, count)
    offsets = SkipList.build(widths, seed).code_points_before(np.arange(count + 1))
    assert offsets.tolist() == [0, *np.cumsum(widths)]


def test_skip_list_lanes_span_all_units_and_get_sparser():
    lanes = SkipList.build(np.full(100_000, 3)).lanes
    assert {(lane.units.sum(), lane.code_points.sum()) for lane in lanes} == {
        (100_000, 300_000)
    }
    assert (
        len(lanes) < 12 and len(lanes[1].units) < 13_000 and len(lanes[-1].units) == 1
    )
    with pytest.raises(IndexError):
        SkipList(lanes).code_points_before(np.array([100_001]))


def test_random_texts_match_reference(spark, table):
    # Deliberate gibberish, including partial sentinels and whitespace that is not a word delimiter.
    fragments = [*"ab é€😀 \t\n\r\x0b\x0c\xa0\x1c <>PSM\0", "word", "<P", "S>"]
    rng = random.Random(5)
    rows = [(n - 20, "".join(rng.choices(fragments, k=n % 40))) for n in range(3000)]
    actual = to_sorted_rows(
        infilling_digests(spark, {"documents": table(DOCUMENT_SCHEMA, *rows)})
    )
    assert actual == sort_rows(reference_infill(*row) for row in rows)
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in actual)


def test_sample_data_matches_reference(spark, sample):
    rows = to_sorted_rows(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    assert to_sorted_rows(infilling_digests(spark, sample)) == [
        reference_infill(*row) for row in rows
    ]


def test_edge_case_rows_match_reference(spark, table):
    texts = [None, "", " ", "one", "a <M> b", "  trailing  ", prose(1, 30, "ru") * 800]
    rows = [(doc_id, text) for doc_id in (None, 0, 1, 1, 2, 3) for text in texts]
    documents = with_conflicting_columns(table(DOCUMENT_SCHEMA, *rows))
    actual = to_sorted_rows(infilling_digests(spark, {"documents": documents}))
    assert actual == sort_rows(reference_infill(*row) for row in rows)
    assert (
        infilling_digests(spark, {"documents": table(DOCUMENT_SCHEMA)}).collect() == []
    )


def test_custom_sentinels_and_column_names_preserve_other_columns(table):
    infilling = Infilling(7, 100, 0, "[pre]", "[suf]", "[mid]")
    schema = "`the.id` string, body string, _cuts int, _FORM int, form int, example int"
    df = table(schema, *((str(n), prose(n, 2), 1, 2, 3, 4) for n in range(20)))
    result = infilling.apply(
        df, id_column="the.id", text_column="body", example_column="fim"
    )
    assert to_sorted_rows(result.drop("fim")) == to_sorted_rows(df)
    restored_col = infilling.restore(result["fim.text"], result["fim.form"])
    for body, example, restored in result.select(
        "body", "fim.text", restored_col
    ).collect():
        assert re.fullmatch(r"\[pre].*\[suf].*\[mid].*", example) and restored == body


@pytest.mark.parametrize(
    "marks", [("a", "a", "b"), ("<P>", "<P>>", "c"), ("||", "b", "c"), "ab "]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Infilling(42, 50, 80, *(mark.strip() for mark in marks))
