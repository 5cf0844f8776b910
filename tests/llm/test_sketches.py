"""Test scaled sketches against exact shingle sets."""

import hashlib
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from dockhand.llm import sketches
from dockhand.llm.queries import compare_sketches, with_text_sketch
from dockhand.llm.sketches import sketch
from tests.llm.texts import DOCUMENT_SCHEMA, prose, with_conflicting_columns
from tests.support import to_sorted_rows


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


@pytest.fixture
def compare(table):
    def compute_similarity(left, right, scale=sketches.SCALE):
        df = table("one string, other string", (left, right))
        df = df.select(*(sketch(name, scale=scale).alias(name) for name in df.columns))
        metrics = sketches.containment("one", "other", scale), sketches.resemblance(
            "one", "other"
        )
        return tuple(df.select(*metrics).first())

    return compute_similarity


@pytest.mark.parametrize("scale, tolerance", [(1, 0), (8, 0.15)])
def test_similarity_of_short_and_long_texts_matches_exact_values(
    compare, scale, tolerance
):
    short = f"{prose(1, 300)} {prose(2, 100)}"
    long = f"{prose(3, 20_000)} {prose(1, 300)}"
    overlap = len(shingles(short) & shingles(long))
    expected = overlap / len(shingles(short)), overlap / len(
        shingles(short) | shingles(long)
    )
    assert compare(short, long, scale) == pytest.approx(expected, rel=tolerance)


def test_empty_sketches_match_only_empty_sketches(compare):
    assert compare(None, " ") == (1, 1)
    assert (
        compare("", prose(1))
        == compare(prose(1), None)
        == compare(prose(1), prose(2))
        == (0, 0)
    )


def test_very_short_texts_have_distinct_sketches(evaluate, compare):
    texts = [f"note {i}" for i in range(200)]
    assert len(set(evaluate(sketches.sketch_to_hex(sketch("text")), texts))) == len(
        texts
    )
    scores = {
        compare(*pair, scale=10**6) for pair in permutations(["thank you", "not found"])
    }
    assert scores == {(0, 0), (None, 0)}
    assert compare("thank you", "Thank  you", scale=10**6) == (1, 1)


def test_containment_of_short_prefix_is_one_or_null(table):
    texts = [prose(seed) for seed in range(200)]
    pairs_df = table(
        "part string, whole string", *((" ".join(t.split()[:12]), t) for t in texts)
    )
    result_df = pairs_df.select(sketches.containment(sketch("part"), sketch("whole")))
    assert set(to_sorted_rows(result_df)) == {(None,), (1.0,)}


def test_compare_sketches_scores_edited_and_next_texts(table):
    text = f"{prose(1, 300)} {prose(2, 300)}"
    edited = f"{prose(1, 300)} {prose(3, 300)}"
    schema = f"{DOCUMENT_SCHEMA}, edited_text string, next_text string"
    df = table(schema, (None, None, None, None), (1, text, edited, prose(3)))
    df = with_text_sketch(df).withColumn("next", sketch("next_text"))
    null_row, text_row = (
        compare_sketches(with_conflicting_columns(df)).orderBy("doc_id").collect()
    )
    assert null_row == (None, 0, hashlib.sha256().hexdigest(), "", "", 1, 1, 1, 1)
    assert text_row[:3] == (1, len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert text_row[5:] == pytest.approx((1 / 3, 0, 1 / 2, 0), abs=0.05)
    assert compare_sketches(df.limit(0)).collect() == []


def test_merge_keeps_hash_above_threshold_only_as_fallback(table):
    word_lists = (prose(seed).split()[:7] for seed in range(100))
    rows = (map(" ".join, (words[:5], words[1:], words)) for words in word_lists)
    df = table("head string, tail string, whole string", *map(tuple, rows))
    actual = df.select(
        sketches.merge(sketch("head"), sketch("tail")), sketch("whole")
    ).collect()
    assert all(merged == full_sketch for merged, full_sketch in actual)
    assert {full_sketch[0] < 2**63 / sketches.SCALE for _, full_sketch in actual} == {
        True,
        False,
    }


def test_sketch_ignores_case_whitespace_and_duplicate_shingles(evaluate):
    texts = [None, "", "Two words", " two\t\nWORDS\xa0", "a a a a a", "a a a a a a a"]
    actual = evaluate(sketches.sketch_to_hex(sketch("text", scale=1)), texts)
    assert actual[0::2] == actual[1::2]
    assert list(map(len, actual[0::2])) == [0, 16, 16]


def test_sketch_contains_exactly_the_hashes_below_threshold(evaluate):
    (all_hashes,) = evaluate(sketch("text", scale=1), [prose(1, 200)])
    expected = [[value for value in all_hashes if value < 2**63 / 16]]
    assert evaluate(sketch("text", scale=16), [prose(1, 200)]) == expected
    assert (
        evaluate(sketches.downsample(sketch("text"), 16), [prose(1, 200)]) == expected
    )


def test_merged_sketches_of_overlapping_chunks_match_full_sketch(table, evaluate):
    words = prose(1, 100).split()
    head = " ".join(words[:304])
    tail = " ".join(words[300:])
    (full_sketch,) = evaluate(sketch("text"), [" ".join(words)])
    assert evaluate(sketches.merge(sketch("text"), sketch(F.lit(tail))), [head]) == [
        full_sketch
    ]

    df = table(DOCUMENT_SCHEMA, (None, head), (None, tail), (None, tail), (2, None))
    df = with_conflicting_columns(df)
    merged_df = sketches.merge_groups(df, ["doc_id"], sketch("text"))
    assert to_sorted_rows(merged_df) == [(None, value) for value in full_sketch]
    assert (
        sketches.merge_groups(df.limit(0), ["doc_id"], sketch("text")).collect() == []
    )
