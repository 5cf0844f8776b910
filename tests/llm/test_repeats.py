"""Tests for passage deduplication against a brute-force search over all sentence spans."""

import random
from itertools import product

import pytest

from dockhand.llm.queries import texts_without_repeats
from dockhand.llm.repeats import SpanRule, remove_repeated_passages
from tests.llm.texts import DOCUMENT_SCHEMA, prose, sentences, with_conflicting_columns
from tests.support import sort_rows, to_sorted_rows

PASSAGE = prose(100, 8)


@pytest.fixture
def cleaned(table):
    def deduplicate_passages(*texts, rule=SpanRule()):
        result = remove_repeated_passages(
            table(DOCUMENT_SCHEMA, *enumerate(texts)), rule
        )
        return [text for _, text in to_sorted_rows(result, "doc_id", "text")]

    return deduplicate_passages


def reference_remove_repeats(documents: list[list[str]], rule: SpanRule) -> list[str]:
    seen, results = set(), []
    for document in documents:
        repeated = set()
        for start in range(len(document)):
            for end in range(start + rule.sentences, len(document) + 1):
                span = " ".join(document[start:end])
                if span in seen and len(span.split()) >= rule.words:
                    repeated.update(range(start, end))
                seen.add(span)
        results.append(
            " ".join(
                sentence for i, sentence in enumerate(document) if i not in repeated
            )
        )
    return results


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(sentences=3, words=1)])
def test_removes_sentences_in_duplicate_spans_meeting_min_length(cleaned, rule):
    rng = random.Random(1)
    sentence_pool = sentences(1, 8)
    documents = [rng.choices(sentence_pool, k=i % 25) for i in range(150)]
    expected = reference_remove_repeats(documents, rule)
    assert (
        20 < sum(" ".join(doc) != text for doc, text in zip(documents, expected)) < 140
    )
    assert cleaned(*map(" ".join, documents), rule=rule) == expected


def test_keeps_only_first_occurrence_and_preserves_line_breaks(cleaned):
    unique = [prose(seed, 5) for seed in range(4)]
    texts = [
        f"{unique[0]} {PASSAGE}",
        f"{unique[1]} {PASSAGE}\n{unique[2]}",
        PASSAGE.replace(" ", "\t "),
    ]
    assert cleaned(*texts, f"{PASSAGE} {unique[3]}") == [
        texts[0],
        f"{unique[1]}\n{unique[2]}",
        "",
        unique[3],
    ]


def test_preserves_short_boilerplate_and_irregular_whitespace(cleaned):
    texts = [
        f"  Home. Yes. No.\nAll rights reserved.\r\n\n{prose(seed)} \n"
        for seed in range(30)
    ]
    assert cleaned(*texts) == texts


def test_detects_mid_sentence_unpunctuated_and_unspaced_duplicates(cleaned):
    rng = random.Random(2)
    ideographs = [chr(code) for code in range(0x4E00, 0x4F00)]
    cjk_text = "".join("".join(rng.choices(ideographs, k=12)) + "。" for _ in range(10))
    for passage in (PASSAGE, prose(101, 25).replace(".", ""), cjk_text):
        texts = [
            f"{prose(n, 3)} so it {passage} and then {prose(n + 50, 3)}"
            for n in range(10)
        ]
        first, *rest = cleaned(*texts)
        assert first == texts[0]
        for i, text in enumerate(rest, 1):
            assert passage[len(passage) // 2 :][:20] not in text
            assert text.startswith(prose(i, 3)) and text.endswith(prose(i + 50, 3))


def test_detects_fifty_word_duplicates_regardless_of_sentence_boundaries(cleaned):
    rng, texts = random.Random(3), []
    for seed in range(200):
        words = prose(seed, 20).replace(".", "").split()[:50]
        for position in [49, *rng.sample(range(49), seed % 4)]:
            words[position] += "."
        texts += [
            " ".join([prose(offset + seed, 2)[:-1], *words, "and on"])
            for offset in (1000, 2000)
        ]
    result = cleaned(*texts, "again " * 100)
    assert result[:-1:2] == texts[::2] and result[-1] == "again"
    for before, after in zip(texts[1::2], result[1::2]):
        assert len(after.split()) <= len(before.split()) - 30


@pytest.mark.parametrize("length", [50, 51, 69])
def test_detects_duplicates_that_start_and_end_mid_sentence(cleaned, length):
    texts = []
    for seed, (head, tail) in enumerate(product(range(1, 25), repeat=2)):
        words = prose(seed, 30).replace(".", "").split()[:length]
        for position in (head - 1, length - tail - 1):
            words[position] += "."
        for prefix in "ab":
            unique_words = [f"{prefix}{seed}x{i}" for i in range(24)]
            texts.append(" ".join([*unique_words[:12], *words, *unique_words[12:]]))
    result = cleaned(*texts)
    assert result[::2] == texts[::2]
    for text, deduplicated in zip(texts[1::2], result[1::2]):
        before, after = text.split(), deduplicated.split()
        assert len(after) <= len(before) - 30
        assert after[:12] == before[:12] and after[-12:] == before[-12:]


def test_removes_duplicates_within_very_long_text(cleaned):
    long_text = prose(7, 20_000)
    assert cleaned(f"{long_text} {long_text}") == [long_text]


def test_handles_nulls_and_duplicate_ids_rows_and_texts(table):
    other_text = prose(1)
    rows = [
        (None, PASSAGE),
        (7, PASSAGE),
        (7, PASSAGE),
        (7, other_text),
        (1, None),
        (2, ""),
        (3, " "),
    ]
    documents = with_conflicting_columns(table(DOCUMENT_SCHEMA, *rows))
    result = remove_repeated_passages(documents.selectExpr("*", "'stale' AS removed"))
    assert result.drop("removed").dtypes == documents.dtypes
    assert to_sorted_rows(result, "doc_id", "text") == sort_rows(
        [(None, ""), *rows[2:]]
    )
    assert remove_repeated_passages(documents.limit(0)).collect() == []


def test_reports_removed_ranges_in_code_points(spark, table):
    documents = table(DOCUMENT_SCHEMA, (1, PASSAGE), (2, f"😀é. {PASSAGE} End."))
    actual = (
        texts_without_repeats(spark, {"documents": documents})
        .orderBy("doc_id")
        .collect()
    )
    size = len(PASSAGE) + 1
    assert actual == [(1, PASSAGE, [], 0), (2, "😀é. End.", [(4, 4 + size)], size)]
