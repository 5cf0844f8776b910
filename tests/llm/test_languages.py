"""Language identification: the best path, spans, and accuracy on held-out documents."""

import itertools
import re
import tracemalloc
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dockhand.llm.languages import (
    LanguageModel,
    viterbi_decode,
    identify_language,
    train_language_model,
)
from dockhand.llm.queries import document_languages, held_out
from dockhand.runtime import create_small_dataframe
from tests.llm.texts import SYLLABLES, prose, with_conflicting_columns
from tests.support import to_sorted_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(None, prose(0, 200, language), language) for language in SYLLABLES]
    rows += [(None, None, "xx"), (None, "123", "xx"), (None, "γεια σου", None), rows[0]]
    return train_language_model(create_small_dataframe(spark, rows, LABELLED_SCHEMA))


def test_viterbi_finds_the_best_of_all_paths():
    generator = np.random.default_rng(1)
    bounds = np.cumsum([0, 3, 0, 1, 7, 2, 7, 5, 0])
    scores = generator.normal(size=(3, bounds[-1]))
    scores[0, generator.random(bounds[-1]) < 0.3] = -np.inf
    labels = viterbi_decode(scores, bounds, 0.8)
    for start, end in itertools.pairwise(bounds):
        paths = list(itertools.product(range(3), repeat=end - start))
        sums = [scores[path, range(start, end)].sum() for path in paths]
        switches = np.array([np.count_nonzero(np.diff(path)) for path in paths])
        assert tuple(labels[start:end]) == paths[np.argmax(sums - 0.8 * switches)]


def test_the_query_agrees_with_plain_counts_and_a_search_of_all_paths(spark, table):
    def words(text: str) -> list[str]:
        return re.findall(r"\w+", text.lower())

    def grams(text: str) -> list[str]:
        triples = [
            f" {word} "[n : n + 3] for word in words(text) for n in range(len(word))
        ]
        return triples + [triple[1] for triple in triples]

    corpus = {language: prose(0, 400, language) for language in ("en", "fr")}
    counts = {lang: Counter(grams(text)) for lang, text in corpus.items()}

    @cache
    def score(word: str, language: str) -> float:
        def chance(gram: str) -> float:
            shares = {lang: each[gram] / each.total() for lang, each in counts.items()}
            return 0.99 * shares[language] + 0.01 * (sum(shares.values()) + 2**-16) / 3

        return sum(np.log(chance(gram)) for gram in grams(word))

    def by_hand(text: str) -> tuple[str, float]:
        def total(path: tuple) -> float:
            switches = sum(a != b for a, b in itertools.pairwise(path))
            return sum(map(score, words(text), path)) - 30 * switches

        best = max(itertools.product(corpus, repeat=len(words(text))), key=total)
        letters = Counter(
            language for word, language in zip(words(text), best) for _ in word
        )
        language = max(["fr", "en"], key=letters.__getitem__)
        return language, letters[language] / letters.total()

    both = [(words(prose(n, 3)), words(prose(n, 3, "fr")), n % 8) for n in range(40)]
    mixed = [" ".join(english[:cut] + french[cut:8]) for english, french, cut in both]
    taught = [(None, text, language) for language, text in corpus.items()]
    documents = table(
        LABELLED_SCHEMA, *taught, *((n, text, None) for n, text in enumerate(mixed))
    )
    found = document_languages(spark, {"documents": documents}).dropna(subset="doc_id")
    expected = [(n, *by_hand(text)) for n, text in enumerate(mixed)]
    assert to_sorted_rows(found, "doc_id", "lang_pred", "score") == expected
    assert sum(share < 1 for _, _, share in expected) > 10


def test_a_tie_goes_to_the_language_with_more_training_text(table, evaluate):
    for often, seldom in itertools.permutations(["aa", "zz"]):
        rows = table(
            LABELLED_SCHEMA,
            *((None, "same words", lang) for lang in (often, often, seldom)),
        )
        found = identify_language("text", train_language_model(rows))["lang"]
        assert evaluate(found, ["some word"]) == [often]


def test_a_mixed_text_is_labelled_span_by_span(evaluate, model):
    parts = [
        prose(1, 4),
        prose(2, 12, "fr"),
        prose(3, 1, "ru"),
        "γεια σου.",
        prose(4, 2),
    ]
    text = "😀 " + " ".join(parts)
    (found,) = evaluate(identify_language("text", model), [text])
    assert [span["lang"] for span in found["spans"]] == ["en", "fr", "ru", "und", "en"]
    assert [text[span["start"] : span["end"]] + "." for span in found["spans"]] == parts
    share = sum(map(str.isalpha, parts[1])) / sum(map(str.isalpha, text))
    assert (found["lang"], found["score"]) == ("fr", share)


def test_the_penalty_keeps_a_single_foreign_word_in_its_span(evaluate, model):
    text = f"{prose(1, 2)} ou {prose(2, 2)}"
    for penalty, languages in ((30.0, ["en"]), (0.0, ["en", "fr", "en"])):
        assert evaluate(
            identify_language("text", model, penalty)["spans"]["lang"], [text]
        ) == [languages]


def test_texts_without_evidence_and_very_long_ones(evaluate, model):
    without_letters = [None, "", "12 !? \N{COMBINING ACUTE ACCENT}"]
    texts = [
        *without_letters,
        "γεια",
        "ж",
        prose(5, 3, "fr").upper(),
        prose(6, 10_000, "ru"),
    ]
    found = evaluate(identify_language("text", model), texts)
    assert [(each["lang"], each["score"]) for each in found] == [
        *[("und", 0)] * 3,
        *[("en", 0), ("ru", 1), ("fr", 1), ("ru", 1)],
    ]


def test_many_languages_take_little_memory_and_neighbouring_texts_change_nothing(model):
    # A made-up model: the three learned languages, sixty times over.
    learned, copies = model.value, 60
    large = LanguageModel(
        [
            f"{language}{copy}"
            for copy in range(copies)
            for language in learned.languages
        ],
        np.tile(learned.weights, (copies, 1)),
        np.tile(learned.uses_script, (copies, 1)),
    )
    texts = pa.array(
        [prose(n, 20, lang) for n in range(20) for lang in SYLLABLES] * 20 + [""]
    )
    assert texts.nbytes > 1_500_000
    expected = learned.identify(texts, 30)

    tracemalloc.start()
    found = large.identify(texts, 30)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak < 64 << 20
    assert found.field("score") == expected.field("score")
    first_copies = [name.removesuffix("0") for name in found.field("lang").to_pylist()]
    assert first_copies == expected.field("lang").to_pylist()


def test_held_out_documents_are_predicted_without_their_labels(spark, sample):
    documents = spark.read.parquet(f"{sample}/documents.parquet")
    misleading = documents.withColumn(
        "lang", F.when(held_out(), "xx").otherwise(F.col("lang"))
    )
    found = document_languages(spark, {"documents": misleading})
    held = found.where("held_out").join(documents, "doc_id").toPandas()
    assert len(held) > 30 and (held.lang == held.lang_pred).mean() >= 0.97


def test_with_nothing_to_learn_from_every_row_is_undetermined(spark, table):
    documents = with_conflicting_columns(
        table(LABELLED_SCHEMA, *[(None, "some words", None)] * 2)
    )
    found = document_languages(spark, {"documents": documents}).drop("spans")
    assert to_sorted_rows(found) == [(None, False, "und", 0.0)] * 2
    assert document_languages(spark, {"documents": documents.limit(0)}).collect() == []


def test_a_column_of_countless_labels_is_refused(spark):
    with pytest.raises(ValueError, match="more than 256 languages"):
        train_language_model(spark.range(300).selectExpr("'a' AS text", "id AS lang"))
