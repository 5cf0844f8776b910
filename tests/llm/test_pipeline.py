"""Tests for each pipeline stage on a synthetic corpus with one injected case of each kind."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dockhand.runtime import materialize, create_small_dataframe
from dockhand.sources.tables import open_source
from tests.llm.texts import DOCUMENT_SCHEMA, prose, with_conflicting_columns
from tests.support import to_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN_DOCS = {n: prose(n, 10 + n, "en" if n % 2 else "fr") for n in range(40)}
# Deliberately garbled so that the quality filter rejects them.
LOW_QUALITY_DOCS = {n: prose(n).upper().replace(" ", "!! ") for n in range(40, 60)}
GREEK_TEXT = prose(60, 30).translate(
    str.maketrans("aeghinorstdAEHINORST", "αεγηινορστδΑΕΗΙΝΟΡΣΤ")
)
INJECTED_DOCS = {
    60: GREEK_TEXT,
    61: CLEAN_DOCS[1],
    62: CLEAN_DOCS[39].replace(" ", "  "),
    63: f"{prose(63)} {prose(3, 9)}",
    64: prose(21, 12),
    65: None,
    66: "",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    languages = {n: "en" if n % 2 else "fr" for n in CLEAN_DOCS}
    texts = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
        (0, CLEAN_DOCS[0]),
        (None, prose(70)),
    ]
    rows = [(n, text, languages.get(n), None, len(text or "")) for n, text in texts]
    create_small_dataframe(spark, rows, SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    labels = [(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | LOW_QUALITY_DOCS]
    labels = create_small_dataframe(spark, labels, "doc_id bigint, quality int")
    labels.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, corpus):
    docs = with_conflicting_columns(spark.read.parquet(f"{corpus}/documents.parquet"))
    input_dtypes, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, materialize(stage(spark, docs, corpus))
        assert docs.dtypes == input_dtypes
        dropped_ids.append(
            {
                n
                for (n,) in set(to_sorted_rows(before, "doc_id"))
                - set(to_sorted_rows(docs, "doc_id"))
            }
        )
    assert dropped_ids == [{*LOW_QUALITY_DOCS, 65, 66}, {60}, {61, 62}, {64}]
    retained_docs = {None: prose(70)} | CLEAN_DOCS | {63: prose(63)}
    expected = [(n, text, len(text)) for n, text in retained_docs.items()]
    assert to_sorted_rows(docs, "doc_id", "text", "n_chars") == expected


def test_run_packs_all_tokens_of_retained_documents(spark, corpus, tokenizer):
    tables = open_source(spark, corpus)
    minimal_tables = {
        "documents": tables["documents"].drop("source", "n_chars"),
        "labels": tables["labels"],
    }
    packed = corpus_pipeline.run(spark, minimal_tables)
    retained_docs = {None: prose(70)} | CLEAN_DOCS | {63: prose(63)}
    expected = [
        (n, len(tokenizer.encode(text).ids) + 1) for n, text in retained_docs.items()
    ]
    assert to_sorted_rows(packed.groupBy("doc_id").sum("length")) == expected


def test_very_long_text_passes_through_all_stages_intact(
    spark, table, corpus, tokenizer
):
    text = prose(67, 8000)
    output_cols = dict.fromkeys(
        "piece start length ids offset sequence_id removed".split(), F.lit("x")
    )
    docs = with_conflicting_columns(table(DOCUMENT_SCHEMA, (67, text))).withColumns(
        output_cols
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus))
        assert to_sorted_rows(docs, "text", *output_cols) == [
            (text, *"x" * len(output_cols))
        ]
    pieces = to_sorted_rows(
        corpus_pipeline.pack_sequences(spark, docs, corpus), "piece", "ids"
    )
    assert [token_id for _, ids in pieces for token_id in ids] == [
        *tokenizer.encode(text).ids,
        0,
    ]


def test_empty_corpus_returns_no_sequences(spark, table):
    empty_tables = {
        "documents": table(SCHEMA),
        "labels": table("doc_id bigint, quality int"),
    }
    assert corpus_pipeline.run(spark, empty_tables).collect() == []


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_accepts_empty_input(spark, table, corpus, stage):
    assert stage(spark, table(SCHEMA), corpus).collect() == []
