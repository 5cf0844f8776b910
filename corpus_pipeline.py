"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. The two
filters train their models on that directory. All stages except the last preserve their input
columns, and all handle null ids and texts, duplicate rows and empty tables.
Only `doc_id` and `text` are required, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.llm.documents import unique_column_name
from dockhand.llm.languages import identify_language
from dockhand.llm.packing import pack, tokenize_into_pieces
from dockhand.llm.quality import PASS_SCORE, text_features
from dockhand.llm.queries import (
    corpus_features,
    language_model,
    quality_model,
    get_vocabulary,
)
from dockhand.llm.repeats import remove_repeated_passages
from dockhand.llm.simhash import drop_near_duplicates
from dockhand.runtime import materialize
from dockhand.sources.tables import open_source

# Minimum fraction of a document's letters that must be in a single language known to the model.
MIN_LANGUAGE_SHARE = 0.5
# End-of-sequence token appended to every document.
EOS_TOKEN_ID = 0


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words.

    Features are recomputed after fitting to avoid persisting or shuffling the text.
    """
    model = quality_model(spark, sf_dir, corpus_features(spark, sf_dir))
    return docs.where(model.score(text_features("text")) >= PASS_SCORE)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are not mostly in a single known language."""
    prediction = identify_language("text", language_model(spark, sf_dir))
    return docs.where(prediction["score"] >= MIN_LANGUAGE_SHARE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, update `n_chars` if present, and drop documents this empties."""
    removed_column = unique_column_name(docs, "removed")
    has_removals = F.size(removed_column) > 0
    deduped = remove_repeated_passages(docs, removed_column=removed_column)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars", F.when(has_removals, length).otherwise(F.col("n_chars"))
        )
    return deduped.where(~has_removals | (F.col("text") != "")).drop(removed_column)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks of token `ids` and assign each a position in a sequence."""
    return pack(
        tokenize_into_pieces(
            docs.select("doc_id", "text"), get_vocabulary(spark), end_id=EOS_TOKEN_ID
        )
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = open_source(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
