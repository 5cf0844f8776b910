"""Queries that apply each operator to a full corpus table with its production settings.

A corpus is a directory of `<table>.parquet`, or a mapping of DataFrames: `documents` (doc_id, text,
lang), `labels` (doc_id, quality), `embeddings` (vec_id, embedding), `pages` (page_id, url, html).
"""

import json
import os

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.llm import bpe, sketches
from dockhand.llm.batches import sanitize_text
from dockhand.llm.html_text import extract_main_text
from dockhand.llm.infilling import Infilling
from dockhand.llm.languages import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from dockhand.llm.neighbours import build_index, search_index
from dockhand.llm.packing import pack, tokenize_into_pieces
from dockhand.llm.quality import PASS_SCORE, QualityModel, text_features
from dockhand.llm.repeats import remove_repeated_passages
from dockhand.llm.sharding import ShardTree, assign_shards
from dockhand.llm.simhash import near_duplicate_groups
from dockhand.llm.token_counts import token_count
from dockhand.llm.vocabulary import Vocabulary, load_vocabulary
from dockhand.llm.whitening import Whitening, is_valid_vector
from dockhand.runtime import materialize, repartition_small_scan
from dockhand.sources.tables import Source, open_source
from dockhand.storage import Location

# The default tokenizer file, in the directory set by the TOKENIZER_DIR environment variable.
TOKENIZER_FILE = "byte_bpe_50k.json"
# Bytes that a document's id adds to its size in a shard.
ID_BYTES = 8


def simhash_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, source))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(
    spark: SparkSession,
    source: Source,
    tokenizer: Location | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's UTF-8 bytes and tokens, and flag those over `limit` tokens."""
    counts = repartition_small_scan(_read_texts(spark, source)).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        token_count("text", get_vocabulary(spark, tokenizer)).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def with_text_sketch(texts: DataFrame) -> DataFrame:
    """Add the sketch of each `text` as `own`."""
    return texts.withColumn("own", sketches.sketch("text"))


def compare_sketches(texts: DataFrame) -> DataFrame:
    """Compare each text's `own` sketch with the sketch of its `edited_text` and with `next`.

    `near_*` estimates resemblance, and `contained_in_*` the fraction of the text found in the other.
    """
    sketched = texts.withColumn("edited", sketches.sketch("edited_text"))
    return sketched.select(
        "doc_id",
        F.length(sanitize_text("text")).cast("bigint").alias("n_chars"),
        F.sha2(sanitize_text("edited_text"), 256).alias("edited_sha256"),
        sketches.sketch_to_hex("own").alias("fingerprint"),
        sketches.sketch_to_hex("edited").alias("edited_fingerprint"),
        sketches.resemblance("own", "edited").alias("near_edited"),
        sketches.resemblance("own", "next").alias("near_next"),
        sketches.containment("own", "edited").alias("contained_in_edited"),
        sketches.containment("own", "next").alias("contained_in_next"),
    )


def nearest_neighbours(
    spark: SparkSession, source: Source, query_stride: int = 50
) -> DataFrame:
    """Find the five nearest other rows for each row whose id is a multiple of `query_stride`."""
    vectors = open_source(spark, source)["embeddings"]
    return search_index(
        build_index(vectors), vectors.where(F.col("vec_id") % query_stride == 0)
    )


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = repartition_small_scan(
        open_source(spark, source)["pages"].select("page_id", "url", "html")
    )
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def packed_pieces(
    spark: SparkSession,
    source: Source,
    tokenizer: Location | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences, returning placements and token id CRC-32s."""
    pieces = tokenize_into_pieces(
        _read_texts(spark, source), get_vocabulary(spark, tokenizer), end_id=end_id
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32(bpe.ids_to_bytes("ids"))).drop("ids")
    )


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language and language spans. Training excludes held-out documents."""
    prediction = identify_language("text", language_model(spark, source))
    predictions = repartition_small_scan(_read_texts(spark, source)).select(
        "doc_id", prediction.alias("found")
    )
    return predictions.select(
        "doc_id",
        held_out(),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def texts_without_repeats(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's text after passage deduplication, along with the removed ranges."""
    return remove_repeated_passages(_read_texts(spark, source)).withColumn(
        "n_removed_chars",
        F.aggregate(
            "removed",
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        ),
    )


def token_digests(
    spark: SparkSession, source: Source, tokenizer: Location | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids and decoded text."""
    vocabulary = get_vocabulary(spark, tokenizer)
    ids = bpe.encode("text", vocabulary).alias("ids")
    return (
        repartition_small_scan(_read_texts(spark, source))
        .select("doc_id", ids)
        .select(
            "doc_id",
            F.size("ids").cast("bigint").alias("n_tokens"),
            F.sha2(bpe.ids_to_bytes("ids"), 256).alias("ids_sha256"),
            F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
        )
    )


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's quality and flag those that pass. Training excludes held-out labels."""
    corpus = corpus_features(spark, source)
    score = quality_model(spark, source, corpus).score("features")
    scored = corpus.select("doc_id", held_out(), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))


def infilling_digests(
    spark: SparkSession, source: Source, infilling: Infilling = Infilling()
) -> DataFrame:
    """Return each document's infilling layout and the SHA-256 of its output and restored text."""
    examples = infilling.apply(
        repartition_small_scan(_read_texts(spark, source))
    ).select("doc_id", "example.*")
    return examples.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(infilling.restore("text", "form"), 256).alias("restored_sha256"),
    )


def whitened_embeddings(
    spark: SparkSession, source: Source, num_components: int = 4, scale: int = 256
) -> DataFrame:
    """Return each embedding's leading whitened components, after flooring to steps of 1/`scale`.

    The fit uses deduplicated vectors, and `n` is their count. `deviation` is a vector's squared
    distance from their mean, times n². It is exact, or null on overflow.
    """
    valid_df = open_source(spark, source)["embeddings"].where(
        is_valid_vector("embedding")
    )
    quantized_vector = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale)
    )
    quantized_df = materialize(
        valid_df.select("vec_id", quantized_vector.alias("vector"))
    )
    distinct_df = materialize(quantized_df.select("vector").distinct())
    whitening = Whitening.fit(distinct_df, "vector", num_components)
    explained_variance = F.lit(whitening.explained.tolist()).cast("array<double>")
    components_df = quantized_df.withColumn(
        "deviation", _squared_deviation("vector", whitening)
    ).select(
        "vec_id",
        "deviation",
        F.posexplode(whitening.transform("vector")).alias("at", "whitened"),
    )
    return components_df.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(whitening.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        explained_variance[F.col("at")].alias("explained"),
        F.lit(whitening.identity_error(distinct_df, "vector")).alias("identity_error"),
    )


def document_shards(
    spark: SparkSession, source: Source, num_shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot, keyed by id, and its shard if one more is added."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata = _read_texts(spark, source).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + ID_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned = assign_shards(metadata, ShardTree.even(num_shards))
    return assigned.withColumn(
        "grown_shard", ShardTree.even(num_shards + 1).shard_of("doc_id")
    )


def language_model(spark: SparkSession, source: Source) -> Broadcast[LanguageModel]:
    """Train the language identification model on the documents that are not held out."""
    return train_language_model(
        open_source(spark, source)["documents"].where(~held_out())
    )


def corpus_features(spark: SparkSession, source: Source) -> DataFrame:
    """Materialize the `doc_id` and quality `features` of all documents."""
    features = text_features("text").alias("features")
    return materialize(
        repartition_small_scan(_read_texts(spark, source)).select("doc_id", features)
    )


def quality_model(
    spark: SparkSession, source: Source, features: DataFrame
) -> QualityModel:
    """Train the quality model on the corpus features and the labels that are not held out."""
    labels = open_source(spark, source)["labels"]
    return QualityModel.from_labels(features, labels.where(~held_out()))


def get_vocabulary(
    spark: SparkSession, tokenizer: Location | None = None
) -> Broadcast[Vocabulary]:
    """Load the vocabulary from a tokenizer file, defaulting to TOKENIZER_FILE."""
    return load_vocabulary(
        spark, tokenizer or f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def held_out() -> Column:
    """Return whether a document is in the 25% evaluation split. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def _squared_deviation(vector_column: str, whitening: Whitening) -> Column:
    """Sum (count * value - dimension total)² over all dimensions, using integer arithmetic."""
    exact_sums = [total if isinstance(total, int) else None for total in whitening.sums]
    totals = F.from_json(F.lit(json.dumps(exact_sums)), "array<bigint>")

    def center(value: Column, total: Column) -> Column:
        scaled = F.try_multiply(F.coalesce(value, F.lit(0)), F.lit(whitening.count))
        return F.try_subtract(scaled, total)

    def add_square(acc: Column, value: Column) -> Column:
        return F.try_add(acc, F.try_multiply(value, value))

    return F.aggregate(
        F.zip_with(vector_column, totals, center), F.lit(0).cast("bigint"), add_square
    )


def _read_texts(spark: SparkSession, source: Source) -> DataFrame:
    return open_source(spark, source)["documents"].select("doc_id", "text")
