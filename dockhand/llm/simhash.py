"""Find and drop near-duplicate documents using SimHash fingerprints.

Documents are linked when their fingerprints differ in at most `max_distance` bits, and each
connected component forms a group. Fingerprints are deduplicated first, so any number of copies adds
only one row to the search, and joining groups back to the copies is spread across many tasks. Very
long texts are fingerprinted in full, without truncation.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockhand.functions.columns import ColumnOrName
from dockhand.llm.batches import map_slices, sanitize_text
from dockhand.llm.documents import document_key, join_document_results
from dockhand.llm.hamming import BITS, to_bit_matrix, find_hamming_links
from dockhand.operators.components import connected_components
from dockhand.operators.joins import lookup
from dockhand.runtime import materialize, repartition_small_scan

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: a bit is 1 if it is set in the XXH64 of over half the shingles.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with too few words forms a
    single shingle. Null or blank text has the fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(data, shingle_words) for data in encoded], pa.int64()
        )

    return map_slices(fingerprint_batch, sanitize_text(text), "bigint")


def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its group.

    Blank texts are grouped like any others. Duplicate rows and rows with a null id are all
    returned; `component_id` is null only if every id in the group is null. Other columns are not
    read, and empty input gives empty output.
    """
    key = document_key(id_column, text_column)
    fingerprints = materialize(
        _fingerprint_documents(documents, key, simhash(text_column, shingle_words))
    )
    components = _with_components(fingerprints, max_distance)
    canonical_keys = materialize(_firsts(components))
    labelled = lookup(
        components,
        "component",
        canonical_keys,
        "component",
        {"component_id": F.col("key.id")},
    )
    groups = materialize(labelled.select("fingerprint", "component_id"))
    grouped = lookup(
        fingerprints,
        "fingerprint",
        groups,
        "fingerprint",
        {"component_id": "component_id"},
    )
    return grouped.select(
        F.col("key.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id and
    text are deduplicated to one row. Empty input gives empty output. The documents are read twice.
    """
    key = document_key(id_column, text_column)
    fingerprints = _fingerprint_documents(
        documents, key, simhash(text_column, shingle_words)
    )
    canonical_keys = _firsts(_with_components(fingerprints, max_distance))
    joined, flag_column = join_document_results(
        documents, key, canonical_keys.withColumn("finding", F.lit(True))
    )
    return joined.where(F.col(flag_column)).drop(flag_column)


def _fingerprint_documents(
    documents: DataFrame, key: Column, fingerprint: Column
) -> DataFrame:
    return repartition_small_scan(documents).select(
        key.alias("key"), fingerprint.alias("fingerprint")
    )


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `key` and its connected `component`."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    edges = find_hamming_links(distinct_df.select("fingerprint"), max_distance)
    components = connected_components(edges, "one", "other")
    joined = lookup(
        distinct_df, "fingerprint", components, "node", {"component": "component"}
    )
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))


def _firsts(components: DataFrame) -> DataFrame:
    return components.groupBy("component").agg(F.min("key").alias("key"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += to_bit_matrix(batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )
