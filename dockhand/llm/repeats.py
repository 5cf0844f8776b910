"""Deduplicate passages across a corpus using sliding spans of sentences.

Every run of consecutive sentences that just reaches the minimum length is hashed, and these spans
are grouped by hash to find the first occurrence of each. First occurrences are joined back to their
documents, and sentences covered by any other span are removed. Both steps use map-side aggregation,
so a passage that appears in every document does not become a hot key.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dockhand.llm.batches import make_arrow_udf, map_slices, sanitize_text
from dockhand.llm.characters import character_table, code_points
from dockhand.llm.documents import document_key, join_document_results
from dockhand.runtime import repartition_small_scan

_SENTENCE_END = re.compile(
    r"""[.!?…।؟\n。！？](?:(?<=[\n。！？])\s*|["')\]”’»]*+\s+)"""
)
# In scripts that are written without spaces, every character counts as a word.
_CLASSES = r"\s", r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_BLANK, _OWN_WORD = 1, 2

# A repeated passage of this many words must contain a span, even if both ends are mid-sentence.
PASSAGE_WORDS = 50


@dataclass(frozen=True)
class SpanRule:
    """The minimum span length in `sentences` and `words`, which keeps stock phrases from matching.

    A sentence of `long_sentence` words or more is split before the minimizer (the word with the
    smallest hash) of each window of that size. Copies of a passage therefore split identically,
    except for up to one window at each end. `long_sentence` defaults to the largest size that
    leaves `words` words between those ends in a passage of PASSAGE_WORDS. With the defaults that
    is 10, and a repeated passage of 50 or more words is always detected, regardless of alignment.
    """

    sentences: int = 2
    words: int = 30
    long_sentence: int | None = None

    @property
    def stretch(self) -> int:
        """The minimizer window size in words. Sentences at least this long are split."""
        return self.long_sentence or max((PASSAGE_WORDS - self.words) // 2, 1)


def remove_repeated_passages(
    documents: DataFrame,
    rule: SpanRule = SpanRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    removed_column: str = "removed",
) -> DataFrame:
    """Remove repeated passages from each document's text and record the removed ranges.

    A sentence is removed if it is in a span already seen in a document with a smaller id, or
    earlier in the same document. Spans are compared by a 64-bit hash that ignores whitespace.
    Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id and
    text are deduplicated to one row. Texts without repeats, including null and empty ones, are
    unchanged, and a fully duplicated text becomes empty. Very long texts are searched in full,
    without truncation.

    `removed_column` is added or replaced. It lists `start` and `end` code point offsets into the
    input text. Other columns are preserved, and empty input gives empty output. The documents are
    read twice, and their texts are shuffled once.
    """

    def hash_spans(texts: pa.Array) -> pa.Array:
        hashes = [_Sentences(text, rule).span_hashes() for text in texts.to_pylist()]
        return pa.array(hashes, pa.list_(pa.int64()))

    def remove_spans(texts: pa.Array, retained_spans: pa.Array) -> pa.Array:
        results = [
            (
                _Sentences(text.as_py(), rule).keeping(indices.as_py() or [])
                if text.is_valid
                else _NO_REMOVALS
            )
            for text, indices in zip(texts, retained_spans)
        ]
        return pa.array(results, _REMOVAL_RESULT_TYPE)

    key = document_key(id_column, text_column)
    text = sanitize_text(text_column)
    spans = (
        repartition_small_scan(documents)
        .select(
            key.alias("key"),
            map_slices(hash_spans, text, "array<bigint>").alias("hashes"),
        )
        .select("key", F.size("hashes").alias("spans"), "hashes")
        .select("key", "spans", F.posexplode_outer("hashes").alias("span", "hash"))
        .where(F.isnotnull("hash"))
        # Only a document's first span needs the span count, and zeros compress well in the shuffle.
        .withColumn("spans", F.when(F.col("span") == 0, F.col("spans")).otherwise(0))
    )
    first_occurrences = (
        spans.groupBy("hash")
        .agg(F.min(F.struct("key", "span", "spans")).alias("first"))
        .select("first.*")
        .groupBy("key")
        .agg(
            F.struct(
                F.collect_list("span").alias("won"),
                (F.count("*") == F.max("spans")).alias("all"),
            ).alias("finding")
        )
    )

    joined, result_column = join_document_results(documents, key, first_occurrences)
    may_have_duplicates = ~F.coalesce(F.col(result_column)["all"], F.lit(False))
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter.
    removal_udf = make_arrow_udf(remove_spans, _REMOVAL_RESULT_DDL).asNondeterministic()
    removal_result = removal_udf(
        F.when(may_have_duplicates, text), F.col(result_column)["won"]
    )
    updates = {
        text_column: F.coalesce(F.col(result_column)["text"], text_column),
        removed_column: F.col(result_column)["removed"],
    }
    return (
        joined.withColumn(result_column, removal_result)
        .withColumns(updates)
        .drop(result_column)
    )


_REMOVAL_RESULT_DDL = "text string, removed array<struct<start: bigint, end: bigint>>"
_RANGE_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "removed": pa.list_(_RANGE_TYPE)}
)
_NO_REMOVALS = None, []


class _Sentences:
    """A text's sentences and the shortest valid spans that start or end at each one.

    Together these spans cover every sentence of any longer run, wherever that run is repeated.
    """

    def __init__(self, text: str, rule: SpanRule):
        codes = code_points(text)
        classes = character_table(*_CLASSES).take(codes)
        is_non_space = classes != _BLANK
        word_starts = np.flatnonzero(
            is_non_space & (classes | np.append(_BLANK, classes[:-1]) > 0)
        )
        sentence_ends = [match.end() for match in _SENTENCE_END.finditer(text)]

        # Sentences are ranges of word indices, so whitespace alone never forms a sentence.
        starts_sentence = np.zeros(len(word_starts) + 1, bool)
        starts_sentence[
            np.searchsorted(word_starts, [0, *sentence_ends, len(text)])
        ] = True
        hashes = np.add.reduceat(
            codes * is_non_space, word_starts, dtype=np.uint32
        ) * np.uint32(0x9E3779B1)
        starts_sentence[
            _find_minimizers(hashes, starts_sentence[:-1].cumsum(), rule.stretch)
        ] = True
        bounds = np.flatnonzero(starts_sentence)

        self._text = text
        self._codes = codes
        self._is_solid = is_non_space
        self._places = np.append(word_starts, len(text))[bounds]
        self._firsts, self._ends = _find_spans(bounds, rule)

    def span_hashes(self) -> np.ndarray:
        non_space_codes = memoryview(self._codes[self._is_solid])
        offsets = self._places - np.searchsorted(
            np.flatnonzero(~self._is_solid), self._places
        )
        ranges = zip(offsets[self._firsts].tolist(), offsets[self._ends].tolist())
        hashes = [
            xxh3_64_intdigest(non_space_codes[start:end]) for start, end in ranges
        ]
        return np.array(hashes, np.uint64).view(np.int64)

    def keeping(
        self, retained_spans: list[int]
    ) -> tuple[str | None, list[tuple[int, int]]]:
        """Remove all spans not in `retained_spans`, returning the new text and removed ranges."""
        coverage_deltas = np.zeros(len(self._places), np.int64)
        np.add.at(coverage_deltas, np.delete(self._firsts, retained_spans), 1)
        np.add.at(coverage_deltas, np.delete(self._ends, retained_spans), -1)
        edges = self._places[
            np.diff(coverage_deltas.cumsum() > 0, prepend=False)
        ].tolist()
        if not edges:
            return _NO_REMOVALS

        removed = list(zip(edges[::2], edges[1::2]))
        parts = []
        position = 0
        for start, end in removed:
            segment = self._text[position:start]
            if end == len(self._text):
                segment = segment.rstrip()
            elif (
                segment and not segment.endswith("\n") and "\n" in self._text[start:end]
            ):
                # Preserve a line break so the removal does not merge separate lines.
                segment = segment.rstrip() + "\n"
            parts.append(segment)
            position = end
        return "".join(parts) + self._text[position:], removed


def _find_minimizers(
    hashes: np.ndarray, sentence_ids: np.ndarray, width: int
) -> np.ndarray:
    """Return the index of the smallest hash in each window of `width` words within a sentence."""
    starts = np.arange(max(len(hashes) - width + 1, 0))
    starts = starts[sentence_ids[starts] == sentence_ids[starts + width - 1]]
    if not len(starts):
        return starts
    return starts + sliding_window_view(hashes, width)[starts].argmin(axis=1)


def _find_spans(bounds: np.ndarray, rule: SpanRule) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's [start, end) sentence indices, given each sentence's word offset."""
    indices = np.arange(len(bounds))
    ends = np.maximum(
        np.searchsorted(bounds, bounds + rule.words), indices + rule.sentences
    )
    starts = np.searchsorted(bounds, bounds - rule.words, "right") - 1
    starts = np.minimum(starts, indices - rule.sentences)
    forward = (indices * len(bounds) + ends)[ends < len(bounds)]
    backward = (starts * len(bounds) + indices)[starts >= 0]
    return np.divmod(np.union1d(forward, backward), len(bounds))
