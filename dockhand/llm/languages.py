"""Span-level language identification for texts that may mix several languages.

A word's script limits its candidates to the languages that used that script in training. Each
candidate scores the word by its character unigrams and trigrams. Viterbi decoding over those
scores, with a penalty for every language switch, labels the spans.

Each row is processed independently and without truncation, so duplicate rows get identical
results, empty input produces empty output, and other columns do not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhand.functions.columns import ColumnOrName
from dockhand.llm.batches import (
    map_slices,
    iter_slices,
    aggregate_counts,
    sanitize_text,
)
from dockhand.llm.characters import NUM_CODE_POINTS, character_table, code_points
from dockhand.runtime import repartition_small_scan

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SWITCH_PENALTY = 30.0

# Unicode scripts with their own character class. Letters of all other scripts share a fallback.
_SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han "
    "Hangul Hebrew Hiragana Kannada Katakana Khmer Lao Latin Malayalam Mongolian Myanmar Oriya "
    "Sinhala Tamil Telugu Thaana Thai Tibetan"
).split()
_CLASSES = (
    r"\p{M}",
    *(rf"[\p{{Script={name}}}&&\p{{L}}]" for name in _SCRIPTS),
    r"\p{L}",
)
_MARK_CLASS = 1
# A language is a candidate for the scripts that make up at least this share of its letters.
_MIN_SCRIPT_SHARE = 0.01
_NGRAM_HASH_BITS = 16
_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
# Interpolation weight of the pooled distribution in each language's n-gram frequencies.
_SMOOTHING = 0.01
_WORDS_PER_BATCH = 1 << 14
# Scoring batch size, measured as bytes of text times the number of languages.
_SCORES_PER_BATCH = 1 << 24

_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


def train_language_model(
    documents: DataFrame, *, text_column: str = "text", language_column: str = "lang"
) -> Broadcast[LanguageModel]:
    """Train a character n-gram model on all labelled documents and broadcast it.

    The model uses 256 KiB per language. Raises ValueError for more than MAX_LANGUAGES languages.
    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    """
    labelled_df = documents.select(
        sanitize_text(text_column).alias("text"),
        F.col(language_column).cast("string").alias("lang"),
    ).dropna(subset=["lang"])
    language_rows = (
        labelled_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    languages = sorted(row.lang for row in language_rows)

    def update_counts(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for language in batch["lang"].unique().to_pylist():
            ngram_counts, script_counts = np.split(
                counts[languages.index(language)], [_NGRAM_BUCKETS]
            )
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = _Words(texts)
                np.add.at(script_counts, words.scripts, words.sizes)
                for _, hashes in words.grams():
                    ngram_counts += np.bincount(
                        hashes.ravel(), minlength=_NGRAM_BUCKETS
                    )

    counts = aggregate_counts(
        repartition_small_scan(labelled_df),
        (len(languages), _NGRAM_BUCKETS + len(_CLASSES) + 1),
        update_counts,
    )
    model = LanguageModel.from_counts(
        languages, *np.split(counts, [_NGRAM_BUCKETS], axis=1)
    )
    return documents.sparkSession.sparkContext.broadcast(model)


def identify_language(
    text: ColumnOrName,
    model: Broadcast[LanguageModel],
    switch_penalty: float = SWITCH_PENALTY,
) -> Column:
    """Return a struct of `lang`, `score` and `spans` for the whole text.

    Spans cover [`start`, `end`) in zero-based code points; words in a script that no language uses
    are labelled `und`. `lang` is the trained language whose spans contain the most letters, and
    `score` is its share of all letters. Ties go to the language with more training text. `lang` is
    `und`, with a score of 0, if the text is null or has no letters, or if the model is empty.
    """
    return map_slices(
        lambda texts: model.value.identify(texts, switch_penalty),
        sanitize_text(text),
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of hashed n-grams, and the scripts each language uses."""

    languages: list[str]
    weights: np.ndarray
    uses_script: np.ndarray

    @classmethod
    def from_counts(
        cls, languages: list[str], ngram_counts: np.ndarray, script_counts: np.ndarray
    ) -> LanguageModel:
        letter_counts = script_counts.sum(axis=1)
        order = np.argsort(-letter_counts, kind="stable")[
            : np.count_nonzero(letter_counts)
        ]
        probs = ngram_counts[order] / ngram_counts[order].sum(axis=1, keepdims=True)
        pooled_probs = (probs.sum(axis=0) + 1 / _NGRAM_BUCKETS) / (len(order) + 1)
        return cls(
            [languages[i] for i in order],
            np.log((1 - _SMOOTHING) * probs + _SMOOTHING * pooled_probs).astype(
                np.float32
            ),
            script_counts[order] >= _MIN_SCRIPT_SHARE * letter_counts[order, None],
        )

    def identify(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        """Identify languages in batches.

        Every word has a score per language, so batches shrink as the number of languages grows.
        """
        batches = iter_slices(texts, _SCORES_PER_BATCH // (len(self.languages) + 1))
        return pa.concat_arrays(
            [self._identify_together(batch, switch_penalty) for batch in batches]
        )

    def _identify_together(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        words = _Words(texts)
        label_names = pa.array([*self.languages, UNDETERMINED])
        labels = viterbi_decode(self._scores(words), words.bounds, switch_penalty)

        letter_counts = np.zeros((len(texts), len(label_names)), np.int64)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        np.add.at(
            letter_counts.ravel(), text_indices * len(label_names) + labels, words.sizes
        )
        totals = letter_counts.sum(axis=1)
        letter_counts[:, -1] = 0
        top_labels = np.where(
            totals > 0, letter_counts.argmax(axis=1), len(self.languages)
        )

        span_bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.bounds)
        first_words = span_bounds[:-1]
        last_words = span_bounds[1:] - 1
        text_offsets = words.text_starts[text_indices[first_words]]
        spans = {
            "start": words.starts[first_words] - text_offsets,
            "end": words.starts[last_words] + words.sizes[last_words] - text_offsets,
            "lang": label_names.take(labels[first_words]),
        }
        result = {
            "lang": label_names.take(top_labels),
            "score": letter_counts.max(axis=1) / np.maximum(totals, 1),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(span_bounds, words.bounds),
                pa.record_batch(spans).to_struct_array(),
            ),
        }
        return pa.record_batch(result).to_struct_array()

    def _scores(self, words: _Words) -> np.ndarray:
        """Return a language-by-word score matrix, plus a last row for words with no candidate."""
        scores = np.full(
            (len(self.languages) + 1, len(words.sizes)), -np.inf, np.float32
        )
        for word_slice, hashes in words.grams():
            word_offsets = np.cumsum(words.sizes[word_slice]) - words.sizes[word_slice]
            for row, weights, uses_script in zip(
                scores, self.weights, self.uses_script
            ):
                if (is_candidate := uses_script[words.scripts[word_slice]]).any():
                    word_scores = np.add.reduceat(
                        weights.take(hashes).sum(axis=0), word_offsets
                    )
                    np.copyto(row[word_slice], word_scores, where=is_candidate)
        scores[-1, ~self.uses_script.any(axis=0)[words.scripts]] = 0
        return scores


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's row index on the highest-scoring path, with `penalty` per label switch.

    Text n covers columns `bounds[n]:bounds[n + 1]`. All texts are decoded in lockstep, so columns
    are reordered by word position within their text, longest text first.
    """
    lengths = np.diff(bounds)
    length_ranks = np.argsort(np.argsort(-lengths))
    positions = np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)
    step_offsets = np.append(0, np.cumsum(np.bincount(positions)))
    columns = step_offsets[positions] + np.repeat(length_ranks, lengths)
    trellis = np.empty_like(scores)
    trellis[:, columns] = scores
    steps = list(zip(*(step_offsets[start:].tolist() for start in range(3))))

    # Forward pass: store the best path score for each row, relative to the column's maximum.
    trellis -= trellis.max(axis=0)
    for prev_start, start, end in steps:
        current = trellis[:, start:end]
        current += np.maximum(
            trellis[:, prev_start : prev_start + end - start], -penalty
        )
        current -= current.max(axis=0)

    labels = trellis.argmax(axis=0)
    keep_label = trellis >= -penalty
    indices = np.arange(len(columns))
    for prev_start, start, end in reversed(steps):
        prev_step = slice(prev_start, prev_start + end - start)
        next_labels = labels[start:end]
        np.copyto(
            labels[prev_step],
            next_labels,
            where=keep_label[next_labels, indices[prev_step]],
        )
    return labels[columns]


class _Words:
    """The words in a batch of texts: runs of letters in one script, with their combining marks."""

    def __init__(self, texts: pa.Array):
        codes = code_points(" ".join(["", *texts.to_pylist(), ""]))
        classes = character_table(*_CLASSES).take(codes)
        if (is_mark := classes == _MARK_CLASS).any():
            classes = classes[np.maximum.accumulate(np.arange(len(codes)) * ~is_mark)]
        run_starts = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        is_word = classes[run_starts[:-1]] > 0
        self.starts = run_starts[:-1][is_word]
        self.sizes = np.diff(run_starts)[is_word]
        self.scripts = classes[self.starts]
        self.text_starts = np.cumsum(np.append(1, pc.utf8_length(texts).to_numpy() + 1))
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self._codes, self._classes = codes, classes

    def grams(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of words, with a unigram hash and a centred trigram hash per letter."""
        for start in range(0, len(self.starts), _WORDS_PER_BATCH):
            word_slice = slice(start, start + _WORDS_PER_BATCH)
            padded_slice = slice(
                self.starts[start] - 1,
                self.starts[word_slice][-1] + self.sizes[word_slice][-1] + 1,
            )
            is_letter = self._classes[padded_slice] > 0
            letters = _lowercase_table().take(self._codes[padded_slice]) * is_letter
            unigrams = letters[1:-1] * np.uint32(0x9E3779B1)
            trigrams = (unigrams + letters[:-2] + 1) * np.uint32(0x85EBCA77) + letters[
                2:
            ]
            hashes = (
                np.stack([unigrams, trigrams * np.uint32(0xC2B2AE3D)])
                >> 32 - _NGRAM_HASH_BITS
            )
            yield word_slice, hashes.compress(is_letter[1:-1], axis=1).astype(np.intp)


@cache
def _lowercase_table() -> np.ndarray:
    table = np.arange(NUM_CODE_POINTS, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(character_table(r"[\p{Lu}\p{Lt}]"))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table
