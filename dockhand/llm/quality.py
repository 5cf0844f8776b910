"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model each document has a raw score, here a weighted sum of its features, and
the probability that one is preferred to another is the sigmoid of the score difference. The weights
therefore minimize logistic loss on the feature differences of preference pairs. Pairs only define a
ranking, so the pass threshold is set at a quantile of the raw scores of the whole corpus.

A score depends only on the full, untruncated text, so identical texts tie. Duplicate rows each
count towards the quantile, an empty corpus gives an accept-all model, and other columns are not read.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhand.functions.columns import ColumnOrName, column
from dockhand.llm.batches import map_slices, sanitize_text
from dockhand.llm.characters import character_table, code_points
from dockhand.runtime import materialize, materialize_with_metrics

# The score of a document that is exactly at the threshold.
PASS_SCORE = 0.7
MAX_PAIRS = 50_000

FEATURES = (
    "is_blank",
    "log_words",
    "log_word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "commonest_word",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
    "unfinished_lines",
)

_CLASSES = (
    r"\p{Lu}",
    r"[\p{L}\p{M}]",
    r"\p{N}",
    r"\s",
    r"""[.,;:'"()\-–—‘’“”«»。，、]""",
)
_LINE_END_PUNCTUATION = tuple(".!?…:\"'”’»)。！？")
# Smoothing term added to ratio denominators, so a few outliers in a short text have little effect.
_PRIOR = 8
_L2_PENALTY = 1e-3
_MAX_PAIRS_PER_DOCUMENT = 8
# Raw scores are clipped to +/- this limit and binned at 1/64, which bounds the histogram size.
_STEPS, _MERIT_LIMIT = 64, 256


def text_features(text: ColumnOrName) -> Column:
    """Compute the FEATURES of the full text as `array<double>`. Null text is treated as empty."""

    def extract_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_features, texts.to_pylist()), pa.list_(pa.float64())
        )

    return map_slices(extract_batch, sanitize_text(text), "array<double>")


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per feature. `bar` is the minimum raw score that passes."""

    weights: tuple[float, ...]
    bar: float

    @classmethod
    def from_preferences(
        cls,
        corpus: DataFrame,
        pairs: DataFrame,
        reject_share: float,
        max_pairs: int = MAX_PAIRS,
    ) -> QualityModel:
        """Fit on at most `max_pairs` of the `pairs` of `better` and `worse` feature vectors.

        The threshold is the `reject_share` quantile of the raw scores of the corpus's `features`.
        Documents with tied scores get the same prediction; those at the threshold pass.
        """
        weights = _fit_weights(pairs, max_pairs)
        bins, counts = _histogram(corpus, weights, F.count("*"))
        return cls(weights, _quantile(bins, counts, reject_share))

    @classmethod
    def from_labels(
        cls,
        corpus: DataFrame,
        labels: DataFrame,
        reject_share: float | None = None,
        max_pairs: int = MAX_PAIRS,
        *,
        id_column: str = "doc_id",
        label_column: str = "quality",
    ) -> QualityModel:
        """Fit a model that ranks label 1 above label 0, sampling at most `max_pairs` pairs.

        The corpus needs ids and `features`, and is read twice. If `reject_share` is omitted, the
        quantile that misclassifies the fewest labelled documents is used. Null ids, labels other
        than 0 and 1, and ids with conflicting labels are ignored; duplicate labels count once. If
        either class is missing there are no pairs, so all non-blank documents tie and pass.
        """
        label = F.col(label_column)
        consistent_labels = materialize(
            labels.where(label.isin(0, 1))
            .groupBy(id_column)
            .agg(
                F.every(label == 1).alias("is_good"),
                F.every(label == 0).alias("is_bad"),
            )
            .where(F.col("is_good") | F.col("is_bad"))
        )
        count_exprs = {"good": F.count_if("is_good"), "bad": F.count_if("is_bad")}
        labelled, class_counts = materialize_with_metrics(
            corpus.select(id_column, "features").join(consistent_labels, id_column),
            **count_exprs,
        )

        pairs = _build_preference_pairs(labelled, min(class_counts.values()), max_pairs)
        weights = _fit_weights(pairs, max_pairs)
        bins, counts = _histogram(corpus, weights, F.count("*"))
        if reject_share is None:
            threshold = _find_best_threshold(
                *_histogram(labelled, weights, *count_exprs.values())
            )
            reject_share = (
                counts[bins < threshold].sum() / max(counts.sum(), 1)
                if any(weights)
                else 0
            )
        return cls(weights, _quantile(bins, counts, reject_share))

    def score(self, features: ColumnOrName) -> Column:
        """Map the raw score monotonically to [0, 1]: PASS_SCORE at the threshold, 0 if blank."""
        reject_weight = (1 - PASS_SCORE) * F.exp(
            self.bar - _raw_score(features, self.weights)
        )
        return (1 - column(features)[0]) * PASS_SCORE / (PASS_SCORE + reject_weight)


def _extract_features(text: str) -> list[float]:
    words = text.lower().split()
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    class_counts = np.bincount(
        character_table(*_CLASSES).take(code_points(text)), minlength=6
    )
    symbols, capitals, _, digits, whitespace, punctuation = class_counts.tolist()
    frequencies = Counter(words)
    char_stats = capitals, digits, punctuation, symbols
    word_stats = (
        sum(
            count
            for word, count in frequencies.items()
            if len(word) <= 3 and word.isalpha()
        ),
        max(frequencies.values(), default=1) - 1,
        sum(map(operator.eq, words, words[1:])),
        len(words) - len(frequencies),
        len(words[2:]) - len(set(zip(words, words[1:], words[2:]))),
    )
    line_stats = len(lines) - len(set(lines)), sum(
        not line.endswith(_LINE_END_PUNCTUATION) for line in lines
    )
    return [
        float(not words),
        math.log1p(len(words)),
        math.log1p((len(text) - whitespace) / max(len(words), 1)),
        *(count / (len(text) + _PRIOR) for count in char_stats),
        *(count / (len(words) + _PRIOR) for count in word_stats),
        *(count / (len(lines) + _PRIOR) for count in line_stats),
    ]


def _raw_score(features: ColumnOrName, weights: tuple[float, ...]) -> Column:
    score = sum(
        column(features)[index] * weight for index, weight in enumerate(weights)
    )
    return F.greatest(F.least(score, F.lit(_MERIT_LIMIT)), F.lit(-_MERIT_LIMIT))


def _build_preference_pairs(
    labelled: DataFrame, minority_count: int, max_pairs: int
) -> DataFrame:
    """Hash documents into buckets over several rounds, pairing one of each label per bucket."""
    num_rounds = min(
        _MAX_PAIRS_PER_DOCUMENT, max(1, max_pairs // max(minority_count, 1))
    )
    sample_hash = F.xxhash64("deal", "features")
    return (
        labelled.withColumn("deal", F.explode(F.sequence(F.lit(1), F.lit(num_rounds))))
        .groupBy(
            "deal", F.pmod(sample_hash, F.lit(max(1, min(minority_count, max_pairs))))
        )
        .agg(
            F.min_by("features", F.when(F.col("is_good"), sample_hash)).alias("better"),
            F.min_by("features", F.when(F.col("is_bad"), sample_hash)).alias("worse"),
        )
    )


def _fit_weights(pairs: DataFrame, max_pairs: int) -> tuple[float, ...]:
    """Minimize mean logistic loss by Newton's method, with an L2 penalty on the scaled weights."""
    difference = F.zip_with("better", "worse", lambda better, worse: better - worse)
    sample = pairs.select(difference.alias("difference")).dropna()
    sample = sample.orderBy(F.xxhash64("difference")).limit(max_pairs).toArrow()
    if not len(sample):
        return (0.0,) * len(FEATURES)
    differences = np.stack(sample["difference"].to_numpy())
    scales = np.maximum(np.sqrt((differences**2).mean(axis=0)), 0.01)
    scaled = differences / scales
    weights = np.zeros(len(scales))
    for _ in range(100):
        misrank_prob = (1 - np.tanh(scaled @ weights / 2)) / 2
        gradient = _L2_PENALTY * weights - misrank_prob @ scaled / len(scaled)
        hessian = (scaled.T * misrank_prob * (1 - misrank_prob)) @ scaled / len(scaled)
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple((weights / scales).tolist())


def _histogram(
    df: DataFrame, weights: tuple[float, ...], *agg_exprs: Column
) -> list[np.ndarray]:
    """Return the non-empty raw score bins in ascending order, and each aggregate per bin."""
    score_bin = F.floor(_raw_score("features", weights) * _STEPS).alias("step")
    histogram = df.groupBy(score_bin).agg(*agg_exprs).toArrow().sort_by("step")
    return [values.to_numpy() for values in histogram.columns]


def _find_best_threshold(
    bins: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> float:
    """Return the midpoint between adjacent score bins that minimizes classification errors."""
    split_index = np.argmin(np.append(0, np.cumsum(positives - negatives)))
    return np.concatenate([bins[:1] - _STEPS, bins, [math.inf]])[
        split_index : split_index + 2
    ].mean()


def _quantile(bins: np.ndarray, counts: np.ndarray, reject_share: float) -> float:
    """Return a raw score threshold that rejects as many documents as `reject_share` allows."""
    if not 0 <= reject_share <= 1:
        raise ValueError("The share to reject must be from 0 to 1")
    split_index = np.searchsorted(
        counts.cumsum() / max(counts.sum(), 1), reject_share, "right"
    )
    gap_edges = [*(bins[:split_index][-1:] + 1), *bins[split_index:][:1]]
    return float(np.mean(gap_edges or 0)) / _STEPS
