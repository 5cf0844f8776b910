"""The quality classifier: its weights, its bar, and accuracy on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockhand.llm.quality import FEATURES, PASS_SCORE, QualityModel
from dockhand.llm.queries import held_out, quality_scores
from dockhand.sources.tables import open_source
from tests.llm.texts import DOCUMENT_SCHEMA, prose, with_conflicting_columns
from tests.support import to_sorted_rows, sample_folder

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_the_weights_behind_noisy_preferences_are_recovered_and_the_bar_is_a_quantile(
    table,
):
    generator = np.random.default_rng(1)
    features = generator.normal(size=(2, 8000, len(FEATURES))) * (
        np.arange(len(FEATURES)) > 0
    )
    weights = np.array([0, 1.0, -0.5, *[0] * (len(FEATURES) - 3)])
    first_wins = generator.logistic(size=8000) < (features[0] - features[1]) @ weights
    ordered = np.where(first_wins[:, None], features, features[::-1]).tolist()
    pairs = table(
        "better array<double>, worse array<double>", *zip(*ordered), (None, None)
    )
    corpus = table("features array<double>", *zip(features[0].tolist()))

    model = QualityModel.from_preferences(
        corpus, pairs, reject_share=0.3, max_pairs=6000
    )
    assert model.weights == pytest.approx(weights, abs=0.08)
    rejected = corpus.where(model.score("features") < PASS_SCORE).count()
    assert 0.29 < rejected / 8000 <= 0.3


def test_weights_bar_and_scores_are_those_of_plain_gradient_descent_and_sorting(table):
    generator = np.random.default_rng(2)
    better, worse = generator.normal(size=(2, 300, len(FEATURES))) * (
        np.arange(len(FEATURES)) > 0
    )
    better[:, 1:4] += 0.5
    scales = np.maximum(np.sqrt(((better - worse) ** 2).mean(axis=0)), 0.01)
    differences = (better - worse) / scales
    weights = np.zeros(len(FEATURES))
    for _ in range(3000):
        upsets = 1 / (1 + np.exp(differences @ weights))
        weights += (differences.T * upsets).mean(axis=1) - weights / 1000

    preferences = zip(better.tolist(), worse.tolist())
    pairs = table("better array<double>, worse array<double>", *preferences)
    corpus = table("doc_id int, features array<double>", *enumerate(worse.tolist()))
    model = QualityModel.from_preferences(corpus, pairs, reject_share=0.25)
    assert model.weights == pytest.approx(weights / scales, abs=1e-6)
    merits = worse @ (weights / scales)
    assert np.sort(merits)[74] - 2 / 64 <= model.bar <= np.sort(merits)[75]
    odds = np.exp(merits - model.bar) * PASS_SCORE / (1 - PASS_SCORE)
    scores = [
        score
        for _, score in to_sorted_rows(corpus.select("doc_id", model.score("features")))
    ]
    assert scores == pytest.approx(odds / (1 + odds), abs=1e-5)


def test_held_out_labels_are_predicted_and_never_learned(spark):
    tables = open_source(spark, sample_folder("sf0.01"))
    scores = quality_scores(spark, tables)
    held = scores.where("held_out").join(tables["labels"], "doc_id").toPandas()
    assert len(held) > 50 and (held.predicted == held.quality).mean() >= 0.97

    flipped = F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    blind = {
        "documents": tables["documents"].select("doc_id", "text"),
        "labels": tables["labels"].withColumn("quality", flipped),
    }
    assert to_sorted_rows(quality_scores(spark, blind)) == to_sorted_rows(scores)


def test_odd_rows_and_labels(spark, table):
    # The texts with odd ids are junk on purpose.
    texts = [prose(n).replace(" ", "### ") if n % 2 else prose(n) for n in range(60)]
    odd = [
        (None, texts[0]),
        (0, texts[0]),
        (100, None),
        (101, " "),
        (102, "buy now " * 200_000),
    ]
    documents = with_conflicting_columns(
        table(DOCUMENT_SCHEMA, *enumerate(texts), *odd)
    )
    labels = [(n, 1 - n % 2) for n in range(40)] + [
        (None, 0),
        (0, 1),
        (2, 0),
        (4, None),
        (6, 5),
    ]
    tables = {
        "documents": documents,
        "labels": with_conflicting_columns(table(LABEL_SCHEMA, *labels)),
    }
    found = to_sorted_rows(
        quality_scores(spark, tables), "doc_id", "predicted", "score"
    )

    expected = [
        (None, 1),
        (0, 1),
        *((n, 1 - n % 2) for n in range(60)),
        (100, 0),
        (101, 0),
    ]
    assert [row[:2] for row in found[:-1]] == expected
    assert len({score for _, _, score in found[:3]}) == 1
    assert (
        all(0 <= score <= 1 for _, _, score in found)
        and found[-2][2] == found[-3][2] == 0
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (3, 0)]])
def test_without_a_pair_all_documents_with_words_pass(spark, table, labels):
    documents = table(DOCUMENT_SCHEMA, (1, "one"), (2, None), (3, prose(1)))
    found = quality_scores(
        spark, {"documents": documents, "labels": table(LABEL_SCHEMA, *labels)}
    )
    assert to_sorted_rows(found, "doc_id", "score", "predicted") == [
        (1, 0.7, 1),
        (2, 0, 0),
        (3, 0.7, 1),
    ]


def test_no_documents_give_no_scores(spark, table):
    tables = {
        "documents": table(DOCUMENT_SCHEMA),
        "labels": table(LABEL_SCHEMA, (1, 1)),
    }
    assert quality_scores(spark, tables).collect() == []
