"""Linear models with an additional per-vendor effect.

Features shared by many documents are hashed into a fixed-size vector and fitted with MLlib. Vendor
cardinality is unbounded, so vendor effects are kept in a table. Each is estimated from the shared
model's residuals for that vendor, and shrunk towards zero when the vendor has few documents.
"""

import math
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhand.models.store import ModelStore, StoredModel
from dockhand.operators.joins import lookup
from dockhand.runtime import materialize_with_metrics
from dockhand.sources.documents import reporting_amount
from dockhand.sources.tables import Tables
from dockhand.storage import StoragePath

NUM_HASH_FEATURES = 1 << 14
MAX_ITERATIONS = 30
TOLERANCE = 1e-4


def with_vendor_features(documents: DataFrame, tables: Tables) -> DataFrame:
    """Add the vendor's `country` and `vendor_type`, and the document's `size` on a log scale."""
    vendor_cols = {"country": "country", "vendor_type": "vendor_type_id"}
    documents = lookup(
        documents, "entity_id", tables["vendor_master"], "vendor_id", vendor_cols
    )
    return documents.withColumn("size", F.floor(F.log1p(F.abs(reporting_amount()))))


class VendorEffectModel:
    """Regression of `label` on categorical `feature_cols` and the vendor in `entity_id`.

    `trait_prior` and `vendor_prior` are the L2 regularisation strengths of the feature coefficients
    and the vendor effects, respectively.
    """

    model_class: type[LinearRegressionModel | LogisticRegressionModel] = (
        LinearRegressionModel
    )

    def __init__(
        self,
        model_dir: StoragePath,
        feature_cols: Sequence[str],
        trait_prior: float,
        vendor_prior: float,
    ):
        self.store = ModelStore(model_dir, self.model_class)
        self._traits = list(feature_cols)
        self._trait_prior = trait_prior
        self._vendor_prior = vendor_prior

    def train(self, train_df: DataFrame) -> StoredModel:
        """Fit the model on rows with a `label` column and save it."""
        train_df, metrics = materialize_with_metrics(
            train_df.select("entity_id", "label", *self._traits),
            rows=F.count("*"),
            mean=F.avg("label"),
            varies=F.max("label") > F.min("label"),
        )
        fitted = None
        if metrics["varies"]:
            estimator = self._estimator().setParams(
                regParam=self._trait_prior / metrics["rows"],
                standardization=False,
                maxIter=MAX_ITERATIONS,
                tol=TOLERANCE,
            )
            fitted = estimator.fit(self._hashed(train_df))
        baseline = self._constant(metrics["rows"], metrics["mean"] or 0.0)

        def compute_vendor_effects(shared_model: Model | None) -> DataFrame:
            """Take one Newton step per vendor; in linear regression, a shrunken mean residual."""
            expected = self._expected(F.col("score"))
            weight = F.sum(self._weight(expected)) + self._vendor_prior
            return (
                self._shared_score(
                    train_df.dropna(subset=["entity_id"]), shared_model, baseline
                )
                .groupBy("entity_id")
                .agg((F.sum(F.col("label") - expected) / weight).alias("effect"))
            )

        return self.store.save(fitted, compute_vendor_effects, constant=baseline)

    def predict(self, trained: StoredModel, df: DataFrame) -> DataFrame:
        """Add the prediction as `expected`. Null and unseen values contribute no effect."""
        scored = self._shared_score(df, trained.fitted, trained.notes["constant"])
        scored = lookup(
            scored, "entity_id", trained.table, "entity_id", {"effect": "effect"}
        )
        score = F.col("score") + F.coalesce("effect", F.lit(0.0))
        return scored.select(*df.columns, self._expected(score).alias("expected"))

    def _hashed(self, df: DataFrame) -> DataFrame:
        hasher = FeatureHasher(
            numFeatures=NUM_HASH_FEATURES,
            inputCols=self._traits,
            categoricalCols=self._traits,
            outputCol="features",
        )
        return hasher.transform(df)

    def _shared_score(
        self, df: DataFrame, fitted: Model | None, baseline: float
    ) -> DataFrame:
        if fitted is None:
            return df.withColumn("score", F.lit(baseline))
        return fitted.transform(self._hashed(df)).withColumn(
            "score", self._fitted_score()
        )

    def _estimator(self) -> LinearRegression | LogisticRegression:
        return LinearRegression(solver="l-bfgs")

    def _fitted_score(self) -> Column:
        return F.col("prediction")

    def _constant(self, row_count: int, mean: float) -> float:
        return mean

    def _expected(self, score: Column) -> Column:
        return score

    def _weight(self, expected: Column) -> Column:
        return F.lit(1.0)


class VendorEffectClassifier(VendorEffectModel):
    """Logistic variant for 0/1 labels: effects are additive in log odds; predicts a probability."""

    model_class = LogisticRegressionModel

    def _estimator(self) -> LogisticRegression:
        return LogisticRegression(family="binomial")

    def _fitted_score(self) -> Column:
        return vector_to_array(F.col("rawPrediction"))[1]

    def _constant(self, row_count: int, mean: float) -> float:
        return math.log((row_count * mean + 1) / (row_count * (1 - mean) + 1))

    def _expected(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-score))

    def _weight(self, expected: Column) -> Column:
        return expected * (1 - expected)
