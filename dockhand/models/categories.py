"""Product category prediction from item names and descriptions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.columns import total
from dockhand.functions.times import timestamp_ntz_literal
from dockhand.operators.joins import lookup
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import materialize_with_metrics
from dockhand.sources.stored import StoredTable
from dockhand.sources.tables import Source, open_source, get_setup_list
from dockhand.storage import Location

# Weights are fixed-point integers in this unit, so sums do not depend on the order of addition.
_WEIGHT_UNIT = 1e-6


def item_category_model(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    cutoff: datetime = datetime(2021, 1, 1),
    retrain: bool = True,
) -> DataFrame:
    """Train on categorised items created before the cutoff and predict a category for the rest.

    The model is saved to `target`. With `retrain=False`, the existing model there is used instead.
    """
    tables = open_source(spark, source)
    categories = get_setup_list(tables, "PRODUCT_CATEGORY")
    label_cols = {"known_category_id": "list_id"}
    items = lookup(
        tables["item_master"], "product_category_id", categories, "list_id", label_cols
    )
    is_before_cutoff = (F.col("created") < timestamp_ntz_literal(cutoff)).eqNullSafe(
        True
    )
    is_training = is_before_cutoff & F.col("known_category_id").isNotNull()

    model = StoredTable(Warehouse(spark, target).model_folder("item_category"))
    if retrain:
        train_categories(model, items.where(is_training))
    return suggest_categories(model, items.where(~is_training))


def train_categories(model: StoredTable, items: DataFrame) -> None:
    """Fit naive Bayes to items labelled with a `known_category_id` from a small setup list.

    The model is a table with one row per word, holding a weight for each category. Complement
    naive Bayes is used because the classes are highly imbalanced.
    """
    label = F.col("known_category_id")
    categories = sorted(row[0] for row in items.select(label).distinct().collect())
    complements = {
        f"not_{i}": F.count_if(label != value) for i, value in enumerate(categories)
    }
    by_word = items.withColumn("word", F.explode(_tokenize())).groupBy("word")
    counts = by_word.agg(
        F.count("*").alias("uses"), *(n.alias(name) for name, n in complements.items())
    )
    counts, totals = materialize_with_metrics(
        counts, words=F.count("*"), **{name: total(name) for name in complements}
    )
    neg_log_probs = (
        F.log((totals[name] + totals["words"]) / (F.col(name) + 1))
        for name in complements
    )
    weights = F.array(*(value / _WEIGHT_UNIT for value in neg_log_probs)).cast(
        "array<bigint>"
    )
    model.replace(
        counts.select("word", weights.alias("weights")), categories=categories
    )


def suggest_categories(model: StoredTable, items: DataFrame) -> DataFrame:
    """Return each item's `predicted_category_id`, null only if the training set was empty."""
    tokens = items.withColumn("word", F.explode(_tokenize()))
    weighted = lookup(tokens, "word", model.read(), "word", {"weights": "weights"})
    candidates = [
        F.struct(
            total(F.col("weights")[i]).alias("score"),
            F.lit(label).cast("bigint").alias("id"),
        )
        for i, label in enumerate(model.current().notes["categories"])
    ]
    best = (
        F.array_max(F.array(*candidates))["id"]
        if candidates
        else F.lit(None).cast("bigint")
    )
    return weighted.groupBy("item_id", "known_category_id").agg(
        best.alias("predicted_category_id")
    )


def _tokenize() -> Column:
    """Tokenize the name and description. An empty end-of-text token ensures at least one token."""
    text = F.upper(F.concat_ws(" ", "name", "salesdescription"))
    return F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+|\z)"))
