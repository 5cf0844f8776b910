"""Forecasts of order delivery times and late bill payments.

Each job trains on documents before a cutoff, saves its model to `target`, and scores the later
documents. With `retrain=False`, the existing model at `target` is used for scoring instead.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.times import days_between, timestamp_ntz_literal
from dockhand.models.vendor_effects import (
    VendorEffectClassifier,
    VendorEffectModel,
    with_vendor_features,
)
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import materialize
from dockhand.sources.documents import get_current_bills, current_orders
from dockhand.sources.tables import Source, open_source
from dockhand.storage import Location

CUTOFF = datetime(2025, 4, 1)


def delivery_time_model(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    cutoff: datetime = CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict days to delivery for orders created at or after the cutoff.

    Carrier, country and vendor effects are multiplicative, so the label is log-transformed.
    Training uses only completed deliveries, and only features known when the order was placed.
    """
    tables = open_source(spark, source)
    feature_cols = ["carrier", "country", "vendor_type", "currency_id", "size"]
    is_before_cutoff = F.col("create_date") < timestamp_ntz_literal(cutoff)
    orders = with_vendor_features(current_orders(tables), tables).select(
        "transaction_id",
        "entity_id",
        *feature_cols,
        days_between("create_date", "shipment_received").alias("actual_days"),
        (
            is_before_cutoff
            & (F.col("shipment_received") < timestamp_ntz_literal(cutoff))
        ).alias("is_example"),
        (~is_before_cutoff).alias("is_new"),
    )
    orders = materialize(orders)

    log_days = F.log1p(F.greatest("actual_days", F.lit(0)))
    train_df = orders.where("is_example").withColumn("label", log_days)
    model_dir = Warehouse(spark, target).model_folder("delivery_time")
    model = VendorEffectModel(
        model_dir, feature_cols, trait_prior=3.0, vendor_prior=3.0
    )
    trained = model.train(train_df) if retrain else model.store.load()
    predicted = F.greatest(F.expm1("expected"), F.lit(0.0)).alias("predicted_days")
    scored = model.predict(trained, orders.where("is_new"))
    return scored.select("transaction_id", "actual_days", predicted)


def late_payment_model(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    cutoff: datetime = CUTOFF,
    horizon: datetime = datetime(2025, 12, 1),
    retrain: bool = True,
) -> DataFrame:
    """Predict the probability of late payment for bills due in `[cutoff, horizon)`.

    A bill is late if it is still open, or was closed on a day after its due date.
    """
    tables = open_source(spark, source)
    feature_cols = ["payment_terms_id", "weeks_to_pay", "vendor_type", "size"]
    bills = get_current_bills(tables).where(
        F.col("due_date") < timestamp_ntz_literal(horizon)
    )
    weeks_to_pay = F.floor(days_between("trandate", "due_date") / 7)
    bills = with_vendor_features(bills, tables).withColumn("weeks_to_pay", weeks_to_pay)
    bills = bills.select(
        "transaction_id",
        "entity_id",
        *feature_cols,
        (F.col("closed").isNull() | (days_between("due_date", "closed") > 0)).alias(
            "was_late"
        ),
        (F.col("due_date") < timestamp_ntz_literal(cutoff)).alias("is_example"),
    )
    bills = materialize(bills)

    train_df = bills.where("is_example").withColumn(
        "label", F.col("was_late").cast("double")
    )
    model_dir = Warehouse(spark, target).model_folder("late_payment")
    model = VendorEffectClassifier(
        model_dir, feature_cols, trait_prior=4.0, vendor_prior=2.0
    )
    trained = model.train(train_df) if retrain else model.store.load()
    scored = model.predict(trained, bills.where(~F.col("is_example")))
    return scored.select(
        "transaction_id", "was_late", F.col("expected").alias("late_probability")
    )
