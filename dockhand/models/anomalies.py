"""Anomaly scoring of bills against each vendor's history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.columns import first_matching_case
from dockhand.functions.times import days_between
from dockhand.models.medians import compute_prior_medians
from dockhand.operators.joins import lookup
from dockhand.operators.projection import union_all
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import materialize
from dockhand.sources.documents import get_current_documents, reporting_amount
from dockhand.sources.stored import StoredTable
from dockhand.sources.tables import Source, Tables, open_source
from dockhand.storage import Location

# Scored metrics and the minimum spread treated as normal variation: about 10% for the amount and
# two days for timing. Without this floor, a perfectly consistent vendor would have zero spread.
MIN_SPREAD = {"amount": 0.1, "days_to_pay": 2.0, "days_since_order": 2.0}

# Vendors of the same type have similar timing, but their amounts are not comparable.
PEER_METRICS = ("days_to_pay", "days_since_order")

# A baseline is computed from all prior bills and requires at least this many observations.
MIN_BILLS = 3

# 75% of normally distributed values lie within this many standard deviations of the median. Using
# 50% would not capture the spread of a vendor with a bimodal distribution.
_USUAL_SHARE, _USUAL_DEVIATIONS = 0.75, 1.1503


def unusual_bill_scores(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    threshold: float = 4.0,
    retrain: bool = True,
) -> DataFrame:
    """Score each bill's amount and timing against its vendor's prior bills.

    Each `*_z` is a robust z-score relative to the prior median, and `score` is the largest absolute
    value. Outliers therefore cannot mask each other, and later bills never change a score. Timing
    for a new vendor falls back to the baseline for its vendor type. At or above `threshold`, a bill
    is flagged `is_unusual` and `reason` names the metric. The latest baselines are saved to
    `target`; with `retrain=False`, all bills are scored against the baselines already saved there.
    """
    bills = scored = materialize(_build_bill_features(open_source(spark, source)))
    for key, name in {"entity_id": "vendor", "peer_group": "peers"}.items():
        baseline_table = StoredTable(
            Warehouse(spark, target).model_folder(f"bill_norms_of_{name}")
        )
        if retrain:
            baselines = materialize(
                _compute_running_baselines(bills.dropna(subset=[key]), key)
            )
            baseline_table.replace(baselines.where("is_next").select(key, "norm"))
            join_key = "transaction_id"
            baselines = baselines.where(~F.col("is_next"))
        else:
            join_key, baselines = key, baseline_table.read()
        scored = lookup(scored, join_key, baselines, join_key, {name: "norm"})

    scored = scored.select(
        "transaction_id",
        "entity_id",
        "reporting_amount",
        *(_z_score(name).alias(f"{name}_z") for name in MIN_SPREAD),
    )
    abs_z_scores = {name: F.abs(F.col(f"{name}_z")) for name in MIN_SPREAD}
    top_metric = first_matching_case(
        {name: z == F.col("score") for name, z in abs_z_scores.items()}
    )
    return (
        scored.withColumn("score", F.greatest(*abs_z_scores.values(), F.lit(0.0)))
        .withColumn("is_unusual", F.col("score") >= threshold)
        .withColumn("reason", F.when(F.col("is_unusual"), top_metric))
    )


def _build_bill_features(tables: Tables) -> DataFrame:
    documents = get_current_documents(tables).where("is_bill OR is_order")
    documents = documents.select(
        "transaction_id",
        "is_bill",
        "entity_id",
        "created_from_id",
        "trandate",
        "due_date",
        F.coalesce("trandate", "visible_at").alias("time"),
        reporting_amount().alias("reporting_amount"),
    )
    documents = materialize(documents)
    bills = documents.where("is_bill")
    orders = documents.where(~F.col("is_bill"))
    bills = lookup(
        bills, "created_from_id", orders, "transaction_id", {"ordered": "trandate"}
    )
    vendors = tables["vendor_master"]
    return lookup(
        bills, "entity_id", vendors, "vendor_id", {"type": "vendor_type_id"}
    ).select(
        "transaction_id",
        "entity_id",
        "reporting_amount",
        "time",
        # A struct makes the join key null-safe, so vendors without a type form their own group.
        F.struct("type").alias("peer_group"),
        (F.signum("reporting_amount") * F.log1p(F.abs("reporting_amount"))).alias(
            "amount"
        ),
        days_between("trandate", "due_date").cast("double").alias("days_to_pay"),
        days_between("ordered", "trandate").cast("double").alias("days_since_order"),
    )


def _compute_running_baselines(bills: DataFrame, key: str) -> DataFrame:
    """Compute each bill's prior baseline (`norm`), plus each group's latest in an `is_next` row."""
    order_by = ["is_next", "time", "transaction_id"]
    observed = bills.withColumn("is_next", F.lit(False)).select(
        key, *order_by, *MIN_SPREAD
    )
    placeholders = bills.select(key).distinct().withColumn("is_next", F.lit(True))
    stats_df = compute_prior_medians(
        union_all([observed, placeholders]), key, order_by, [*MIN_SPREAD], _USUAL_SHARE
    )
    return stats_df.select(
        key, *order_by, F.struct(*map(_baseline, MIN_SPREAD)).alias("norm")
    )


def _baseline(name: str) -> Column:
    prior_stats = F.col(name)
    spread = F.greatest(prior_stats["gap"] / _USUAL_DEVIATIONS, F.lit(MIN_SPREAD[name]))
    # Correct for small samples, which tend to underestimate the spread.
    spread *= 1 + 4 * MIN_BILLS / prior_stats["count"]
    baseline = F.struct(prior_stats["median"].alias("centre"), spread.alias("spread"))
    return F.when(prior_stats["count"] >= MIN_BILLS, baseline).alias(name)


def _z_score(name: str) -> Column:
    baseline = F.col("vendor")[name]
    if name in PEER_METRICS:
        baseline = F.coalesce(baseline, F.col("peers")[name])
    return (F.col(name) - baseline["centre"]) / baseline["spread"]
