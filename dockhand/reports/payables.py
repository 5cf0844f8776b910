"""Reports that reconcile receipts, bills and payments against their parent documents.

Parent and child documents are combined by grouping on the parent's id rather than by joining.
This avoids join fan-out between multiple receipts and bills, and a parent with many children
is partially aggregated before the shuffle.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.columns import first_matching_case, total
from dockhand.functions.numbers import to_cents, money
from dockhand.functions.text import ascii_upper, keep_alphanumeric
from dockhand.functions.times import days_between, timestamp_ntz_literal, month_of
from dockhand.operators.joins import lookup
from dockhand.operators.ordered import OrderedGroups
from dockhand.operators.quantiles import summarize_distribution
from dockhand.runtime import materialize
from dockhand.sources.documents import (
    get_current_bills,
    get_current_documents,
    reporting_amount,
)
from dockhand.sources.tables import Source, open_source

# Maximum days past due (inclusive) for each aging bucket.
AGING_BUCKETS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90}
LAST_AGING_BUCKET = "over_90"


def three_way_match(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each order with its receipt and bill totals, and classify the match outcome."""
    amount = money("total_amount")
    is_receipt = F.col("is_receipt")
    is_bill = F.col("is_bill")
    orders = _aggregate_related_documents(
        get_current_documents(open_source(spark, source)),
        leads=F.col("is_order"),
        follows=is_receipt | is_bill,
        own={"ordered": amount},
        receipts=F.count_if(is_receipt),
        received=money(total(amount, where=is_receipt)),
        bills=F.count_if(is_bill),
        billed=money(total(amount, where=is_bill)),
    )
    ordered = F.col("ordered")
    received = F.col("received")
    billed = F.col("billed")
    outcomes = {
        "unpriced": ordered.isNull(),
        "no_activity": F.col("receipts") + F.col("bills") == 0,
        "over_billed": billed > received,
        "over_received": received > ordered,
        "matched": (ordered == received) & (received == billed),
    }
    return orders.withColumn("outcome", first_matching_case(outcomes, otherwise="open"))


def order_cycle_times(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize days from order to first receipt, first bill and last payment, by order month."""
    is_order = F.col("is_order")
    is_receipt = F.col("is_receipt")
    is_bill = F.col("is_bill")
    is_payment = F.col("is_payment")
    date = F.col("trandate")
    passthrough_columns = (
        "is_order",
        "is_receipt",
        "is_bill",
        "created_from_id",
        "trandate",
    )
    with_payments = _aggregate_related_documents(
        get_current_documents(open_source(spark, source)).dropna(subset=["trandate"]),
        leads=is_order | is_receipt | is_bill,
        follows=is_payment,
        own={name: F.col(name) for name in passthrough_columns},
        paid=F.max(F.when(is_payment, date)),
    )
    stages = {
        "receipt": F.min(F.when(is_receipt, date)),
        "bill": F.min(F.when(is_bill, date)),
        "payment": F.max(F.when(is_bill, F.col("paid"))),
    }
    orders = _aggregate_related_documents(
        with_payments,
        leads=is_order,
        follows=is_receipt | is_bill,
        own={"ordered": date},
        **stages,
    )
    durations = orders.unpivot("ordered", list(stages), "stage", "reached").select(
        month_of("ordered").alias("order_month"),
        "stage",
        days_between("ordered", "reached").alias("days"),
    )
    keys = ["order_month", "stage"]
    percentiles = {"median_days": 50, "p90_days": 90}
    return summarize_distribution(durations, keys, "days", percentiles).select(
        *keys,
        F.col("count").alias("orders"),
        F.col("mean").alias("mean_days"),
        *percentiles,
    )


def payables_aging(
    spark: SparkSession, source: Source, closing: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Return outstanding balances as of `closing`, by vendor, currency and aging bucket."""
    amount = money("total_amount")
    bills = _aggregate_related_documents(
        get_current_documents(open_source(spark, source), closing),
        leads=F.col("is_bill"),
        follows=F.col("is_payment") | F.col("is_credit"),
        own={name: F.col(name) for name in ("entity_id", "currency_id", "due_date")},
        # Credit amounts are already negative.
        balance=total(F.when(F.col("is_payment"), -amount).otherwise(amount)),
    )
    days_overdue = days_between("due_date", timestamp_ntz_literal(closing))
    bucket_conditions = {
        name: days_overdue <= days for name, days in AGING_BUCKETS.items()
    }
    bucket = first_matching_case(
        {"undated": days_overdue.isNull()} | bucket_conditions,
        otherwise=LAST_AGING_BUCKET,
    )
    return (
        bills.where(F.col("balance") > 0)
        .groupBy("entity_id", "currency_id", bucket.alias("bucket"))
        .agg(F.count("*").alias("bills"), money(F.sum("balance")).alias("balance"))
    )


def duplicate_bills(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate bills by vendor, invoice number and amount, with the amount paid on each.

    Invoice numbers are compared ignoring case, whitespace and punctuation.
    """
    amount = money("total_amount")
    match_keys = {
        "entity_id": F.col("entity_id"),
        "reference": ascii_upper(keep_alphanumeric("external_ref_number")),
        "amount": amount,
    }
    bills = _aggregate_related_documents(
        get_current_documents(open_source(spark, source)),
        leads=F.col("is_bill"),
        follows=F.col("is_payment"),
        own=match_keys,
        paid=money(total(amount, where=F.col("is_payment"))),
    )
    bills = materialize(bills.dropna().where(F.col("reference") != ""))
    duplicate_groups = (
        bills.groupBy(*match_keys)
        .agg(F.min("transaction_id").alias("original_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return (
        bills.join(materialize(duplicate_groups), list(match_keys))
        .where(F.col("transaction_id") != F.col("original_id"))
        .select("transaction_id", "original_id", *match_keys, "paid")
    )


def missed_payment_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Sum early-payment discounts offered on paid bills and lost to late payment, per vendor."""
    tables = open_source(spark, source)
    paid_bills = get_current_bills(tables).dropna(subset=["trandate", "closed"])
    priced_bills = paid_bills.where(
        (F.col("total_amount") > 0) & (F.col("exchange_rate") > 0)
    )
    terms = tables["payment_terms"].where(F.col("percentage_discount") > 0)
    discount_terms = terms.dropna(subset=["discount_days"])
    discount_columns = {
        "percentage": "percentage_discount",
        "within_days": "discount_days",
    }
    eligible_bills = lookup(
        priced_bills,
        "payment_terms_id",
        discount_terms,
        "payment_terms_id",
        discount_columns,
        required=True,
    )

    discount = reporting_amount() * F.col("percentage") / 100
    is_missed = days_between("trandate", "closed") > F.col("within_days")
    return eligible_bills.groupBy("entity_id").agg(
        F.count("*").alias("eligible_bills"),
        F.sum(discount).alias("offered"),
        F.count_if(is_missed).alias("missed_bills"),
        total(discount, where=is_missed).alias("lost"),
    )


def bill_audit_sample(
    spark: SparkSession, source: Source, interval_cents: int = 5_000_000
) -> DataFrame:
    """Select a monetary-unit sample: the bills containing every n-th cent of the running total."""
    bills = get_current_bills(open_source(spark, source))
    amounts = bills.select(
        "transaction_id", "entity_id", to_cents(reporting_amount()).alias("cents")
    )
    ordered_bills = OrderedGroups.of(
        amounts.where(F.col("cents") > 0), [], ["transaction_id"]
    )

    def count_intervals(amount: Column) -> Column:
        return F.call_function("div", amount, F.lit(interval_cents))

    running_total = F.col("cumulative_cents")
    return (
        ordered_bills.running_sum("cumulative_cents", "cents")
        .rows.withColumn(
            "hits",
            count_intervals(running_total)
            - count_intervals(running_total - F.col("cents")),
        )
        .where(F.col("hits") > 0)
    )


def _aggregate_related_documents(
    documents: DataFrame,
    leads: Column,
    follows: Column,
    own: Mapping[str, Column],
    **totals: Column,
) -> DataFrame:
    """Aggregate each parent document (`leads`) and its children (`follows`) into one row.

    `own` columns come from the parent only; `totals` aggregate over the parent and its children.
    """
    parent_id = F.when(leads, F.col("transaction_id")).when(
        follows, F.col("created_from_id")
    )
    return (
        documents.where(parent_id.isNotNull())
        .groupBy(parent_id.alias("transaction_id"))
        .agg(
            *(F.max(F.when(leads, value)).alias(name) for name, value in own.items()),
            *(aggregate.alias(name) for name, aggregate in totals.items()),
            F.bool_or(leads).alias("has_leader"),
        )
        .where("has_leader")
        .drop("has_leader")
    )
