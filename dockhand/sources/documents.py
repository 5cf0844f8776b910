"""Purchasing documents derived from the source system's version history."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhand.functions.times import timestamp_ntz_literal
from dockhand.operators.filters import MIN_TIMESTAMP, equal_to, modified_since
from dockhand.operators.joins import lookup
from dockhand.operators.versions import get_latest_records, get_latest_wide_records
from dockhand.runtime import fits_one_task
from dockhand.sources.tables import Tables

# Document types as spelled in the source. Any other spelling is treated as a different type.
PURCHASE_ORDER = "Purchase Order"
ITEM_RECEIPT = "Item Receipt"
BILL = "Bill"
BILL_PAYMENT = "Bill Payment"
BILL_CREDIT = "Bill Credit"

APPROVED = "Approved"

_TYPE_FLAGS = {
    "is_order": PURCHASE_ORDER,
    "is_receipt": ITEM_RECEIPT,
    "is_bill": BILL,
    "is_payment": BILL_PAYMENT,
    "is_credit": BILL_CREDIT,
}


def reporting_amount() -> Column:
    """Return the document total in the reporting currency, or null if the total or rate is null."""
    return F.col("total_amount") * F.col("exchange_rate")


def with_subsidiary(documents_df: DataFrame, vendors_df: DataFrame) -> DataFrame:
    """Add `subsidiary_id` from each document's vendor, where known."""
    return lookup(
        documents_df,
        "entity_id",
        vendors_df,
        "vendor_id",
        {"subsidiary_id": "subsidiary"},
    )


def get_visible_versions(tables: Tables, as_of: datetime | None = None) -> DataFrame:
    """Return all document versions, or only those that became visible before `as_of`."""
    versions_df = tables["transaction_versions"]
    return (
        versions_df
        if as_of is None
        else versions_df.where(F.col("visible_at") < timestamp_ntz_literal(as_of))
    )


def get_current_documents(tables: Tables, as_of: datetime | None = None) -> DataFrame:
    """Return the latest version of each document, with type flags (`is_order`, `is_bill`, etc.).

    A document's type can change, so it is checked after deduplication. Using boolean flags keeps
    the type string out of the shuffle and lets Spark use hash aggregation instead of sorting.
    """
    flags = {
        flag: F.col("transaction_type").eqNullSafe(doc_type)
        for flag, doc_type in _TYPE_FLAGS.items()
    }
    versions_df = get_visible_versions(tables, as_of).withColumns(flags)
    return get_latest_records(versions_df, ["transaction_id"], "visible_at")


def current_orders(tables: Tables, as_of: datetime | None = None) -> DataFrame:
    return _get_current_by_type(get_visible_versions(tables, as_of), PURCHASE_ORDER)


def get_current_bills(tables: Tables, as_of: datetime | None = None) -> DataFrame:
    return _get_current_by_type(get_visible_versions(tables, as_of), BILL)


def get_orders_modified_since(
    tables: Tables,
    watermark: datetime | None,
    as_of: datetime | None = None,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Return current orders last modified at or after `watermark`, or all of them if it is None.

    The type and watermark filters are pushed down to the scan of the wide rows. To drop superseded
    versions, only two columns are read from the rows newer than the oldest candidate. Shuffle size
    therefore scales with recent changes, not with table size. Small tables skip the subquery for
    the oldest candidate. Pass `columns` to select a subset of the columns.
    """
    versions_df = get_visible_versions(tables, as_of)
    candidates_df = versions_df.where(equal_to(transaction_type=PURCHASE_ORDER))
    if watermark is not None:
        candidates_df = candidates_df.where(modified_since(watermark))
    if (
        watermark is not None
        and watermark > MIN_TIMESTAMP
        and not fits_one_task(versions_df)
    ):
        min_visible_at = candidates_df.agg(F.min("visible_at")).scalar()
        versions_df = versions_df.where(F.col("visible_at") > min_visible_at)
    by_document = versions_df.groupBy(F.col("transaction_id").alias("newest_id"))
    latest_times_df = by_document.agg(F.max("visible_at").alias("newest_at"))
    is_superseded = (F.col("newest_id") == F.col("transaction_id")) & (
        F.col("newest_at") > F.col("visible_at")
    )
    if columns is not None:
        candidates_df = candidates_df.select(
            *dict.fromkeys([*columns, "transaction_id", "visible_at"])
        )
    latest_candidates_df = get_latest_wide_records(
        candidates_df, ["transaction_id"], "visible_at"
    )
    return latest_candidates_df.join(latest_times_df, is_superseded, "left_anti")


def _get_current_by_type(versions_df: DataFrame, doc_type: str) -> DataFrame:
    """Return the latest version of each document whose current type is `doc_type`.

    Versions of other types are only needed to supersede earlier ones, so their values are set to
    null before the shuffle.
    """
    matches_type = equal_to(transaction_type=doc_type)
    value_cols = (
        name
        for name in versions_df.columns
        if name not in ("transaction_id", "visible_at")
    )
    masked_cols = {name: F.when(matches_type, F.col(name)) for name in value_cols} | {
        "is_wanted": matches_type
    }
    current_df = get_latest_records(
        versions_df.withColumns(masked_cols), ["transaction_id"], "visible_at"
    )
    return current_df.where("is_wanted").drop("is_wanted")
