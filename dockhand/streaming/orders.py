"""Streaming jobs over document versions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.columns import total
from dockhand.functions.times import month_of
from dockhand.operators.filters import equal_to
from dockhand.operators.joins import semi_join, anti_join
from dockhand.operators.projection import union_all
from dockhand.operators.versions import get_earliest_records, get_latest_records
from dockhand.runtime import materialize
from dockhand.sources.documents import (
    APPROVED,
    BILL,
    PURCHASE_ORDER,
    reporting_amount,
    with_subsidiary,
)
from dockhand.sources.stored import IDS_PER_RANGE
from dockhand.storage import Location
from dockhand.streaming.job import StreamingJob


class PurchaseOrderFact(StreamingJob):
    """Keeps each purchase order in its newest version, whatever its last-modified time says.

    Documents of other types are stored as bare ids and times. They keep a late version from
    bringing back an order that has since become something else.
    """

    input_schema = (
        "transaction_id bigint, transaction_type string, entity_id bigint, status string,"
        " total_amount double, amount_unbilled double, date_last_modified timestamp_ntz,"
        " visible_at timestamp_ntz"
    )

    def __init__(
        self,
        spark: SparkSession,
        base_dir: Location,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        super().__init__(spark, base_dir)
        self._documents = self._bucketed_table(
            "documents", "transaction_id", ids_per_range
        )

    def apply(self, batch_df: DataFrame) -> None:
        is_order = equal_to(transaction_type=PURCHASE_ORDER)
        value_columns = (
            name
            for name in batch_df.columns
            if name not in ("transaction_id", "visible_at")
        )
        versions = batch_df.withColumns(
            {name: F.when(is_order, F.col(name)) for name in value_columns}
        )
        self._documents.merge(versions, _get_latest_versions)

    def result(self) -> DataFrame:
        documents = self._documents.read(if_missing=self.input_schema)
        return documents.dropna(subset=["transaction_type"]).drop("transaction_type")


class SubsidiarySpend(StreamingJob):
    """Maintains the monthly count and total amount of approved orders per subsidiary.

    Totals are stored per ID range and recomputed for the ranges affected by each micro-batch. This
    retracts an order's previous contribution without accumulating floating-point subtraction error.
    """

    input_schema = (
        "transaction_id bigint, transaction_type string, approval_status string, entity_id bigint,"
        " trandate timestamp_ntz, total_amount double, exchange_rate double,"
        " visible_at timestamp_ntz"
    )
    _TOTALS = "id_range bigint, subsidiary_id bigint, month date, orders bigint, amount double"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: Location,
        vendors: DataFrame,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        super().__init__(spark, base_dir)
        self._vendors = vendors
        self._documents = self._bucketed_table(
            "documents", "transaction_id", ids_per_range
        )
        self._totals = self._bucketed_table("totals", "id_range", ids_per_range=1)

    def apply(self, batch_df: DataFrame) -> None:
        is_approved_order = equal_to(
            transaction_type=PURCHASE_ORDER, approval_status=APPROVED
        )
        versions = batch_df.select(
            "transaction_id",
            "visible_at",
            F.when(is_approved_order, F.col("entity_id")).alias("entity_id"),
            F.when(is_approved_order, month_of("trandate")).alias("month"),
            F.when(is_approved_order, reporting_amount()).alias("amount"),
        )
        affected_buckets = self._documents.merge(versions, _get_latest_versions)
        if not affected_buckets:
            return
        orders = self._documents.read_buckets(affected_buckets, versions.schema).dropna(
            subset=["month"]
        )
        totals = (
            with_subsidiary(orders, self._vendors)
            .groupBy(self._documents.bucket.alias("id_range"), "subsidiary_id", "month")
            .agg(F.count("*").alias("orders"), total("amount").alias("amount"))
        )
        self._totals.replace_buckets(affected_buckets, totals)

    def result(self) -> DataFrame:
        by_month = self._totals.read(if_missing=self._TOTALS).groupBy(
            "subsidiary_id", "month"
        )
        return by_month.agg(
            F.sum("orders").alias("orders"), F.sum("amount").alias("amount")
        )


class OrderBillMatch(StreamingJob):
    """Matches each bill to its order if their first-seen times differ by at most `tolerance`.

    The job reads two streams: orders and bills. Either side can arrive first, and an earlier version
    of either can invalidate a match. Each micro-batch therefore rematches its own bills and any
    stored bills that reference its orders, which are found through a lookup table keyed by order ID.
    """

    input_schema = (
        "transaction_id bigint, transaction_type string, created_from_id bigint,"
        " visible_at timestamp_ntz"
    )
    _ORDERS = "order_id bigint, order_seen timestamp_ntz"
    _PAIRS = (
        f"bill_id bigint, bill_seen timestamp_ntz, created_from_id bigint, {_ORDERS}"
    )

    def __init__(
        self,
        spark: SparkSession,
        base_dir: Location,
        tolerance: timedelta = timedelta(days=90),
        ids_per_range: int = IDS_PER_RANGE,
    ):
        super().__init__(spark, base_dir)
        self._tolerance = tolerance
        self._orders = self._bucketed_table("orders", "order_id", ids_per_range)
        self._pairs = self._bucketed_table("pairs", "bill_id", ids_per_range)
        self._claims = self._bucketed_table("claims", "order_id", ids_per_range)

    def inputs(self, input_dir: Location) -> list[DataFrame]:
        txn_types = PURCHASE_ORDER, BILL
        return [
            self.watch(input_dir).where(equal_to(transaction_type=txn_type))
            for txn_type in txn_types
        ]

    def apply(self, batch_df: DataFrame) -> None:
        orders = batch_df.where(equal_to(transaction_type=PURCHASE_ORDER)).select(
            F.col("transaction_id").alias("order_id"),
            F.col("visible_at").alias("order_seen"),
        )
        bills = batch_df.where(equal_to(transaction_type=BILL)).select(
            F.col("transaction_id").alias("bill_id"),
            F.col("visible_at").alias("bill_seen"),
            "created_from_id",
        )
        order_buckets = self._orders.merge(orders, _get_first_seen_orders)
        order_refs = bills.select(
            F.col("created_from_id").alias("order_id"), "bill_id"
        ).dropna()
        self._claims.merge(order_refs, lambda df: df.distinct())

        candidate_refs = self._claims.read_buckets(order_buckets, order_refs.schema)
        affected_refs = semi_join(candidate_refs, "order_id", orders, "order_id")
        affected_bill_ids = materialize(
            bills.select("bill_id").union(affected_refs.select("bill_id"))
        )
        stored_pairs = self._pairs.read_buckets(
            self._pairs.buckets_of(affected_bill_ids), self._PAIRS
        )
        previous_pairs = semi_join(
            stored_pairs, "bill_id", affected_bill_ids, "bill_id"
        )
        versions = previous_pairs.select(*bills.columns).union(bills)
        recomputed_pairs = self._paired(
            materialize(get_earliest_records(versions, ["bill_id"], "bill_seen"))
        )
        changed_pairs = materialize(recomputed_pairs.subtract(previous_pairs))
        if affected_buckets := self._pairs.buckets_of(changed_pairs):
            stored_pairs = self._pairs.read_buckets(affected_buckets, self._PAIRS)
            unchanged_pairs = anti_join(
                stored_pairs, "bill_id", changed_pairs, "bill_id"
            )
            self._pairs.replace_buckets(
                affected_buckets, unchanged_pairs.union(changed_pairs)
            )

    def result(self) -> DataFrame:
        return self._pairs.read(if_missing=self._PAIRS).drop("created_from_id")

    def _combined(self, orders: DataFrame, bills: DataFrame) -> DataFrame:
        streams_by_type = {
            PURCHASE_ORDER: orders.select("transaction_id", "visible_at"),
            BILL: bills.select("transaction_id", "visible_at", "created_from_id"),
        }
        return union_all(
            stream.withColumn("transaction_type", F.lit(txn_type))
            for txn_type, stream in streams_by_type.items()
        )

    def _paired(self, bills: DataFrame) -> DataFrame:
        order_buckets = self._orders.buckets_of(
            bills.select(F.col("created_from_id").alias("order_id"))
        )
        orders = self._orders.read_buckets(order_buckets, self._ORDERS)
        references_order = F.col("created_from_id") == F.col("order_id")
        within_tolerance = (
            F.abs(F.col("bill_seen") - F.col("order_seen")) <= self._tolerance
        )
        return bills.join(orders, references_order & within_tolerance, "left")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return get_latest_records(versions, ["transaction_id"], "visible_at")


def _get_first_seen_orders(orders: DataFrame) -> DataFrame:
    return get_earliest_records(orders, ["order_id"], "order_seen")
