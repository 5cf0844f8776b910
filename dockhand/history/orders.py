"""The lives of purchase orders, rebuilt from their saved versions."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockhand.functions.numbers import money
from dockhand.functions.times import cast_to_date
from dockhand.operators.filters import equal_to
from dockhand.operators.ordered import consecutive_series
from dockhand.operators.versions import get_latest_records
from dockhand.sources.documents import APPROVED, PURCHASE_ORDER, get_visible_versions
from dockhand.sources.tables import Source, open_source


def purchase_order_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's status periods, with the order total at the end of each period."""
    versions = (
        get_visible_versions(open_source(spark, source))
        .where(equal_to(transaction_type=PURCHASE_ORDER))
        .select("transaction_id", "visible_at", "status", "total_amount")
    )
    return consecutive_series(
        versions, ["transaction_id"], ["visible_at"], "status"
    ).select(
        "transaction_id",
        F.col("series_no").cast("int").alias("period_no"),
        "first.status",
        F.col("first.visible_at").alias("valid_from"),
        F.col("next.visible_at").alias("valid_to"),
        F.col("length").alias("versions"),
        "last.total_amount",
    )


def open_commitments_daily(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Return the end-of-day count and unbilled total of open approved orders, per currency.

    To avoid exploding orders by day, each version emits a positive delta on its first day and a
    negative delta on the day it is superseded. A running sum per currency gives the balances.
    Every window partition has at most one row per day.
    """
    exclusive_end = last_day + timedelta(days=1)
    unbilled = money("amount_unbilled")
    is_open = equal_to(transaction_type=PURCHASE_ORDER, approval_status=APPROVED) & (
        unbilled > 0
    )
    versions = get_visible_versions(
        open_source(spark, source), datetime.combine(exclusive_end, time())
    )
    states = versions.select(
        "transaction_id",
        "visible_at",
        "currency_id",
        F.greatest(cast_to_date("visible_at"), F.lit(first_day)).alias("day"),
        F.when(is_open, F.col("amount_unbilled")).alias("amount_unbilled"),
    )

    def get_next_change_day(partition_key: str) -> Column:
        next_day = F.lead("day").over(Window.partitionBy(partition_key).orderBy("day"))
        return F.coalesce(next_day, F.lit(exclusive_end))

    def build_delta(day_column: str, sign: int) -> Column:
        return F.struct(F.col(day_column).alias("day"), F.lit(sign).alias("sign"))

    exploded_deltas = F.inline(
        F.array(build_delta("day", 1), build_delta("replaced_on", -1))
    )
    daily_deltas = (
        get_latest_records(states, ["transaction_id", "day"], "visible_at")
        .withColumn("replaced_on", get_next_change_day("transaction_id"))
        .dropna(subset=["amount_unbilled"])
        .select("currency_id", "amount_unbilled", exploded_deltas)
        .groupBy("currency_id", "day")
        .agg(
            F.sum("sign").alias("orders"),
            F.sum(F.col("sign") * unbilled).alias("amount"),
        )
    )
    running_window = Window.partitionBy("currency_id").orderBy("day")
    balances = daily_deltas.withColumns(
        {
            "open_orders": F.sum("orders").over(running_window),
            "unbilled": money(F.sum("amount").over(running_window)),
            "holds_until": F.date_sub(get_next_change_day("currency_id"), 1),
        }
    ).where(F.col("open_orders") > 0)
    days = F.explode(F.sequence("day", "holds_until")).alias("day")
    return balances.select(days, "currency_id", "open_orders", "unbilled")
