"""Approval routing for purchase orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.operators.chains import build_initial_segments, select_parent_links
from dockhand.operators.joins import lookup
from dockhand.operators.trees import (
    first_link_meeting_threshold,
    with_first_link,
    with_prefix_maxima,
    with_on_chain,
)
from dockhand.sources.documents import current_orders, reporting_amount
from dockhand.sources.tables import Source, open_source


def approval_routing(spark: SparkSession, source: Source) -> DataFrame:
    """For each order, find the buyer's nearest active manager whose limit covers the amount.

    `approver_in_chain` flags whether the actual approver is anywhere in the buyer's management
    chain. Each chain is computed once, so an order needs one lookup unless chains are unusually
    long.
    """
    tables = open_source(spark, source)
    employees = tables["employees"]
    active_employees = employees.where(~F.col("isinactive").eqNullSafe("Yes"))
    supervisor_links = select_parent_links(employees, "employee_id", "supervisor_id")
    # Score each link with the supervisor's approval limit.
    scored_links = lookup(
        supervisor_links,
        "parent",
        active_employees,
        "employee_id",
        {"score": "approvallimit"},
    )
    orders = current_orders(tables).select(
        "transaction_id",
        "created_by_id",
        "po_approver_id",
        reporting_amount().alias("amount"),
    )

    segments, has_long_chains = build_initial_segments(
        supervisor_links, through_cycles=True
    )
    if has_long_chains:
        orders = with_first_link(orders, "created_by_id", "amount", scored_links)
        orders = with_on_chain(
            orders, "created_by_id", "po_approver_id", supervisor_links
        )
    else:
        lookup_cols = {"lineage": "lineage", "ladder": "ladder"}
        orders = lookup(
            orders,
            "created_by_id",
            with_prefix_maxima(segments, scored_links),
            "node",
            lookup_cols,
        )
        on_chain = F.array_contains("lineage", F.col("po_approver_id")).eqNullSafe(True)
        orders = orders.withColumns(
            {"link": first_link_meeting_threshold("amount"), "on_chain": on_chain}
        )

    # A cycle in the hierarchy can lead back to the buyer, who cannot approve their own order.
    buyer_id = F.col("created_by_id")
    is_not_buyer = F.col("link.parent") != buyer_id
    return orders.select(
        "transaction_id",
        "amount",
        F.when(is_not_buyer, F.col("link.parent")).alias("required_approver_id"),
        F.when(is_not_buyer, F.col("link.distance") + 1).alias("steps_up"),
        (F.col("on_chain") & (F.col("po_approver_id") != buyer_id)).alias(
            "approver_in_chain"
        ),
    )
