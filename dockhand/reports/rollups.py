"""Order rollups over the employee, subsidiary and location hierarchies.

Orders are pre-aggregated per node before being rolled up to its ancestors. Totals for a hot key,
such as the root, are partially aggregated in each task before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockhand.functions.columns import total
from dockhand.functions.times import month_of
from dockhand.hierarchies.dated import build_link_periods, find_root_paths
from dockhand.operators.chains import select_parent_links
from dockhand.operators.intervals import overlap_join
from dockhand.operators.joins import lookup
from dockhand.operators.trees import roll_up
from dockhand.runtime import materialize
from dockhand.sources.documents import current_orders, reporting_amount, with_subsidiary
from dockhand.sources.tables import Source, open_source

# HyperLogLog estimates distinct vendors from 2^12 registers, with a standard error of 1.6%.
SKETCH_PRECISION = 12


def spend_by_manager(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's own order count and their team's size, order count and spend.

    A team consists of the employee and all direct and indirect reports.
    """
    tables = open_source(spark, source)
    by_buyer = (
        current_orders(tables)
        .groupBy("created_by_id")
        .agg(F.count("*").alias("orders"), F.sum(reporting_amount()).alias("amount"))
    )
    parent_links = select_parent_links(
        tables["employees"], "employee_id", "supervisor_id"
    )
    metric_columns = {
        "own_orders": "orders",
        "team_orders": "orders",
        "team_amount": "amount",
    }
    employees = parent_links.select("node", F.lit(1).alias("team_size"))
    teams = roll_up(
        parent_links,
        lookup(employees, "node", by_buyer, "created_by_id", metric_columns),
        totals={"team_size": total, "team_orders": total, "team_amount": total},
        own=["depth", "own_orders"],
    )
    employee_columns = (F.col("node").alias("employee_id"), F.col("depth").cast("int"))
    return teams.select(*employee_columns, "team_size", *metric_columns)


def spend_by_manager_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly orders and spend per team, using the hierarchy as of each order's creation.

    A reorganisation therefore does not reassign historical spend. An order is excluded if it has no
    creation time, or if its buyer was missing or had no path to a root at that time. Each order
    matches at most one validity period of its buyer, so the join does not fan out for buyers with
    many orders or many hierarchy changes.
    """
    tables = open_source(spark, source)
    order_intervals = materialize(
        current_orders(tables)
        .groupBy(
            F.col("created_by_id").alias("buyer"), F.col("create_date").alias("since")
        )
        .agg(F.count("*").alias("orders"), F.sum(reporting_amount()).alias("amount"))
        .withColumn("until", F.col("since") + F.expr("INTERVAL 1 MICROSECOND"))
    )
    root_paths = find_root_paths(
        build_link_periods(tables["employee_versions"], "employee_id", "supervisor_id")
    )
    return (
        overlap_join(
            order_intervals,
            "buyer",
            root_paths,
            "node",
            {"lineage": "lineage"},
            identity=["since"],
        )
        .select("*", F.posexplode("lineage").alias("level", "employee_id"))
        .groupBy("employee_id", month_of("since").alias("month"))
        .agg(
            total("orders", where=F.col("level") == 0).alias("own_orders"),
            total("orders").alias("team_orders"),
            total("amount").alias("team_amount"),
        )
    )


def subsidiary_spend_consolidation(spark: SparkSession, source: Source) -> DataFrame:
    """Consolidate monthly and year-to-date external spend over each subsidiary's subtree."""
    tables = open_source(spark, source)
    by_vendor = (
        current_orders(tables)
        .where(~F.col("is_intercompany").eqNullSafe("Yes"))
        .withColumns({"month": month_of("trandate"), "amount": reporting_amount()})
        .dropna(subset=["month", "amount"])
        .groupBy("entity_id", "month")
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
    )
    by_subsidiary = (
        with_subsidiary(by_vendor, tables["vendor_master"])
        .groupBy(F.col("subsidiary_id").alias("node"), "month")
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
        .withColumn("own_amount", F.col("amount"))
    )
    parent_links = select_parent_links(
        tables["subsidiaries"], "subsidiary_id", "parent_id"
    )
    totals = {"orders": F.sum, "amount": F.sum}
    ytd_window = Window.partitionBy("node", F.year("month")).orderBy("month")
    return roll_up(
        parent_links, by_subsidiary, totals, own=["own_amount"], by=["month"]
    ).select(
        F.col("node").alias("subsidiary_id"),
        "month",
        *totals,
        "own_amount",
        F.sum("amount").over(ytd_window).alias("ytd_amount"),
    )


def location_vendor_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count and approximate distinct vendor count for each location's subtree.

    Distinct counts are not additive, so the rollup merges HyperLogLog sketches instead.
    """
    tables = open_source(spark, source)
    by_location = (
        current_orders(tables)
        .groupBy(F.col("location_id").alias("node"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("entity_id", SKETCH_PRECISION).alias("vendors"),
        )
    )
    parent_links = select_parent_links(tables["locations"], "location_id", "parent_id")
    return roll_up(
        parent_links, by_location, {"orders": F.sum, "vendors": F.hll_union_agg}
    ).select(
        F.col("node").alias("location_id"),
        "orders",
        F.hll_sketch_estimate("vendors").alias("approx_vendors"),
    )
