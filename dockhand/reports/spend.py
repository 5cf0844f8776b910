"""Purchase order spend reports by vendor, subsidiary and buyer."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.columns import first_matching_case, total
from dockhand.functions.numbers import to_cents
from dockhand.functions.times import cast_to_date
from dockhand.operators.joins import lookup
from dockhand.operators.ordered import OrderedGroups
from dockhand.operators.sessions import sessionize_slots
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import materialize_with_metrics
from dockhand.sources.documents import current_orders, reporting_amount, with_subsidiary
from dockhand.sources.tables import Source, Tables, open_source, get_setup_list
from dockhand.storage import Location

# A vendor is in a band if higher-ranked vendors account for less than this percentage of spend.
SPEND_BANDS = {"A": 80, "B": 95}
LAST_SPEND_BAND = "C"

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def purchase_order_star(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Write the purchase order fact table with dimension labels and reporting amounts.

    Orders with unmatched foreign keys are retained, and `unresolved_keys` counts those keys.
    """
    tables = open_source(spark, source)
    vendors = tables["vendor_master"]
    subsidiary_columns = {"subsidiary_name": "name"}
    vendors = lookup(
        vendors,
        "subsidiary",
        tables["subsidiaries"],
        "subsidiary_id",
        subsidiary_columns,
    )
    dimensions = {
        "vendor": ("entity_id", vendors, "vendor_id", "subsidiary_name"),
        "buyer": ("created_by_id", tables["employees"], "employee_id"),
        "approver": ("po_approver_id", tables["employees"], "employee_id"),
        "location": ("location_id", tables["locations"], "location_id"),
        "terms": ("payment_terms_id", tables["payment_terms"], "payment_terms_id"),
        "currency": ("currency_id", get_setup_list(tables, "CURRENCIES"), "list_id"),
    }
    orders = current_orders(tables)
    label_columns = []
    unresolved_count = F.lit(0)
    for role, (
        foreign_key,
        dimension,
        dimension_key,
        *extra_columns,
    ) in dimensions.items():
        column_map = {f"{role}_name": "name"} | {name: name for name in extra_columns}
        orders = lookup(
            orders,
            foreign_key,
            dimension,
            dimension_key,
            column_map | {f"{role}_found": dimension_key},
        )
        label_columns += column_map
        unresolved_count += (
            F.col(foreign_key).isNotNull() & F.col(f"{role}_found").isNull()
        ).cast("int")
    order_facts = orders.select(
        "transaction_id",
        cast_to_date("trandate").alias("order_date"),
        *label_columns,
        reporting_amount().alias("reporting_amount"),
        unresolved_count.alias("unresolved_keys"),
    )
    return Warehouse(spark, target).table("purchase_order_star").recreate(order_facts)


def spend_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate order spend by subsidiary, vendor type and year, including all subtotals.

    `rolled_up` is the grouping id bitmask: 4 for subsidiary, 2 for vendor type and 1 for year.
    Orders are pre-aggregated by vendor and year to reduce the input to the vendor lookup and the
    cube's eight grouping sets.
    """
    tables = open_source(spark, source)
    by_vendor = (
        current_orders(tables)
        .groupBy("entity_id", F.year("trandate").alias("order_year"))
        .agg(F.count("*").alias("orders"), F.sum(reporting_amount()).alias("amount"))
    )
    attributes = {"subsidiary_id": "subsidiary", "vendor_type_id": "vendor_type_id"}
    dimensions = [*attributes, "order_year"]
    return (
        lookup(by_vendor, "entity_id", tables["vendor_master"], "vendor_id", attributes)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("orders").alias("orders"),
            F.count_distinct("entity_id").alias("vendors"),
            total("amount").alias("amount"),
        )
        .select("rolled_up", *dimensions, "orders", "vendors", "amount")
    )


def vendor_spend_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank vendors by spend, with cumulative shares and ABC bands."""
    spend, metrics = materialize_with_metrics(
        _orders_in_cents(open_source(spark, source))
        .groupBy("entity_id")
        .agg(F.sum("cents").alias("spend_cents")),
        cents=F.sum("spend_cents"),
    )
    spend = spend.withColumn("largest_first", -F.col("spend_cents"))
    ranked = (
        OrderedGroups.of(spend, [], ["largest_first", "entity_id"])
        .running_sum("spend_rank", F.lit(1))
        .running_sum("cumulative", "spend_cents")
        .rows
    )
    total_spend = F.lit(metrics["cents"]).cast("decimal(20,0)")
    preceding_spend = (F.col("cumulative") - F.col("spend_cents")).cast("decimal(20,0)")
    band_conditions = {
        band: preceding_spend * 100 < total_spend * share
        for band, share in SPEND_BANDS.items()
    }
    return ranked.select(
        "entity_id",
        "spend_cents",
        "spend_rank",
        (F.col("cumulative") / total_spend.cast("double")).alias("cumulative_share"),
        first_matching_case(band_conditions, otherwise=LAST_SPEND_BAND).alias("band"),
    )


def order_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate order amount quantiles per subsidiary using mergeable sketches."""
    tables = open_source(spark, source)
    orders = current_orders(tables).select(
        "entity_id", reporting_amount().alias("amount")
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    approx_quantiles = F.percentile_approx(
        "amount", list(percentiles.values()), QUANTILE_ACCURACY
    )
    quantile_columns = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(percentiles)
    )
    return (
        with_subsidiary(orders.dropna(subset=["amount"]), tables["vendor_master"])
        .groupBy("subsidiary_id")
        .agg(F.count("*").alias("orders"), approx_quantiles.alias("quantiles"))
        .select("subsidiary_id", "orders", *quantile_columns)
    )


def split_orders(
    spark: SparkSession, source: Source, gap: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Detect split orders: each is within the buyer's approval limit, but their total exceeds it.

    Orders are sessionized by buyer and vendor. A session continues while consecutive orders are
    within `gap` of each other.
    """
    tables = open_source(spark, source)
    session_keys = ["created_by_id", "entity_id"]
    orders = _orders_in_cents(tables).dropna(subset=["created_by_id", "create_date"])
    partial_aggregates = {
        "orders": F.count("*"),
        "cents": F.sum("cents"),
        "largest": F.max("cents"),
    }
    sessions = (
        sessionize_slots(orders, session_keys, "create_date", gap, **partial_aggregates)
        .groupBy(*session_keys, F.col("session_start").alias("first_created"))
        .agg(
            F.max("slot_end").alias("last_created"),
            F.sum("orders").alias("orders"),
            F.sum("cents").alias("total_cents"),
            F.max("largest").alias("largest"),
        )
        .where(F.col("orders") > 1)
    )
    limit_columns = {"approvallimit": "approvallimit"}
    limit_cents = F.col("approvallimit") * 100
    return (
        lookup(
            sessions, "created_by_id", tables["employees"], "employee_id", limit_columns
        )
        .where((F.col("largest") <= limit_cents) & (F.col("total_cents") > limit_cents))
        .drop("largest")
    )


def _orders_in_cents(tables: Tables) -> DataFrame:
    """Return orders with a vendor and a positive reporting amount, adding it as `cents`."""
    orders = current_orders(tables).withColumn("cents", to_cents(reporting_amount()))
    return orders.where((F.col("cents") > 0) & F.col("entity_id").isNotNull())
