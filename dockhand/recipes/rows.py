"""Recipes for filtering, projecting, unioning and writing rows."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.operators.chains import ROOT, follow_links, select_parent_links
from dockhand.operators.filters import (
    LAST_MODIFIED_COLUMN,
    equal_to,
    is_root,
    modified_since,
)
from dockhand.operators.joins import semi_join
from dockhand.operators.projection import (
    ColumnRole,
    RolesByType,
    move_first_column_to_end,
    normalize,
    with_run_id,
    union_all,
)
from dockhand.plans.warehouse import Warehouse
from dockhand.sources.documents import PURCHASE_ORDER
from dockhand.sources.extracts import ExtractFormat
from dockhand.sources.tables import Source, open_source


def rejected_order_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return rejected purchase order versions. Both predicates are pushed down to the scan."""
    is_rejected = equal_to(transaction_type=PURCHASE_ORDER, approval_status="Rejected")
    versions = open_source(spark, source)["transaction_versions"].where(is_rejected)
    return versions.select(
        "transaction_id", "visible_at", "po_approver_id", "total_amount"
    )


def recently_modified_items(
    spark: SparkSession, source: Source, since: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return items modified at or after `since`, excluding those with a null timestamp."""
    items = open_source(spark, source)["item_master"]
    return items.where(modified_since(since)).select(
        "item_id", "name", LAST_MODIFIED_COLUMN
    )


def top_managers(spark: SparkSession, source: Source) -> DataFrame:
    """Return employees with no supervisor (`supervisor_id` is null or 0)."""
    employees = open_source(spark, source)["employees"]
    roots = employees.where(is_root("supervisor_id", zero_is_root=True))
    return roots.select("employee_id", "full_name", "supervisor_id")


def items_as_text(spark: SparkSession, source: Source) -> DataFrame:
    """Normalise all item columns for an extract by data type, without an explicit column list."""
    return normalize(
        open_source(spark, source)["item_master"], RolesByType(text=ColumnRole.SPACED)
    )


def stamped_item_map(spark: SparkSession, source: Source, run_id: int = 1) -> DataFrame:
    """Return the item-to-subsidiary mapping with the run id as its first column."""
    return with_run_id(open_source(spark, source)["item_subsidiary_map"], run_id)


def locations_in_flat_file_order(
    spark: SparkSession, source: Source, run_id: int = 1
) -> DataFrame:
    """Return locations with the first column moved to the end and the run id prepended."""
    return with_run_id(
        move_first_column_to_end(open_source(spark, source)["locations"]), run_id
    )


def contact_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Union vendors and employees, filling missing columns with nulls."""
    tables = open_source(spark, source)
    vendors = tables["vendor_master"].select("vendor_id", "name", "email", "phone")
    return union_all(
        [vendors, tables["employees"].select("employee_id", "name", "email")]
    )


def location_self_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Build level 0 of a bridge table: one self-referencing row per location reaching a root."""
    locations = open_source(spark, source)["locations"]
    chains = follow_links(
        select_parent_links(locations, "location_id", "parent_id").distinct()
    )
    rooted = semi_join(
        locations, "location_id", chains.where(F.col("ending") == ROOT), "node"
    )
    parent_aliases = {
        "location_id": "parent_id",
        "name": "parent_name",
        "address": "parent_address",
    }
    parent_cols = (F.col(name).alias(alias) for name, alias in parent_aliases.items())
    return (
        rooted.select(*parent_aliases)
        .distinct()
        .select("*", *parent_cols, F.lit(0).alias("level"))
    )


def approval_limit_table(spark: SparkSession, source: Source) -> DataFrame:
    """Write approval limits with an explicit schema, casting types and adding missing columns."""
    limits = open_source(spark, source)["employees"].select(
        "approvallimit", "employee_id"
    )
    schema = "employee_id bigint, approvallimit decimal(28,2), confirmed_on date"
    return Warehouse(spark).table("approval_limits").recreate(limits, schema)


def locations_appended_in_turn(spark: SparkSession, source: Source) -> DataFrame:
    """Append root locations without the `parent_id` column, then the other locations with it."""
    locations = open_source(spark, source)["locations"].select(
        "location_id", "name", "parent_id"
    )
    schema = "location_id bigint, name string, parent_id bigint"
    table = Warehouse(spark).table("locations")
    table.append(locations.where(is_root("parent_id")).drop("parent_id"), schema)
    table.append(locations.where(~is_root("parent_id")), schema)
    return table.read()


def compressed_item_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Land all items as gzipped, pipe-delimited files and read them back."""
    landing = Warehouse(spark, extract_format=ExtractFormat("|", "gzip")).landing
    landing.land(
        "ITEM_MASTER", date.today(), 1, open_source(spark, source)["item_master"]
    )
    return landing.read([landing.newest("ITEM_MASTER")])
