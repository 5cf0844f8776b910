"""Join recipes for denormalising a table."""

from pyspark.sql import DataFrame, SparkSession

from dockhand.operators.filters import equal_to
from dockhand.operators.joins import (
    lookup,
    lookup_roles,
    with_parent,
    join_to_selected_owners,
    anti_join,
)
from dockhand.plans.purchasing import ITEM_OWNER
from dockhand.sources.tables import Source, open_source


def items_with_vendors(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item with its vendor's name and country, or nulls if no vendor matches."""
    tables = open_source(spark, source)
    items = tables["item_master"].select("item_id", "vendor_id")
    lookup_cols = {"vendor_name": "name", "vendor_country": "country"}
    return lookup(items, "vendor_id", tables["vendor_master"], "vendor_id", lookup_cols)


def employees_at_known_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return employees with their location's address, dropping those with no matching location."""
    tables = open_source(spark, source)
    employees = tables["employees"].select("employee_id", "location_id")
    lookup_cols = {"address": "address"}
    return lookup(
        employees,
        "location_id",
        tables["locations"],
        "location_id",
        lookup_cols,
        required=True,
    )


def items_with_parents(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item with its parent's name, which is null for roots and orphans."""
    items = open_source(spark, source)["item_master"].select(
        "item_id", "name", "parent_id"
    )
    return with_parent(items, "item_id", "parent_id", {"parent_name": "name"})


def versions_with_people(spark: SparkSession, source: Source) -> DataFrame:
    """Join document versions to employees as a role-playing dimension: creator and approver."""
    tables = open_source(spark, source)
    roles = {"creator_name": "created_by_id", "approver_name": "po_approver_id"}
    versions = tables["transaction_versions"]
    enriched = lookup_roles(versions, roles, tables["employees"], "employee_id", "name")
    return enriched.select("transaction_id", "visible_at", *roles)


def items_of_subsidiary(
    spark: SparkSession, source: Source, name: str = ITEM_OWNER
) -> DataFrame:
    """Return the items mapped to the subsidiary with this exact name, one row per mapping row."""
    tables = open_source(spark, source)
    items = tables["item_master"].select("item_id", "name")
    mapping = tables["item_subsidiary_map"]
    subsidiaries = tables["subsidiaries"]
    return join_to_selected_owners(
        items, "item_id", mapping, subsidiaries, "subsidiary_id", equal_to(name=name)
    )


def unused_vendors(spark: SparkSession, source: Source) -> DataFrame:
    """Return vendors that are not referenced by any document version."""
    tables = open_source(spark, source)
    vendors = tables["vendor_master"].select("vendor_id", "name")
    return anti_join(vendors, "vendor_id", tables["transaction_versions"], "entity_id")
