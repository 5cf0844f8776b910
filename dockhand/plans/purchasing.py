"""Entity definitions for the purchasing warehouse.

Each layout lists an extract's columns in file order, with the normalization that downstream
consumers expect. The normalization rules intentionally differ between entities.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from dockhand.functions.text import code_label
from dockhand.operators.filters import (
    MIN_TIMESTAMP,
    LAST_MODIFIED_COLUMN,
    equal_to,
    modified_since,
)
from dockhand.operators.joins import (
    lookup,
    lookup_roles,
    join_to_selected_owners,
    anti_join,
)
from dockhand.operators.projection import ColumnRole
from dockhand.plans.entity import (
    Attempt,
    Entity,
    EntityKind,
    make_current_records_extract,
    flat_files,
    make_table_extract,
)
from dockhand.sources.documents import get_orders_modified_since
from dockhand.sources.tables import Tables, get_setup_list

# The subsidiary whose items are loaded by default.
ITEM_OWNER = "Orvane Southern Limited"

CUSTOM_FORM_HEADER = ("Custom Form Id", "Custom Form Name", "Type")

# An item's ledger account roles, each with a foreign key column `<role>_account_id`.
ITEM_ACCOUNT_ROLES = (
    "asset",
    "bill_exch_rate_var",
    "bill_price_variance",
    "bill_qty_variance",
    "expense",
    "income",
    "prod_price_var",
    "prod_qty_var",
)


def with_lookup_names(
    df: DataFrame, tables: Tables, **lookups: tuple[str, str]
) -> DataFrame:
    """Add name columns from setup lists, each given as `output_column=(join_key, list_name)`."""
    for output_column, (join_key, list_name) in lookups.items():
        df = lookup(
            df,
            join_key,
            get_setup_list(tables, list_name),
            "list_id",
            {output_column: "name"},
        )
    return df


def build_lookup_entity(name: str, *extra_columns: str) -> Entity:
    """Build a dimension from a full setup list, with the common columns plus `extra_columns`."""
    columns = (
        "list_id",
        "name",
        "extid",
        "isinactive",
        LAST_MODIFIED_COLUMN,
        *extra_columns,
    )
    layout = dict.fromkeys(columns, ColumnRole.AS_IS)
    return Entity(
        name,
        EntityKind.DIMENSION,
        lambda attempt: get_setup_list(attempt.tables, name),
        layout,
    )


def _extract_currencies(attempt: Attempt) -> DataFrame:
    column_mapping = {
        "list_id": "currency_id",
        "extid": "currency_extid",
        "isinactive": "is_inactive",
        "code": "symbol",
    }
    currencies_df = get_setup_list(attempt.tables, "CURRENCIES")
    return currencies_df.where(modified_since()).withColumnsRenamed(column_mapping)


CURRENCIES = Entity(
    "CURRENCIES",
    EntityKind.DIMENSION,
    _extract_currencies,
    {
        "currency_extid": ColumnRole.SPACED,
        "currency_id": ColumnRole.ID,
        "date_last_modified": ColumnRole.TIME,
        "is_inactive": ColumnRole.AS_IS,
        "name": ColumnRole.SPACED,
        "precision_0": ColumnRole.AS_IS,
        "symbol": ColumnRole.AS_IS,
    },
)


def _classes(attempt: Attempt) -> DataFrame:
    column_mapping = {
        "list_id": "class_id",
        "extid": "class_extid",
        "code": "line_of_business_code",
    }
    classes_df = get_setup_list(attempt.tables, "CLASSES")
    return classes_df.where(modified_since()).withColumnsRenamed(column_mapping)


CLASSES = Entity(
    "CLASSES",
    EntityKind.DIMENSION,
    _classes,
    {
        "accpac_lob_codes": ColumnRole.SPACED,
        "class_extid": ColumnRole.SPACED,
        "class_id": ColumnRole.ID,
        "date_last_modified": ColumnRole.TIME,
        "full_name": ColumnRole.SPACED,
        "hyperion_lob_codes": ColumnRole.SPACED,
        "isinactive": ColumnRole.AS_IS,
        "line_of_business_code": ColumnRole.SPACED,
        "name": ColumnRole.AS_IS,
        "parent_id": ColumnRole.ID,
    },
)


def _extract_payment_terms(attempt: Attempt) -> DataFrame:
    return attempt.tables["payment_terms"].where(modified_since(inclusive=False))


PAYMENT_TERMS = Entity(
    "PAYMENT_TERMS",
    EntityKind.DIMENSION,
    _extract_payment_terms,
    {
        "date_driven": ColumnRole.AS_IS,
        "date_last_modified": ColumnRole.TIME,
        "days_until_due": ColumnRole.AS_IS,
        "discount_days": ColumnRole.AS_IS,
        "isinactive": ColumnRole.AS_IS,
        "is_preferred": ColumnRole.AS_IS,
        "minimum_days": ColumnRole.AS_IS,
        "name": ColumnRole.AS_IS,
        "payment_terms_extid": ColumnRole.SPACED,
        "payment_terms_id": ColumnRole.ID,
        "percentage_discount": ColumnRole.AS_IS,
    },
)


def _extract_subsidiaries(attempt: Attempt) -> DataFrame:
    tables = attempt.tables
    subsidiaries_df = tables["subsidiaries"].where(modified_since())
    return with_lookup_names(
        subsidiaries_df, tables, currency=("base_currency_id", "CURRENCIES")
    )


SUBSIDIARIES = Entity(
    "SUBSIDIARIES",
    EntityKind.DIMENSION,
    _extract_subsidiaries,
    {
        "base_currency_id": ColumnRole.ID,
        "branch_id": ColumnRole.MULTILINE,
        "brn": ColumnRole.MULTILINE,
        "date_last_modified": ColumnRole.TIME,
        "edition": ColumnRole.MULTILINE,
        "federal_number": ColumnRole.MULTILINE,
        "fiscal_calendar_id": ColumnRole.ID,
        "full_name": ColumnRole.MULTILINE,
        "isinactive": ColumnRole.AS_IS,
        "is_elimination": ColumnRole.AS_IS,
        "is_moss": ColumnRole.AS_IS,
        "legal_entity_account_code": ColumnRole.MULTILINE,
        "legal_name": ColumnRole.MULTILINE,
        "moss_nexus_id": ColumnRole.ID,
        "name": ColumnRole.MULTILINE,
        "parent_id": ColumnRole.ID,
        "purchaseorderamount": ColumnRole.AS_IS,
        "purchaseorderquantity": ColumnRole.AS_IS,
        "purchaseorderquantitydiff": ColumnRole.AS_IS,
        "receiptamount": ColumnRole.AS_IS,
        "receiptquantity": ColumnRole.AS_IS,
        "receiptquantitydiff": ColumnRole.AS_IS,
        "state_tax_number": ColumnRole.MULTILINE,
        "subsidiary_extid": ColumnRole.MULTILINE,
        "subsidiary_id": ColumnRole.ID,
        "tran_num_prefix": ColumnRole.MULTILINE,
        "uen": ColumnRole.MULTILINE,
        "url": ColumnRole.MULTILINE,
        "currency": ColumnRole.AS_IS,
    },
)


def _vendors(attempt: Attempt) -> DataFrame:
    tables = attempt.tables
    vendors_df = with_lookup_names(
        tables["vendor_master"].where(modified_since()),
        tables,
        currency=("currency_id", "CURRENCIES"),
        line_of_business=("line_of_business_id", "CLASSES"),
        vendor_type=("vendor_type_id", "VENDOR_TYPES"),
    )
    subsidiaries_df = tables["subsidiaries"]
    return lookup(
        vendors_df,
        "subsidiary",
        subsidiaries_df,
        "subsidiary_id",
        {"subsidiary_name": "name"},
    )


VENDORS = Entity(
    "VENDORS",
    EntityKind.DIMENSION,
    _vendors,
    {
        "vendor_id": ColumnRole.ID,
        "name": ColumnRole.AS_IS,
        "full_name": ColumnRole.SPACED,
        "email": ColumnRole.SPACED,
        "phone": ColumnRole.SPACED,
        "billaddress": ColumnRole.SPACED,
        "zipcode": ColumnRole.AS_IS,
        "country": ColumnRole.AS_IS,
        "comments": ColumnRole.SPACED,
        "taxidnum": ColumnRole.AS_IS,
        "isinactive": ColumnRole.AS_IS,
        "creditlimit": ColumnRole.AS_IS,
        "create_date": ColumnRole.TIME,
        "date_last_modified": ColumnRole.TIME,
        "payment_terms_id": ColumnRole.ID,
        "currency_id": ColumnRole.ID,
        "currency": ColumnRole.AS_IS,
        "line_of_business_id": ColumnRole.ID,
        "line_of_business": ColumnRole.AS_IS,
        "subsidiary": ColumnRole.AS_IS,
        "subsidiary_name": ColumnRole.AS_IS,
        "vendor_type_id": ColumnRole.ID,
        "vendor_type": ColumnRole.AS_IS,
    },
)


def _extract_employees(attempt: Attempt) -> DataFrame:
    """Extract employees that have a matching subsidiary.

    Supervisors and approvers are looked up in the unfiltered employees table.
    """
    tables = attempt.tables
    all_employees_df = tables["employees"]
    employees_df = lookup(
        all_employees_df.where(modified_since()),
        "subsidiary_id",
        tables["subsidiaries"],
        "subsidiary_id",
        {"subsidiary": "name"},
        required=True,
    )
    roles = {"supervisor_name": "supervisor_id", "approver_name": "approver_id"}
    employees_df = lookup_roles(
        employees_df, roles, all_employees_df, "employee_id", "name"
    )
    locations_df = tables["locations"]
    employees_df = lookup(
        employees_df, "location_id", locations_df, "location_id", {"location": "name"}
    )
    return with_lookup_names(
        employees_df,
        tables,
        line_of_business=("class_id", "CLASSES"),
        cost_center=("department_id", "DEPARTMENTS"),
    )


EMPLOYEES = Entity(
    "EMPLOYEES",
    EntityKind.DIMENSION,
    _extract_employees,
    {
        "employee_id": ColumnRole.ID,
        "name": ColumnRole.AS_IS,
        "full_name": ColumnRole.SPACED,
        "firstname": ColumnRole.AS_IS,
        "lastname": ColumnRole.AS_IS,
        "jobtitle": ColumnRole.SPACED,
        "email": ColumnRole.SPACED,
        "isinactive": ColumnRole.AS_IS,
        "approvallimit": ColumnRole.AS_IS,
        "hireddate": ColumnRole.TIME,
        "releasedate": ColumnRole.TIME,
        "date_last_modified": ColumnRole.TIME,
        "supervisor_id": ColumnRole.ID,
        "approver_id": ColumnRole.ID,
        "subsidiary_id": ColumnRole.ID,
        "class_id": ColumnRole.ID,
        "location_id": ColumnRole.ID,
        "department_id": ColumnRole.ID,
        "supervisor_name": ColumnRole.AS_IS,
        "approver_name": ColumnRole.AS_IS,
        "subsidiary": ColumnRole.AS_IS,
        "line_of_business": ColumnRole.AS_IS,
        "location": ColumnRole.AS_IS,
        "cost_center": ColumnRole.AS_IS,
    },
)


def join_items_to_subsidiary(
    tables: Tables, items_df: DataFrame, owner: str
) -> DataFrame:
    """Return the items mapped to the subsidiary named `owner`, once per matching mapping row."""
    mapping_df = tables["item_subsidiary_map"]
    subsidiaries_df = tables["subsidiaries"]
    owner_filter = equal_to(name=owner)
    return join_to_selected_owners(
        items_df, "item_id", mapping_df, subsidiaries_df, "subsidiary_id", owner_filter
    )


def _extract_items(attempt: Attempt, owner: str) -> DataFrame:
    """Extract items, filtering first and joining large tables before label columns widen rows."""
    tables = attempt.tables
    item_master_df = tables["item_master"]
    df = join_items_to_subsidiary(tables, item_master_df.where(modified_since()), owner)
    df = anti_join(df, "item_id", get_setup_list(tables, "TAX_ITEMS"), "item_id")
    for output_column, join_key, lookup_df, lookup_key in [
        ("parent_name", "parent_id", item_master_df, "item_id"),
        ("vendor_name", "vendor_id", tables["vendor_master"], "vendor_id"),
        ("locations", "location_id", tables["locations"], "location_id"),
    ]:
        df = lookup(
            df,
            join_key,
            lookup_df,
            lookup_key,
            {output_column: "name"},
            keys_from=item_master_df,
        )
    df = lookup_roles(
        df,
        {f"{role}_account_number": f"{role}_account_id" for role in ITEM_ACCOUNT_ROLES},
        get_setup_list(tables, "ACCOUNTS"),
        "list_id",
        code_label("code", "full_name"),
    )
    df = lookup(
        df,
        "product_classification_id",
        get_setup_list(tables, "PRODUCT_CLASSIFICATION"),
        "list_id",
        {"product_classification": code_label("code", "name")},
    )
    return with_lookup_names(
        df,
        tables,
        line_of_business=("class_id", "CLASSES"),
        cost_center=("department_id", "DEPARTMENTS"),
        isbn_name=("isbn_id", "ISBN"),
        product_category=("product_category_id", "PRODUCT_CATEGORY"),
        item_type=("item_type_id", "ITEM_TYPE"),
        product_type=("product_type_anz_id", "PRODUCT_TYPE"),
        product_seriesfamily=("product_seriesfamily_id", "PRODUCT_SERIESFAMILY"),
    )


_ITEM_LAYOUT = {
    "item_id": ColumnRole.ID,
    "name": ColumnRole.SPACED,
    "full_name": ColumnRole.SPACED,
    "salesdescription": ColumnRole.SPACED,
    "type_name": ColumnRole.AS_IS,
    "isinactive": ColumnRole.AS_IS,
    "created": ColumnRole.TIME,
    "date_last_modified": ColumnRole.TIME,
    **{
        f"{account_role}_account_{suffix}": column_role
        for account_role in ITEM_ACCOUNT_ROLES
        for suffix, column_role in (("id", ColumnRole.ID), ("number", ColumnRole.AS_IS))
    },
    "class_id": ColumnRole.ID,
    "line_of_business": ColumnRole.AS_IS,
    "department_id": ColumnRole.ID,
    "cost_center": ColumnRole.AS_IS,
    "isbn_id": ColumnRole.ID,
    "isbn_name": ColumnRole.AS_IS,
    "location_id": ColumnRole.ID,
    "locations": ColumnRole.AS_IS,
    "parent_id": ColumnRole.ID,
    "parent_name": ColumnRole.AS_IS,
    "vendor_id": ColumnRole.ID,
    "vendor_name": ColumnRole.AS_IS,
    "product_category_id": ColumnRole.ID,
    "product_category": ColumnRole.AS_IS,
    "item_type_id": ColumnRole.ID,
    "item_type": ColumnRole.AS_IS,
    "product_type_anz_id": ColumnRole.ID,
    "product_type": ColumnRole.AS_IS,
    "product_seriesfamily_id": ColumnRole.ID,
    "product_seriesfamily": ColumnRole.AS_IS,
    "product_classification_id": ColumnRole.ID,
    "product_classification": ColumnRole.AS_IS,
}


def items(owner: str = ITEM_OWNER) -> Entity:
    """Build the items dimension for the subsidiary named exactly `owner`, excluding tax items."""
    return Entity(
        "ITEMS",
        EntityKind.DIMENSION,
        partial(_extract_items, owner=owner),
        _ITEM_LAYOUT,
    )


def _extract_purchase_orders(attempt: Attempt) -> DataFrame:
    layout = attempt.entity.layout
    columns = [*layout, LAST_MODIFIED_COLUMN] if isinstance(layout, Mapping) else None
    return get_orders_modified_since(
        attempt.tables, attempt.since, attempt.run.as_of, columns
    )


_PURCHASE_ORDER_LAYOUT = {
    "transaction_id": ColumnRole.ID,
    "transaction_type": ColumnRole.UNBROKEN,
    "tranid": ColumnRole.UNBROKEN,
    "entity_id": ColumnRole.ID,
    "currency_id": ColumnRole.ID,
    "payment_terms_id": ColumnRole.ID,
    "location_id": ColumnRole.ID,
    "created_by_id": ColumnRole.ID,
    "po_approver_id": ColumnRole.ID,
    "created_from_id": ColumnRole.ID,
    "custom_form_id": ColumnRole.ID,
    "trandate": ColumnRole.TIME,
    "due_date": ColumnRole.TIME,
    "create_date": ColumnRole.TIME,
    "shipment_received": ColumnRole.TIME,
    "closed": ColumnRole.TIME,
    "date_last_modified": ColumnRole.TIME,
    "status": ColumnRole.UNBROKEN,
    "approval_status": ColumnRole.UNBROKEN,
    "carrier": ColumnRole.UNBROKEN,
    "external_ref_number": ColumnRole.UNBROKEN,
    "memo": ColumnRole.UNBROKEN,
    "billaddress": ColumnRole.UNBROKEN,
    "is_intercompany": ColumnRole.AS_IS,
    "total_amount": ColumnRole.AS_IS,
    "amount_unbilled": ColumnRole.AS_IS,
    "exchange_rate": ColumnRole.AS_IS,
}


def build_purchase_orders_entity(initial_watermark: datetime = MIN_TIMESTAMP) -> Entity:
    """Build the purchase-order fact entity. Its first load starts at `initial_watermark`."""
    return Entity(
        "PURCHASE_ORDERS",
        EntityKind.FACT,
        _extract_purchase_orders,
        _PURCHASE_ORDER_LAYOUT,
        LAST_MODIFIED_COLUMN,
        initial_watermark,
    )


ITEMS = items()
LOCATIONS = Entity("LOCATIONS", EntityKind.DIMENSION, make_table_extract("locations"))
TAX_ITEMS = build_lookup_entity("TAX_ITEMS", "item_id")
ACCOUNTS = build_lookup_entity("ACCOUNTS", "code", "full_name", "parent_id")
CUSTOM_FORM = Entity(
    "CUSTOM_FORM", EntityKind.FLAT_FILE, flat_files(CUSTOM_FORM_HEADER)
)
PURCHASE_ORDERS = build_purchase_orders_entity()

# Current master records with all columns, from sources that keep the full version history.
VENDOR_RECORDS, EMPLOYEE_RECORDS, ITEM_RECORDS = (
    Entity(
        f"{name.upper()}_RECORDS",
        EntityKind.DIMENSION,
        make_current_records_extract(f"{name}_versions", f"{name}_id"),
    )
    for name in ("vendor", "employee", "item")
)

ENTITIES = (
    ITEMS,
    EMPLOYEES,
    VENDORS,
    LOCATIONS,
    SUBSIDIARIES,
    CURRENCIES,
    CLASSES,
    PAYMENT_TERMS,
    TAX_ITEMS,
    CUSTOM_FORM,
    PURCHASE_ORDERS,
)
