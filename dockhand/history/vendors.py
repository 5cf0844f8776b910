"""Change data capture, history and a persistent dimension, derived from full vendor snapshots.

Windows are partitioned by vendor after deduplication, so each has at most one row per landed batch.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockhand.exchange.vendor_extracts import FIELDS, VENDORS
from dockhand.functions.times import timestamp_ntz_literal
from dockhand.history.snapshots import VendorSnapshots, report_skipped_batches
from dockhand.operators.filters import equal_to
from dockhand.operators.joins import lookup, semi_join, anti_join
from dockhand.operators.ordered import OrderedGroups, as_of_join
from dockhand.operators.projection import conform_to_schema, union_all
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import materialize
from dockhand.sources.delivered import select_extract_files
from dockhand.sources.documents import current_orders
from dockhand.sources.stored import StoredTable
from dockhand.sources.strict_csv import StrictReader
from dockhand.sources.tables import Source, open_source
from dockhand.storage import Location

COMPARED_COLUMNS = (
    "name",
    "billaddress",
    "zipcode",
    "creditlimit",
    "payment_terms_id",
    "isinactive",
)
TRACKED_COLUMNS = ("name", "creditlimit", "payment_terms_id", "isinactive")

DIMENSION = (
    "vendor_id bigint, vendor_key bigint, name string, creditlimit double,"
    " payment_terms_id bigint, isinactive string, first_seen timestamp_ntz,"
    " last_seen timestamp_ntz, is_deleted boolean"
)
LEDGER_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, run_id int, stamp timestamp_ntz, reason string,"
    " is_merged boolean"
)


def vendor_snapshot_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive vendor snapshots."""
    snapshots = VendorSnapshots.from_files(open_source(spark, source)["landed_files"])
    # Emit each record twice: as the new value in its own snapshot's diff and the old in the next.
    diff_inputs = snapshots.vendors(*COMPARED_COLUMNS).select(
        "vendor_id",
        "batch_no",
        F.struct(*COMPARED_COLUMNS).alias("values"),
        F.explode(F.array("batch_no", F.col("batch_no") + 1)).alias("compared_at"),
    )
    is_new_side = F.col("compared_at") == F.col("batch_no")
    compared = (
        diff_inputs.where(F.col("compared_at") > 1)
        .groupBy("vendor_id", "compared_at")
        .agg(
            F.any_value(F.when(~is_new_side, F.col("values")), True).alias("old"),
            F.any_value(F.when(is_new_side, F.col("values")), True).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changed_columns = (
        F.when(~old[name].eqNullSafe(new[name]), name) for name in COMPARED_COLUMNS
    )
    changes = compared.where(~old.eqNullSafe(new))
    return snapshots.with_stamp(changes, "compared_at", "stamp", required=True).select(
        "stamp",
        "vendor_id",
        change_type.alias("change"),
        F.when(change_type == "update", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )


def vendor_history(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Write the SCD Type 2 vendor dimension, with one row per period of unchanged values.

    A vendor that is deleted and later reappears starts a new period. `valid_to` is exclusive.
    """
    warehouse = Warehouse(spark, target)
    snapshots = VendorSnapshots.from_files(open_source(spark, source)["landed_files"])
    report_skipped_batches(warehouse, snapshots.parsed.verdicts())

    vendor_window = Window.partitionBy("vendor_id").orderBy("batch_no")
    values = F.struct(*TRACKED_COLUMNS)
    is_consecutive = F.lag("batch_no").over(vendor_window) == F.col("batch_no") - 1
    is_unchanged = F.lag(values).over(vendor_window) == values
    periods = (
        snapshots.vendors(*TRACKED_COLUMNS)
        .withColumn("starts", F.when(is_consecutive & is_unchanged, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(vendor_window).cast("int"))
        .groupBy("vendor_id", "version", *TRACKED_COLUMNS)
        .agg(
            F.min("stamp").alias("valid_from"),
            (F.max("batch_no") + 1).alias("ended_by"),
        )
    )
    history = snapshots.with_stamp(
        periods, "ended_by", "valid_to", required=False
    ).drop("ended_by")
    history = history.withColumn("is_current", F.col("valid_to").isNull())
    return warehouse.table("vendor_history").recreate(history)


def vendor_dimension_merge(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Merge vendor snapshots in order into a dimension with stable surrogate keys and soft deletes.

    Only unmerged files are parsed, and only in batches where a file was added, modified or removed
    since the last call. This picks up late-arriving files and repaired batches regardless of their
    timestamp. While a batch has a corrupt file, it is reported as skipped and its unmerged files
    remain pending.
    """
    warehouse = Warehouse(spark, target)
    dimension = warehouse.table("vendor_dimension")
    ledger = warehouse.table("vendor_files")
    files = select_extract_files(open_source(spark, source)["landed_files"], VENDORS)
    pending, processed = _split_pending_and_processed(
        files, ledger.read(if_missing=LEDGER_SCHEMA)
    )
    parsed = StrictReader(FIELDS).parse(pending)

    snapshots = VendorSnapshots.from_parsed(parsed)
    vendors = materialize(
        snapshots.vendors(*TRACKED_COLUMNS).hint("rebalance", "batch_no"), ["batch_no"]
    )
    for batch in snapshots.batches.orderBy("batch_no").toLocalIterator():
        merge_snapshot(
            dimension, vendors.where(equal_to(batch_no=batch.batch_no)), batch.stamp
        )

    new_entries = lookup(
        parsed.verdicts(), "stamp", snapshots.batches, "stamp", {"number": "batch_no"}
    )
    new_entries = new_entries.withColumn("is_merged", F.isnotnull("number")).select(
        *processed.columns
    )
    report_skipped_batches(warehouse, ledger.recreate(processed.union(new_entries)))
    return dimension.read(if_missing=DIMENSION)


def _split_pending_and_processed(
    files: DataFrame, ledger: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the files to parse and the still-valid ledger entries for the remaining files."""
    join_keys = ["file_path", "modified_at"]
    listing = materialize(files.select(*join_keys, "stamp"))
    changed = union_all(
        [
            listing.join(ledger, join_keys, "anti"),
            ledger.join(listing, join_keys, "anti"),
        ]
    )
    unmerged = listing.join(ledger.where("is_merged"), join_keys, "anti")
    pending = materialize(semi_join(unmerged, "stamp", changed, "stamp"))
    # This filter is pushed down to the scan, which can then skip the contents of older files.
    recent = files.where(
        F.col("modified_at") >= pending.agg(F.min("modified_at")).scalar()
    )
    processed = anti_join(
        ledger.join(listing, join_keys, "semi"), "file_path", pending, "file_path"
    )
    return recent.join(pending, "file_path", "semi"), processed


def merge_snapshot(
    dimension: StoredTable, snapshot: DataFrame, stamp: datetime
) -> None:
    """Upsert a full or partial snapshot into the dimension.

    The merge is idempotent, and only surrogate keys depend on the merge order. Rows are never
    hard-deleted, so the next available key is the row count plus one.
    """
    version = dimension.current()
    stored = dimension.read(DIMENSION)
    max_key = version.rows_written if version else 0
    latest_stamp = (
        max(stamp, datetime.fromisoformat(version.notes["stamp"])) if version else stamp
    )

    seen_at = F.when(F.isnotnull("incoming"), timestamp_ntz_literal(stamp))
    should_update = seen_at >= F.col("last_seen")
    incoming = F.col("incoming")
    updates = {
        **{
            name: F.when(should_update, incoming[name]).otherwise(F.col(name))
            for name in TRACKED_COLUMNS
        },
        "first_seen": F.least("first_seen", seen_at),
        "last_seen": F.greatest("last_seen", seen_at),
    }
    existing_vendors = lookup(
        stored,
        "vendor_id",
        snapshot,
        "vendor_id",
        {"incoming": F.struct(*TRACKED_COLUMNS)},
    )
    existing_vendors = existing_vendors.withColumns(updates).drop("incoming")

    new_vendors = anti_join(
        snapshot.select("vendor_id", *TRACKED_COLUMNS), "vendor_id", stored, "vendor_id"
    )
    numbered = OrderedGroups.of(new_vendors, [], ["vendor_id"]).running_sum(
        "vendor_key", F.lit(1)
    )
    inserts = numbered.rows.withColumns(
        {
            "vendor_key": F.col("vendor_key") + max_key,
            "first_seen": timestamp_ntz_literal(stamp),
            "last_seen": timestamp_ntz_literal(stamp),
        }
    )
    merged = union_all([existing_vendors, inserts]).withColumn(
        "is_deleted", F.col("last_seen") < timestamp_ntz_literal(latest_stamp)
    )
    dimension.replace(
        conform_to_schema(merged, DIMENSION), stamp=latest_stamp.isoformat()
    )


def orders_vendor_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Join each order to its vendor's record in the latest snapshot as of the order's creation."""
    tables = open_source(spark, source)
    snapshots = VendorSnapshots.from_files(tables["landed_files"])
    orders = current_orders(tables).select("transaction_id", "entity_id", "create_date")
    orders_with_snapshot = as_of_join(
        orders,
        snapshots.batches,
        on={},
        time="create_date",
        since="stamp",
        take=["stamp"],
    )
    vendors = snapshots.vendors("name", "creditlimit", "isinactive")
    vendors = materialize(vendors.withColumnRenamed("vendor_id", "entity_id"))
    return orders_with_snapshot.join(vendors, ["stamp", "entity_id"], "left").select(
        "transaction_id",
        "entity_id",
        F.col("stamp").alias("snapshot_at"),
        F.col("batch_no").isNotNull().alias("vendor_found"),
        F.col("name").alias("vendor_name"),
        "creditlimit",
        "isinactive",
    )
