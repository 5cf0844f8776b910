"""Jobs that run end-to-end loads or backfills and report the resulting warehouse state."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dockhand.operators.filters import equal_to
from dockhand.operators.joins import lookup
from dockhand.operators.projection import ColumnRole, with_run_id, union_all
from dockhand.operators.versions import get_latest_records
from dockhand.plans.config import SETTLEMENTS_CONFIG_PATH, load_entities_from_config
from dockhand.plans.entity import Entity, Run
from dockhand.plans.load import (
    FailureHandler,
    RunReport,
    backfill,
    log_failure,
    next_run_id,
    run_load,
)
from dockhand.plans.periods import HALF_YEARS, QUARTERS, YEARS
from dockhand.plans.post_load import Upsert
from dockhand.plans.purchasing import (
    EMPLOYEE_RECORDS,
    ENTITIES,
    PURCHASE_ORDERS,
    VENDOR_RECORDS,
)
from dockhand.plans.surrogates import SurrogateKeyMerge
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import build_ddl, create_small_dataframe
from dockhand.sources.tables import Source, open_source
from dockhand.storage import Location, StoragePath

ORDER_FACT = "purchase_order_fact"
ORDER_FACT_COLUMNS = {
    "transaction_id": "bigint",
    "entity_id": "bigint",
    "status": "string",
    "total_amount": "double",
    "amount_unbilled": "double",
    "date_last_modified": "timestamp_ntz",
    "visible_at": "timestamp_ntz",
}
ORDER_FACT_SCHEMA = build_ddl(
    ORDER_FACT_COLUMNS | {"first_run_id": "int", "last_run_id": "int"}
)

# Purchase orders with source data types; each delta is upserted into the final fact table.
MERGED_ORDERS = replace(
    PURCHASE_ORDERS,
    name="MERGED_ORDERS",
    layout=dict.fromkeys(ORDER_FACT_COLUMNS, ColumnRole.AS_IS),
    post_load=Upsert(ORDER_FACT, "transaction_id"),
)

# The same orders, merged into a fact table that references vendors by surrogate key.
VENDOR_KEY_MERGE = SurrogateKeyMerge(
    table="keyed_orders",
    key="transaction_id",
    reference="entity_id",
    snapshot_entity=VENDOR_RECORDS.name,
    dimension="vendor_members",
    member_id="vendor_id",
    member_key="vendor_key",
)
KEYED_ORDERS = replace(MERGED_ORDERS, name="KEYED_ORDERS", post_load=VENDOR_KEY_MERGE)

ORDERS_BY_COUNTRY_AND_DEPARTMENT_SQL = """
    SELECT country, department_id, count(*) AS orders,
           coalesce(sum(total_amount * exchange_rate), 0) AS amount
    FROM {schema}.purchase_orders
    LEFT JOIN {schema}.vendor_records ON entity_id = vendor_id
    LEFT JOIN {schema}.employee_records ON created_by_id = employee_id
    GROUP BY country, department_id
"""

OUTCOMES_SCHEMA = (
    "run_id int, entity string, kind string, status string, landed_rows bigint,"
    " staged_run_id int, staged_rows bigint, mark timestamp_ntz, error string"
)
TABLE_SIZES_SCHEMA = (
    "run_id int, table_name string, table_rows bigint, mark timestamp_ntz"
)
LANDED_BATCHES_SCHEMA = "entity string, run_id int, extract_date date, landed_rows bigint, is_staged boolean"


def build_outcome_table(spark: SparkSession, reports: Sequence[RunReport]) -> DataFrame:
    """Return one row per run and entity with its resulting status, staging state and watermark."""
    rows = []
    for report in reports:
        for outcome in report.outcomes:
            entity = outcome.entity
            batch = outcome.batch
            staged = outcome.staged
            rows.append(
                (
                    report.run.run_id,
                    entity.name,
                    entity.kind,
                    outcome.status,
                    batch.rows if batch else None,
                    staged.notes["run_id"] if staged else None,
                    staged.rows_written if staged else 0,
                    outcome.mark,
                    outcome.error,
                )
            )
    return create_small_dataframe(spark, rows, OUTCOMES_SCHEMA)


def list_landed_batches(warehouse: Warehouse, entities: Sequence[Entity]) -> DataFrame:
    """List landed batches by entity and run, with each one's run mode and current staging status."""
    rows = []
    for entity in entities:
        staged = warehouse.staging(entity.name).current()
        for batch in warehouse.landing.batches(entity.name):
            is_staged = (
                staged is not None and staged.notes.get("attempt") == batch.attempt
            )
            rows.append(
                (entity.name, batch.run_id, batch.extract_date, batch.rows, is_staged)
            )
    attempts_df = warehouse.audit.job_log().withColumnRenamed("runid", "run_id")
    run_modes_df = get_latest_records(
        attempts_df.dropna(subset=["landing_end"]), ["entity", "run_id"], "job_id"
    )
    return (
        create_small_dataframe(warehouse.spark, rows, LANDED_BATCHES_SCHEMA)
        .join(run_modes_df, ["entity", "run_id"], "left")
        .select(
            "entity", "run_id", "run_mode", "extract_date", "landed_rows", "is_staged"
        )
    )


def warehouse_load(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    run: Run | None = None,
    entities: Sequence[Entity] = ENTITIES,
    on_failure: FailureHandler = log_failure,
) -> DataFrame:
    """Run a normal load and return each entity's status, staged row count and watermark."""
    warehouse = Warehouse(spark, target)
    report = run_load(warehouse, source, entities, run or Run(next_run_id(warehouse)))
    if report.error:
        on_failure(report.error)
    outcomes_df = build_outcome_table(spark, [report])
    return outcomes_df.select(
        "entity", "kind", "run_id", "status", "staged_rows", "mark"
    )


def incremental_load(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    run_times: Sequence[datetime] = QUARTERS,
) -> DataFrame:
    """Backfill purchase-order deltas over a series of runs and return the watermark history.

    A delta includes rows exactly at the watermark, because later arrivals may share that timestamp.
    Late-arriving rows below it are never read; `incremental_load_reconciliation` detects them.
    """
    warehouse = Warehouse(spark, target)
    outcomes_df = build_outcome_table(
        spark, backfill(warehouse, source, [PURCHASE_ORDERS], run_times)
    )
    watermarks_df = warehouse.marks.history().where(
        equal_to(entity=PURCHASE_ORDERS.name)
    )
    return watermarks_df.join(
        outcomes_df.withColumnRenamed("landed_rows", "delta_rows"), "run_id"
    ).select("run_id", "previous_mark", "current_mark", "delta_rows", "staged_rows")


def purchase_order_upsert(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    run_times: Sequence[datetime] = HALF_YEARS,
) -> DataFrame:
    """Backfill the final purchase-order fact table by upserting each run's staged delta."""
    warehouse = Warehouse(spark, target)
    backfill(warehouse, source, [MERGED_ORDERS], run_times)
    return (
        warehouse.table(ORDER_FACT)
        .read(if_missing=ORDER_FACT_SCHEMA)
        .drop("visible_at")
    )


def purchase_order_lookback_load(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    run_times: Sequence[datetime] = HALF_YEARS,
    lookback_days: int = 90,
) -> DataFrame:
    """Backfill the order fact with a lookback window before the watermark to capture late rows.

    Rereading a stored version is a no-op. `was_late` flags rows found only by the lookback.
    """
    warehouse = Warehouse(spark, target)
    upsert = Upsert(
        f"{ORDER_FACT}_with_lookback", "transaction_id", version="visible_at"
    )
    orders_entity = replace(
        MERGED_ORDERS,
        name="LOOKBACK_ORDERS",
        post_load=upsert,
        lookback=timedelta(lookback_days),
    )
    backfill(warehouse, source, [orders_entity], run_times)
    return warehouse.table(upsert.table).read(
        if_missing=f"{ORDER_FACT_SCHEMA}, was_late boolean"
    )


def late_arriving_dimension_load(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    run_times: Sequence[datetime] = (HALF_YEARS[0], *YEARS),
) -> DataFrame:
    """Backfill orders with stable vendor surrogate keys and placeholders for late-arriving vendors.

    Return each order with its vendor's key and name, the run that assigned the key, and the run in
    which the vendor arrived, if any. Orders without a vendor get key 0.
    """
    warehouse = Warehouse(spark, target)
    backfill(warehouse, source, [VENDOR_RECORDS, KEYED_ORDERS], run_times)
    vendors_df, orders_df = (
        warehouse.table(name).read() for name in VENDOR_KEY_MERGE.targets
    )
    orders_df = orders_df.select(
        "transaction_id", "entity_id", "total_amount", "vendor_key"
    )
    vendor_columns = {
        "vendor_name": "name",
        "key_run": "key_run",
        "arrived_run": "arrived_run",
    }
    return lookup(orders_df, "vendor_key", vendors_df, "vendor_key", vendor_columns)


def configured_warehouse_load(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    settings: str = SETTLEMENTS_CONFIG_PATH,
    run_times: Sequence[datetime] = HALF_YEARS[1:],
) -> DataFrame:
    """Backfill the entities defined in a config file and return table row counts after each run.

    An entity's table is its staging table, unless it is merged into a final table of the same name.
    """
    warehouse = Warehouse(spark, target)
    tables = open_source(spark, source)
    table_sizes = []
    for run_id, run_time in enumerate(run_times, next_run_id(warehouse)):
        report = run_configured(
            warehouse, tables, settings, Run(run_id, run_time, point_in_time=True)
        )
        report.raise_on_failure()
        catalog = warehouse.catalog()
        for outcome in report.outcomes:
            entity = outcome.entity
            watermarks = dict.fromkeys(entity.targets) | {
                entity.name.lower(): outcome.mark
            }
            for name, watermark in watermarks.items():
                table = catalog.get(name) or catalog.get(f"staged_{name}")
                row_count = table.read().count() if table and table.current() else 0
                table_sizes.append((run_id, name.upper(), row_count, watermark))
    return create_small_dataframe(spark, table_sizes, TABLE_SIZES_SCHEMA)


def run_configured(
    warehouse: Warehouse, source: Source, settings: Location, run: Run
) -> RunReport:
    """Run one load using the current contents of a config file and its script folder."""
    entities = load_entities_from_config(StoragePath(warehouse.spark, settings))
    return run_load(warehouse, source, entities, run)


def warehouse_sql_query(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    schema: str = "dw_prestage",
    sql: str = ORDERS_BY_COUNTRY_AND_DEPARTMENT_SQL,
    run_times: Sequence[datetime] = YEARS,
) -> DataFrame:
    """Backfill typed vendors, employees and orders, executing the same SQL query after each run.

    The query references staged tables as `schema.table`; `{schema}` is replaced with `schema`.
    """
    warehouse = Warehouse(spark, target)
    tables = open_source(spark, source)
    result_dfs = []
    entities = [VENDOR_RECORDS, EMPLOYEE_RECORDS, replace(PURCHASE_ORDERS, layout=None)]
    warehouse.expose(schema)
    for run_time in run_times:
        (report,) = backfill(warehouse, tables, entities, [run_time])
        result_dfs.append(
            with_run_id(spark.sql(sql.replace("{schema}", schema)), report.run.run_id)
        )
    return union_all(result_dfs)
