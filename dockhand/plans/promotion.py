"""Jobs that promote staged rows to the warehouse's final tables using SQL scripts."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dockhand.operators.filters import equal_to
from dockhand.plans.entity import Entity, EntityKind, Run, make_table_extract
from dockhand.plans.load import next_run_id, run_load
from dockhand.plans.post_load import SqlScript, with_scripts
from dockhand.plans.purchasing import EMPLOYEES, ITEMS, PURCHASE_ORDERS, VENDORS
from dockhand.plans.steps import Step
from dockhand.plans.warehouse import Warehouse
from dockhand.sources.documents import get_orders_modified_since
from dockhand.sources.tables import Source
from dockhand.storage import Location, StoragePath

# SQL scripts bundled with the library, one folder per entity.
SCRIPTS_DIR = f"file:{Path(__file__).parent / 'scripts'}"

VENDOR_MASTER = Entity(
    "VENDOR_MASTER", EntityKind.DIMENSION, make_table_extract("vendor_master")
)

VENDOR_TOTALS_STEPS = (
    Step(
        "priced orders",
        """
        SELECT transaction_id, entity_id, trandate, total_amount * exchange_rate AS amount
        FROM staged_orders
        WHERE total_amount IS NOT NULL AND exchange_rate IS NOT NULL
        """,
    ),
    Step(
        "orders with vendor",
        """
        SELECT transaction_id, vendor_id, name AS vendor_name, trandate, amount
        FROM priced_orders JOIN staged_vendor_master ON entity_id = vendor_id
        """,
    ),
    Step(
        "vendor totals",
        """
        SELECT vendor_id, vendor_name, count(*) AS orders, sum(amount) AS amount,
               max(trandate) AS last_trandate
        FROM orders_with_vendor
        GROUP BY vendor_id, vendor_name
        """,
    ),
)

OPEN_ORDERS_STEPS = (
    Step("orders", "SELECT * FROM staged_orders"),
    Step("open orders", "SELECT * FROM orders WHERE amount_unbilled > 0"),
    Step(
        "open vendors",
        "SELECT DISTINCT entity_id FROM open_orders WHERE entity_id IS NOT NULL",
    ),
    Step(
        "open currencies",
        "SELECT DISTINCT currency_id FROM open_orders WHERE currency_id IS NOT NULL",
    ),
)


def build_orders_entity(steps: Sequence[Step]) -> Entity:
    """Build an entity that stages all current orders as `staged_orders` and then runs `steps`.

    The staged columns keep their source data types.
    """
    return Entity(
        "ORDERS",
        EntityKind.FACT,
        lambda attempt: get_orders_modified_since(
            attempt.tables, None, attempt.run.as_of
        ),
        post_load=SqlScript(steps),
    )


def post_load_steps(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    steps: Sequence[Step] = VENDOR_TOTALS_STEPS,
) -> DataFrame:
    """Stage all orders and vendors, run SQL steps over them, and return the last step's table.

    The steps read `staged_orders` and `staged_vendor_master`, which keep the source data types.
    """
    warehouse = Warehouse(spark, target)
    run = Run(next_run_id(warehouse))
    run_load(
        warehouse, source, [VENDOR_MASTER, build_orders_entity(steps)], run
    ).raise_on_failure()
    return warehouse.table(steps[-1].table_name).read()


def sql_transform_steps(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    steps: Sequence[Step] = OPEN_ORDERS_STEPS,
) -> DataFrame:
    """Run SQL steps over the staged orders, publish their tables, and return their row counts."""
    warehouse = Warehouse(spark, target)
    run = Run(next_run_id(warehouse))
    run_load(warehouse, source, [build_orders_entity(steps)], run).raise_on_failure()
    return _read_step_results(warehouse, run)


def prestage_script_promotion(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    scripts: Location = SCRIPTS_DIR,
) -> DataFrame:
    """Load vendors, employees, items and orders with their scripts; return row counts per step.

    A dimension's script casts the staged strings, upserts new or changed rows, and retires rows
    missing from the snapshot. The fact's script merges its delta, aggregates the affected ID
    ranges, and refreshes the affected vendors from those totals, so it never scans the rest of the
    fact table. It also catches up on orders staged by loads that ran without the script.
    """
    warehouse = Warehouse(spark, target)
    entities = [VENDORS, EMPLOYEES, ITEMS, PURCHASE_ORDERS]
    entities = with_scripts(entities, StoragePath(spark, scripts))
    run = Run(next_run_id(warehouse))
    run_load(warehouse, source, entities, run).raise_on_failure()
    return _read_step_results(warehouse, run)


def _read_step_results(warehouse: Warehouse, run: Run) -> DataFrame:
    return (
        warehouse.audit.steps.read().where(equal_to(run_id=run.run_id)).drop("job_id")
    )
