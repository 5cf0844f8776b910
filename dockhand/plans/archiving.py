"""Archive closed documents using a SQL script of update, insert, delete and merge steps."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dockhand.operators.filters import equal_to
from dockhand.operators.projection import union_all
from dockhand.operators.versions import get_latest_wide_records
from dockhand.plans.changes import IdRangePartitioning, Transaction
from dockhand.plans.entity import Run
from dockhand.plans.load import FailureHandler, log_failure, next_run_id, run_load
from dockhand.plans.periods import HALF_YEARS
from dockhand.plans.post_load import SqlScript, followed_by
from dockhand.plans.promotion import VENDOR_MASTER
from dockhand.plans.steps import Delete, Insert, Merge, Step, Update
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import create_small_dataframe
from dockhand.sources.tables import Source, Tables, open_source
from dockhand.storage import Location

TOTALS_SCHEMA = "transaction_type string, currency_id bigint, documents bigint"

_VENDOR_TERMS_SQL = """(
    SELECT max(vendor.payment_terms_id) FROM staged_vendor_master vendor
    WHERE vendor.vendor_id = documents.entity_id
)"""

ARCHIVING_STEPS = (
    Update(
        "fill terms",
        f"{_VENDOR_TERMS_SQL} AS payment_terms_id",
        "documents",
        where=f"payment_terms_id IS NULL AND {_VENDOR_TERMS_SQL} IS NOT NULL",
    ),
    Insert("archive", "SELECT * FROM documents WHERE closed < :cutoff"),
    Delete("purge", "closed < :cutoff", "documents"),
    Merge(
        "totals",
        """
        SELECT transaction_type, currency_id, count(*) AS documents
        FROM archive
        WHERE transaction_type IS NOT NULL AND currency_id IS NOT NULL
        GROUP BY transaction_type, currency_id
        """,
        keys=["transaction_type", "currency_id"],
    ),
)


def post_load_row_changes(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    cutoffs: Sequence[datetime] = HALF_YEARS[:3],
    steps: Sequence[Step] = ARCHIVING_STEPS,
    on_failure: FailureHandler = log_failure,
) -> DataFrame:
    """Archive documents closed before each cutoff, one run per cutoff, and return step metrics.

    A new warehouse is initialized with all current documents in `documents`. Each run stages the
    vendors, fills missing payment terms from the document's vendor, moves closed documents to
    `archive`, and upserts the archive counts into `totals`. `affected_rows` counts a step's changes
    even if the run failed and rolled them back. `table_rows` is the row count of the step's target
    table after the run.
    """
    warehouse = Warehouse(spark, target)
    tables = open_source(spark, source)
    reports = []
    if warehouse.table("documents").current() is None:
        _initialize_tables(warehouse, tables)
    for cutoff in cutoffs:
        script = SqlScript(steps, parameters={"cutoff": cutoff})
        vendor_entity = followed_by(VENDOR_MASTER, script)
        run = Run(next_run_id(warehouse))
        if error := run_load(warehouse, tables, [vendor_entity], run).error:
            on_failure(error)
        reports.append(_build_step_report(warehouse, run, script))
    return union_all(reports)


def _initialize_tables(warehouse: Warehouse, tables: Tables) -> None:
    documents_df = get_latest_wide_records(
        tables["transaction_versions"], ["transaction_id"], "visible_at"
    )
    txn = Transaction(warehouse)
    empty_totals_df = create_small_dataframe(warehouse.spark, [], TOTALS_SCHEMA)
    txn.table("documents").replace(documents_df, IdRangePartitioning("transaction_id"))
    txn.table("archive").replace(documents_df.limit(0))
    txn.table("totals").replace(empty_totals_df, IdRangePartitioning("currency_id"))
    txn.commit()


def _build_step_report(warehouse: Warehouse, run: Run, script: SqlScript) -> DataFrame:
    tables = {name: warehouse.table(name) for name in script.targets}
    counts = [
        (name, table.read().count())
        for name, table in tables.items()
        if table.current()
    ]
    counts_df = create_small_dataframe(
        warehouse.spark, counts, "table_name string, table_rows bigint"
    )
    steps_df = warehouse.audit.steps.read().where(
        equal_to(run_id=run.run_id, outcome="done")
    )
    report_df = steps_df.join(counts_df, "table_name", "left").fillna({"table_rows": 0})
    return report_df.selectExpr(
        "run_id", "step_no", "label", "step_rows affected_rows", "table_rows"
    )
