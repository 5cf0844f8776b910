"""Detection of orders missed by high-water mark loads due to late arrival or null timestamps."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.times import timestamp_ntz_literal
from dockhand.operators.filters import MIN_TIMESTAMP, LAST_MODIFIED_COLUMN, equal_to
from dockhand.plans.periods import HALF_YEARS
from dockhand.plans.runs import ORDER_FACT
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import materialize_with_metrics
from dockhand.sources.documents import (
    PURCHASE_ORDER,
    get_current_documents,
    get_visible_versions,
)
from dockhand.sources.tables import Source, Tables, open_source
from dockhand.storage import Location


def incremental_load_reconciliation(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    run_times: Sequence[datetime] = HALF_YEARS,
) -> DataFrame:
    """Return the orders that are `missing` or `stale` in the fact table as of the last run.

    With a `target`, check that warehouse's stored fact table. Without one, simulate incremental
    loads at `run_times` to show in advance what they would miss.
    """
    tables = open_source(spark, source)
    if target is None:
        loaded = get_loaded_versions(tables, run_times)
    else:
        loaded = Warehouse(spark, target).table(ORDER_FACT).read()
    loaded = loaded.select(
        "transaction_id", F.col("visible_at").alias("loaded_visible_at")
    )

    loaded_visible_at = F.col("loaded_visible_at")
    is_missing = F.col("is_order") & loaded_visible_at.isNull()
    finding = F.when(is_missing, "missing").when(
        loaded_visible_at != F.col("visible_at"), "stale"
    )
    compared = get_current_documents(tables, max(run_times)).join(
        loaded, "transaction_id", "left"
    )
    return compared.select(
        "transaction_id",
        finding.alias("finding"),
        F.col("visible_at").alias("source_visible_at"),
        F.col(LAST_MODIFIED_COLUMN).alias("source_modified"),
        loaded_visible_at,
    ).dropna(subset=["finding"])


def get_loaded_versions(tables: Tables, run_times: Sequence[datetime]) -> DataFrame:
    """Return each order's `transaction_id` and `visible_at` from the last delta that includes it.

    A single pass computes the versions visible to every run and all the high-water marks.
    """
    order_modified = F.when(
        equal_to(transaction_type=PURCHASE_ORDER), F.col(LAST_MODIFIED_COLUMN)
    )
    aggregations = []
    for run, run_time in enumerate(sorted(run_times)):
        visible_at = F.when(
            F.col("visible_at") < timestamp_ntz_literal(run_time), F.col("visible_at")
        )
        aggregations.append(F.max(visible_at).alias(f"seen_{run}"))
        aggregations.append(
            F.max_by(order_modified, visible_at).alias(f"modified_{run}")
        )
    runs = range(len(run_times))
    run_versions, max_modified = materialize_with_metrics(
        get_visible_versions(tables, max(run_times))
        .groupBy("transaction_id")
        .agg(*aggregations),
        **{f"modified_{run}": F.max(f"modified_{run}") for run in runs},
    )
    high_water_mark = MIN_TIMESTAMP
    loaded_visible_at = F.lit(None)
    for run in runs:
        is_in_delta = F.col(f"modified_{run}") >= timestamp_ntz_literal(high_water_mark)
        loaded_visible_at = F.when(is_in_delta, F.col(f"seen_{run}")).otherwise(
            loaded_visible_at
        )
        high_water_mark = max(
            high_water_mark, max_modified[f"modified_{run}"] or high_water_mark
        )
    return run_versions.select(
        "transaction_id", loaded_visible_at.alias("visible_at")
    ).dropna()
