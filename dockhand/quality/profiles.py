"""Profiling of source data before it is loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.columns import column
from dockhand.functions.text import has_line_break
from dockhand.operators.projection import union_all
from dockhand.sources.tables import Source, open_source

LARGE_TABLES = (
    "transaction_versions",
    "vendor_master",
    "employees",
    "locations",
    "item_master",
    "item_subsidiary_map",
)
PROFILED_COLUMNS = (
    "transaction_id",
    "entity_id",
    "created_by_id",
    "location_id",
    "transaction_type",
    "tranid",
    "status",
    "external_ref_number",
    "memo",
    "billaddress",
)
KEY_COLUMNS = ("entity_id", "created_by_id", "po_approver_id", "location_id")

# Distinct counts use a HyperLogLog sketch with 2^14 registers, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def row_counts(
    spark: SparkSession, source: Source, names: Sequence[str] = LARGE_TABLES
) -> DataFrame:
    """Count the rows in each large source table, for reconciliation with a run's loaded counts."""
    tables = open_source(spark, source)
    return union_all(
        tables[name].agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in names
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute each column's max length and null, line-break and distinct counts in one scan."""

    def build_metrics(name: str, is_string: bool) -> Column:
        value = column(name)
        max_length = F.max(F.length(value)) if is_string else F.lit(None).cast("int")
        line_break_rows = (
            F.count_if(has_line_break(value))
            if is_string
            else F.lit(None).cast("bigint")
        )
        # Hash the values first, because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_PRECISION
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(value.isNull()).alias("null_rows"),
            max_length.alias("max_length"),
            line_break_rows.alias("line_break_rows"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    metrics = F.array(
        *(build_metrics(name, data_type == "string") for name, data_type in rows.dtypes)
    )
    return rows.agg(metrics.alias("columns")).select(F.inline("columns"))


def staged_column_profile(
    spark: SparkSession, source: Source, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile the key and text columns of all document versions."""
    return profile_columns(
        open_source(spark, source)["transaction_versions"].select(*columns)
    )


def heavy_transaction_keys(
    spark: SparkSession,
    source: Source,
    columns: Sequence[str] = KEY_COLUMNS,
    percent: int = 1,
) -> DataFrame:
    """Find hot keys: values that account for at least `percent` of their column's non-null rows.

    Counts are exact. Partial aggregation before the shuffle makes hot keys the cheapest to count.
    """
    versions = open_source(spark, source)["transaction_versions"]
    values = versions.unpivot([], list(columns), "column_name", "key_value").dropna()
    counts = values.groupBy("column_name", "key_value").agg(
        F.count("*").alias("approx_rows")
    )
    non_null_counts = versions.agg(*(F.count(name).alias(name) for name in columns))
    # Safe to broadcast: there is only one row per column.
    totals = F.broadcast(
        non_null_counts.unpivot([], list(columns), "column_name", "column_rows")
    )
    is_hot_key = F.col("approx_rows") * 100 >= F.col("column_rows") * percent
    return counts.join(totals, "column_name").where(is_hot_key)
