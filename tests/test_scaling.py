"""Cluster-scale requirements: scan pruning, skew handling, and exact results after task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from dockhand.operators.joins import lookup, lookup_roles, semi_join, anti_join
from dockhand.operators.ordered import GROUP_ROWS_SETTING, OrderedGroups
from dockhand.plans.config import PAYABLES_CONFIG_PATH, load_entities_from_config
from dockhand.plans.entity import Attempt, Entity, EntityKind, Run, make_table_extract
from dockhand.plans.load import run_load
from dockhand.reports.payables import three_way_match
from dockhand.sources.documents import get_orders_modified_since
from dockhand.sources.tables import open_source
from dockhand.storage import StoragePath
from tests.support import parse_timestamp, to_sorted_rows

ROWS = 60_000


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with key 0 in half its rows, and lower Spark's size thresholds to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            GROUP_ROWS_SETTING: 1000,
        }
    )
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, ROWS, 1, 16).withColumn("key", key)


def largest_task_share(df, column: str) -> float:
    partition_ids = (
        df.select(F.spark_partition_id().alias("task"), column).toPandas().task
    )
    return partition_ids.value_counts().max() / ROWS


def test_modified_orders_match_between_small_and_large_table_plans(
    spark, awkward, configure
):
    tables = open_source(spark, awkward)
    small_df = get_orders_modified_since(tables, parse_timestamp("2025-01-01"))
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    large_df = get_orders_modified_since(tables, parse_timestamp("2025-01-01"))
    assert (
        not large_df.sameSemantics(small_df)
        and to_sorted_rows(large_df) == to_sorted_rows(small_df) != []
    )


def test_type_and_watermark_filters_are_pushed_down_to_wide_scan(
    spark, sample, plan_of
):
    plan = plan_of(
        get_orders_modified_since(
            open_source(spark, sample), parse_timestamp("2025-01-01")
        )
    )
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan)[0]
    assert "EqualTo(transaction_type,Purchase Order)" in pushed_filters
    assert "GreaterThanOrEqual(date_last_modified,2025-01-01" in pushed_filters
    assert "ReadSchema: struct<transaction_id:bigint,visible_at:timestamp_ntz>" in plan


def test_lower_bound_is_pushed_down_to_every_configured_bills_scan(
    spark, sample, warehouse, plan_of
):
    bills = load_entities_from_config(StoragePath(spark, PAYABLES_CONFIG_PATH))[-1]
    attempt = Attempt(
        bills,
        Run(1),
        open_source(spark, sample),
        warehouse,
        None,
        parse_timestamp("2025-01-01"),
    )
    scan_filters = re.findall(r"PushedFilters: (.*)", plan_of(bills.extract(attempt)))
    bounded_columns = {
        tuple(re.findall(r"GreaterThanOrEqual\((\w+),", filters))
        for filters in scan_filters
    }
    assert bounded_columns == {("date_last_modified",), ("visible_at",)}


def test_three_way_match_uses_one_pruned_scan_and_no_sort_or_join(
    spark, sample, plan_of
):
    plan = plan_of(three_way_match(spark, sample))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    scanned_columns = {field.partition(":")[0] for field in schema.split(",")}
    expected = {
        "transaction_id",
        "visible_at",
        "transaction_type",
        "created_from_id",
        "total_amount",
    }
    assert scanned_columns == expected
    assert "Sort" not in plan and "Join" not in plan


@pytest.mark.parametrize(
    "off", ["forceOptimizeSkewedJoin", "skewJoin.enabled", "enabled"]
)
@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_lookup_against_aggregate_splits_hot_key(skewed, configure, off, hot):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": -1})
    configure({f"spark.sql.adaptive.{off}": False})
    df = skewed.withColumn("key", F.expr(f"if(key = 0, {hot}, key)"))
    counts_df = df.groupBy("key").count()
    assert (
        largest_task_share(
            lookup(df, "key", counts_df, "key", {"size": "count"}), "size"
        )
        < 0.15
    )


def test_salted_joins_match_unsalted_joins(spark, skewed, plan_of):
    df = skewed.selectExpr(
        "id", "CASE id % 8 WHEN 2 THEN NULL WHEN 4 THEN -1 ELSE key END key"
    )
    lookup_df = (
        spark.range(0, ROWS, 3)
        .union(spark.sql("VALUES 0, NULL"))
        .selectExpr("int(id) number")
    )
    lookup_df = lookup_df.withColumn("name", F.hex("number"))
    condition = F.col("key") == F.col("number")
    salted_joins = {
        "left": lookup_roles(df, {"name": "key"}, lookup_df, "number", "name"),
        "inner": lookup(
            df, "key", lookup_df, "number", {"name": "name"}, required=True
        ),
        "semi": semi_join(df, "key", lookup_df, "number"),
        "anti": anti_join(df, "key", lookup_df, "number"),
    }
    for how, result in salted_joins.items():
        assert "_salt" in plan_of(result)
        assert to_sorted_rows(result) == to_sorted_rows(
            df.join(lookup_df, condition, how).drop("number")
        )
    assert "_salt" not in plan_of(
        lookup(df, "id", lookup_df, "number", {"name": "name"})
    )


def test_running_sum_splits_skewed_group(skewed):
    summed_df = OrderedGroups.of(skewed, ["key"], ["id"]).running_sum("sum", "id").rows
    assert largest_task_share(summed_df, "sum") < 0.15


def test_row_counts_and_watermarks_are_exact_after_task_retries(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    modified = F.expr("TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, id)")
    df = spark.range(0, ROWS, 1, 2).withColumn("modified", modified)
    source = {"rows": df.mapInArrow(fail_first_attempt, df.schema)}
    entity = Entity(
        "ROWS", EntityKind.FACT, make_table_extract("rows"), mark_column="modified"
    )

    (outcome,) = run_load(warehouse, source, [entity], Run(1)).outcomes

    assert (outcome.batch.rows, outcome.mark) == (
        ROWS,
        parse_timestamp("2025-01-01 16:39:59"),
    )
    assert warehouse.staging("ROWS").read().count() == ROWS
