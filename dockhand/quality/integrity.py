"""Integrity checks for rows that a load would drop or leave with unresolved foreign keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.columns import first_matching_case, total
from dockhand.operators.filters import LAST_MODIFIED_COLUMN, modified_since
from dockhand.operators.joins import lookup
from dockhand.operators.projection import union_all
from dockhand.plans.purchasing import ITEM_OWNER, join_items_to_subsidiary
from dockhand.runtime import create_small_dataframe
from dockhand.sources.tables import Source, open_source, get_setup_list


class ForeignKey(NamedTuple):
    table: str
    column: str
    target_table: str
    target_column: str

    @property
    def target(self) -> tuple[str, str]:
        return self.target_table, self.target_column


FOREIGN_KEYS = (
    ForeignKey("transaction_versions", "entity_id", "vendor_master", "vendor_id"),
    ForeignKey("transaction_versions", "created_by_id", "employees", "employee_id"),
    ForeignKey("transaction_versions", "location_id", "locations", "location_id"),
    ForeignKey(
        "transaction_versions",
        "created_from_id",
        "transaction_versions",
        "transaction_id",
    ),
    ForeignKey("employees", "supervisor_id", "employees", "employee_id"),
    ForeignKey("employees", "subsidiary_id", "subsidiaries", "subsidiary_id"),
    ForeignKey("vendor_master", "subsidiary", "subsidiaries", "subsidiary_id"),
    ForeignKey("item_master", "vendor_id", "vendor_master", "vendor_id"),
    ForeignKey("item_subsidiary_map", "item_id", "item_master", "item_id"),
    ForeignKey("item_subsidiary_map", "subsidiary_id", "subsidiaries", "subsidiary_id"),
)


def dangling_key_report(
    spark: SparkSession, source: Source, relations: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count the rows with null foreign keys and with dangling foreign keys for each relation.

    All of a table's foreign keys are counted in one scan, and only distinct values are joined.
    Relations and targets are encoded as integers to keep the shuffled rows narrow.
    """
    tables = open_source(spark, source)
    targets = sorted({relation.target for relation in relations})

    def unpivot_foreign_keys(table: str) -> DataFrame:
        key_structs = (
            F.struct(
                F.lit(relation_id).alias("number"),
                F.lit(targets.index(relation.target)).alias("target"),
                F.col(relation.column).alias("key"),
            )
            for relation_id, relation in enumerate(relations)
            if relation.table == table
        )
        return tables[table].select(F.inline(F.array(*key_structs)))

    child_tables = sorted({relation.table for relation in relations})
    key_counts = (
        union_all(map(unpivot_foreign_keys, child_tables))
        .groupBy("number", "target", "key")
        .count()
    )
    target_keys = union_all(
        tables[table].select(F.lit(target_id).alias("target"), F.col(key).alias("key"))
        for target_id, (table, key) in enumerate(targets)
    )
    is_dangling = F.col("key").isNotNull() & F.col("exists").isNull()
    metrics = (
        key_counts.join(
            target_keys.distinct().withColumn("exists", F.lit(True)),
            ["target", "key"],
            "left",
        )
        .groupBy("number")
        .agg(
            F.sum("count").alias("total_rows"),
            total("count", where=F.col("key").isNull()).alias("null_rows"),
            total("count", where=is_dangling).alias("dangling_rows"),
            F.count_if(is_dangling).alias("dangling_keys"),
        )
    )
    relation_names = enumerate(
        f"{relation.table}.{relation.column}" for relation in relations
    )
    relations_df = create_small_dataframe(
        spark, relation_names, "number int, relation string"
    )
    return relations_df.join(metrics, "number", "left").drop("number").fillna(0)


def dimension_dropped_rows(
    spark: SparkSession, source: Source, subsidiary: str = ITEM_OWNER
) -> DataFrame:
    """Return vendors, employees and items excluded from extracts, each with its first reason."""
    tables = open_source(spark, source)

    def add_match_flag(
        rows: DataFrame, key: str, lookup_df: DataFrame, flag: str
    ) -> DataFrame:
        return lookup(rows, key, lookup_df, key, {flag: F.lit(True)}).fillna(
            {flag: False}
        )

    employees = add_match_flag(
        tables["employees"], "subsidiary_id", tables["subsidiaries"], "employed"
    )
    item_master = tables["item_master"]
    tax_item_ids = get_setup_list(tables, "TAX_ITEMS").select("item_id").distinct()
    in_scope_ids = (
        join_items_to_subsidiary(tables, item_master, subsidiary)
        .select("item_id")
        .distinct()
    )
    items = add_match_flag(
        add_match_flag(item_master, "item_id", tax_item_ids, "tax"),
        "item_id",
        in_scope_ids,
        "own",
    )
    return union_all(
        [
            _select_dropped_rows(tables["vendor_master"], "VENDORS", "vendor_id"),
            _select_dropped_rows(
                employees, "EMPLOYEES", "employee_id", no_subsidiary=~F.col("employed")
            ),
            _select_dropped_rows(
                items,
                "ITEMS",
                "item_id",
                tax_item=F.col("tax"),
                out_of_scope=~F.col("own"),
            ),
        ]
    )


def _select_dropped_rows(
    rows: DataFrame, entity: str, key: str, **extra_reasons: Column
) -> DataFrame:
    reasons = {
        "no_modified_time": F.col(LAST_MODIFIED_COLUMN).isNull(),
        "before_bound": ~modified_since(),
    }
    return rows.select(
        F.lit(entity).alias("entity"),
        F.col(key).alias("record_id"),
        first_matching_case(reasons | extra_reasons).alias("reason"),
    ).dropna(subset=["reason"])
