"""Ancestry and inherited attributes of items and documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.text import code_label
from dockhand.operators.chains import (
    CYCLE,
    ORPHAN,
    ROOT,
    explode_ancestors,
    follow_links,
    follow_to_roots,
    select_parent_links,
)
from dockhand.operators.joins import lookup
from dockhand.runtime import materialize
from dockhand.sources.documents import get_current_documents
from dockhand.sources.tables import Source, open_source, get_setup_list


def item_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each item that reaches a root with every proper ancestor, and include the root ID."""
    items = open_source(spark, source)["item_master"]
    chains = follow_to_roots(select_parent_links(items, "item_id", "parent_id"))
    closure = explode_ancestors(chains.where(F.col("ending") == ROOT), "top")
    return closure.where(F.col("distance") > 0).select(
        F.col("node").alias("item_id"),
        F.col("ancestor").alias("ancestor_id"),
        "distance",
        F.col("top").alias("root_id"),
    )


def item_inherited_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each item's expense account, falling back to the nearest ancestor that has one."""
    tables = open_source(spark, source)
    items = tables["item_master"]
    has_account = F.col("expense_account_id").isNotNull()
    # An item with an account acts as a root, so chains end at the nearest one.
    chains = follow_links(
        select_parent_links(items, "item_id", F.when(~has_account, F.col("parent_id")))
    )
    inherited_columns = {
        "source_item_id": "item_id",
        "expense_account_id": "expense_account_id",
    }
    item_accounts = lookup(
        chains, "top", items.where(has_account), "item_id", inherited_columns
    )
    accounts = get_setup_list(tables, "ACCOUNTS")
    label_columns = {"account_label": code_label("code", "full_name")}
    return lookup(
        item_accounts, "expense_account_id", accounts, "list_id", label_columns
    ).select(
        F.col("node").alias("item_id"),
        "source_item_id",
        F.when(has_account, F.col("depth")).alias("distance"),
        "expense_account_id",
        "account_label",
    )


def document_chain_origins(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each document back to its originating document, such as a requisition."""
    columns = ("transaction_id", "created_from_id", "transaction_type")
    documents = materialize(
        get_current_documents(open_source(spark, source)).select(*columns)
    )
    chains = follow_links(
        select_parent_links(documents, "transaction_id", "created_from_id")
    )

    chain_sizes = chains.dropna(subset=["top"]).groupBy("top").count()
    origins = lookup(
        chain_sizes, "top", documents, "transaction_id", {"type": "transaction_type"}
    )
    origin_columns = {"origin_type": "type", "chain_size": "count"}
    ending = F.col("ending")
    chain_end = (
        F.when(ending == ROOT, "complete")
        .when(ending == ORPHAN, "broken")
        .otherwise(CYCLE)
    )
    return lookup(chains, "top", materialize(origins), "top", origin_columns).select(
        F.col("node").alias("transaction_id"),
        F.col("top").alias("origin_id"),
        "origin_type",
        "depth",
        "chain_size",
        chain_end.alias("chain_end"),
    )
