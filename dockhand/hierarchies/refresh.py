"""Incremental refresh of a stored closure table, traversing only the changed subtrees.

A closure table has `(node, distance, ancestor)` rows for the nodes that reach a root, each of which
is its own ancestor at distance 0. It is bucketed by node range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhand.operators.chains import (
    ORPHAN,
    ROOT,
    explode_ancestors,
    follow_links,
    follow_to_roots,
)
from dockhand.operators.joins import lookup, semi_join, anti_join
from dockhand.runtime import materialize
from dockhand.sources.stored import BucketedTable

CLOSURE_SCHEMA = "node bigint, distance int, ancestor bigint"


def build_closure(node_links: DataFrame) -> DataFrame:
    chains = follow_to_roots(node_links)
    return explode_ancestors(chains.where(F.col("ending") == ROOT))


def store_closure(table: BucketedTable, node_links: DataFrame) -> None:
    """Write the closure of `node_links` to a new table keyed by `node`."""
    table.add(build_closure(node_links))


def refresh_closure(table: BucketedTable, node_links: DataFrame) -> DataFrame:
    """Update the stored closure to match `node_links` and return the changed pairs.

    The result has `node`, `ancestor`, `change` (`added`, `removed` or `moved`), `old_distance` and
    `new_distance`. Handles inserted and deleted nodes, and nodes that entered or left a cycle.
    Only buckets containing a changed pair are rewritten.
    """
    stored = table.read(if_missing=CLOSURE_SCHEMA)
    affected_nodes = materialize(_find_affected_nodes(stored, node_links))
    unaffected_closure = anti_join(stored, "node", affected_nodes, "node")
    affected_links = materialize(semi_join(node_links, "node", affected_nodes, "node"))
    rebuilt_closure = materialize(
        _rebuild_affected_closure(affected_links, unaffected_closure)
    )

    affected_closure = semi_join(stored, "node", affected_nodes, "node")
    before = affected_closure.withColumnRenamed("distance", "old_distance")
    after = rebuilt_closure.withColumnRenamed("distance", "new_distance")
    old = F.col("old_distance")
    new = F.col("new_distance")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("moved")
    )
    changes = materialize(
        before.join(after, ["node", "ancestor"], "full")
        .where(~old.eqNullSafe(new))
        .select("node", "ancestor", change_type.alias("change"), old, new)
    )
    if buckets := table.buckets_of(changes):
        unchanged = table.read_buckets(buckets, stored.schema).join(
            changes, ["node", "ancestor"], "anti"
        )
        upserts = changes.select("node", "ancestor", new.alias("distance")).dropna()
        table.replace_buckets(
            buckets, unchanged.unionByName(upserts).select(*stored.columns)
        )
    return changes


def _find_affected_nodes(stored: DataFrame, node_links: DataFrame) -> DataFrame:
    """Find nodes missing from the closure, plus reparented or deleted nodes and their subtrees."""
    stored_links = (
        stored.where(F.col("distance") <= 1)
        .groupBy("node")
        .agg(F.max(F.when(F.col("distance") == 1, F.col("ancestor"))).alias("parent"))
    )
    old = stored_links.select("node", F.struct("parent").alias("old"))
    new = node_links.select("node", F.struct("parent").alias("new"))
    changed_links = old.join(new, "node", "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    changed_nodes = materialize(changed_links.select("node"))
    descendants = lookup(stored, "ancestor", changed_nodes, "node", {}, required=True)
    return changed_nodes.union(descendants.select("node")).distinct()


def _rebuild_affected_closure(
    affected_links: DataFrame, unaffected_closure: DataFrame
) -> DataFrame:
    """Rebuild the closure of the affected nodes, reusing the rows of their unaffected ancestors."""
    chains = follow_links(affected_links, with_lineage=True)
    boundary_ancestors = lookup(
        affected_links,
        "parent",
        unaffected_closure,
        "node",
        {"beyond": "ancestor", "steps": F.col("distance") + 1},
        required=True,
    )
    partial_chains = chains.where(F.col("ending") == ORPHAN)
    extended_chains = lookup(
        partial_chains,
        "top",
        boundary_ancestors,
        "node",
        {"beyond": "beyond", "steps": "steps"},
        required=True,
    )
    rooted_chains = chains.where(F.col("ending") == ROOT)
    reconnected_chains = extended_chains.where(F.col("steps") == 1).select(
        *chains.columns
    )
    return explode_ancestors(rooted_chains.union(reconnected_chains)).union(
        extended_chains.select("node", F.col("depth") + F.col("steps"), "beyond")
    )
