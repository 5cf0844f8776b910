"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhand.operators.chains import follow_links, select_parent_links
from dockhand.operators.joins import lookup, lookup_roles
from dockhand.runtime import materialize, materialize_with_metrics


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each `node` linked to another, with `component`, the smallest node in its component.

    Each node is attached to its smallest neighbour, and the resulting trees are contracted to their
    roots. A component's node count at least halves every two passes, regardless of its diameter.
    """
    edges, edge_count = _canonicalize_edges(edges, src_col, dst_col)
    components = None
    while components is None or edge_count:
        roots = _find_tree_roots(edges)
        if components is None:
            components = roots.select("node", F.col("top").alias("component"))
        else:
            merged = lookup(components, "component", roots, "node", {"top": "top"})
            components = merged.select(
                "node", F.coalesce("top", "component").alias("component")
            )
        endpoints = {"high_root": "high", "low_root": "low"}
        contracted_edges = lookup_roles(edges, endpoints, roots, "node", "top")
        edges, edge_count = _canonicalize_edges(contracted_edges, *endpoints)
    return components


def _canonicalize_edges(
    edges: DataFrame, src_col: str, dst_col: str
) -> tuple[DataFrame, int]:
    """Return the deduplicated `(high, low)` edges, excluding self-loops, and their count."""
    ordered = edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    distinct_edges, metrics = materialize_with_metrics(
        ordered.distinct(), edges=F.count("*")
    )
    return distinct_edges, metrics["edges"]


def _find_tree_roots(edges: DataFrame) -> DataFrame:
    candidates = select_parent_links(edges, "high", "low").union(
        select_parent_links(edges, "low", F.lit(None))
    )
    parent_links = candidates.groupBy("node").agg(F.min("parent").alias("parent"))
    return follow_links(materialize(parent_links))
