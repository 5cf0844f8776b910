"""Structure reports and integrity checks for the source hierarchies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockhand.hierarchies.refresh import build_closure
from dockhand.operators.chains import (
    CYCLE,
    ORPHAN,
    ROOT,
    break_cycles,
    follow_links,
    select_parent_links,
)
from dockhand.operators.joins import lookup
from dockhand.operators.projection import union_all
from dockhand.sources.tables import Source, Tables, open_source, get_setup_list

UNREACHABLE_LEVEL = -1

_LINK_BUILDERS = {
    "employees": lambda tables: select_parent_links(
        tables["employees"], "employee_id", "supervisor_id"
    ),
    "locations": lambda tables: select_parent_links(
        tables["locations"], "location_id", "parent_id"
    ),
    "items": lambda tables: select_parent_links(
        tables["item_master"], "item_id", "parent_id"
    ),
    "subsidiaries": lambda tables: select_parent_links(
        tables["subsidiaries"], "subsidiary_id", "parent_id"
    ),
    "classes": lambda tables: select_parent_links(
        get_setup_list(tables, "CLASSES"), "list_id", "parent_id"
    ),
}


def hierarchy_levels(
    spark: SparkSession,
    source: Source,
    hierarchies: Sequence[str] = tuple(_LINK_BUILDERS),
) -> DataFrame:
    """Return the level and root of every node that reaches a root, across the given hierarchies."""
    chains = follow_links(_union_hierarchies(open_source(spark, source), hierarchies))
    return chains.where(F.col("ending") == ROOT).select(
        "node.hierarchy",
        F.col("node.id").alias("node_id"),
        F.col("depth").alias("level"),
        F.col("top.id").alias("root_id"),
    )


def hierarchy_closure(
    spark: SparkSession,
    source: Source,
    hierarchies: Sequence[str] = tuple(_LINK_BUILDERS),
) -> DataFrame:
    """Return each hierarchy's transitive closure, excluding self-pairs and nodes without a root."""
    closure = build_closure(_union_hierarchies(open_source(spark, source), hierarchies))
    return closure.where(F.col("distance") > 0).select(
        "node.hierarchy",
        F.col("node.id").alias("node_id"),
        F.col("ancestor.id").alias("ancestor_id"),
        "distance",
    )


def hierarchy_level_counts(
    spark: SparkSession,
    source: Source,
    hierarchies: Sequence[str] = tuple(_LINK_BUILDERS),
) -> DataFrame:
    """Count nodes and leaves per hierarchy and level. Nodes without a root are at level -1."""
    node_links = _union_hierarchies(open_source(spark, source), hierarchies)
    parents = node_links.select("parent").distinct()
    nodes = lookup(
        follow_links(node_links), "node", parents, "parent", {"is_parent": F.lit(True)}
    )
    level = F.when(F.col("ending") == ROOT, F.col("depth")).otherwise(UNREACHABLE_LEVEL)
    level_counts = nodes.groupBy("node.hierarchy", level.alias("level")).agg(
        F.count("*").alias("nodes"),
        F.count_if(F.col("is_parent").isNull()).alias("leaves"),
    )
    return level_counts.withColumn(
        "max_depth", F.max("level").over(Window.partitionBy("hierarchy"))
    )


def hierarchy_unreachable_nodes(
    spark: SparkSession,
    source: Source,
    hierarchies: Sequence[str] = ("employees", "locations", "items"),
) -> DataFrame:
    """Report nodes excluded from bridges, with the responsible orphan or cycle and its distance."""
    node_links = _union_hierarchies(open_source(spark, source), hierarchies)
    return find_unreachable_nodes(node_links).select(
        "node.hierarchy",
        F.col("node.id").alias("node_id"),
        "reason",
        F.col("cause.id").alias("cause_id"),
        "distance",
    )


def find_unreachable_nodes(node_links: DataFrame) -> DataFrame:
    """Return `node`, `reason`, `cause` and `distance` for nodes with no path to a root.

    The cause is the orphan at the top of the chain, or the smallest node ID in the cycle it enters.
    """
    chains = follow_links(node_links)
    orphaned = chains.where(F.col("ending") == ORPHAN).withColumn("cause", F.col("top"))

    cycle_chains = chains.where(F.col("ending") == CYCLE)
    acyclic_links = break_cycles(
        lookup(node_links, "node", cycle_chains, "node", {}, required=True), chains
    )
    cyclic = lookup(
        follow_links(acyclic_links), "top", acyclic_links, "node", {"cause": "cycle"}
    )

    reason_prefix = F.when(F.col("depth") > 0, "below_").otherwise("")
    return union_all(
        df.select(
            "node",
            F.concat(reason_prefix, F.lit(reason)).alias("reason"),
            "cause",
            F.col("depth").alias("distance"),
        )
        for reason, df in ((ORPHAN, orphaned), (CYCLE, cyclic))
    )


def _union_hierarchies(tables: Tables, hierarchies: Sequence[str]) -> DataFrame:
    """Union the links of several hierarchies so that a single traversal covers all of them."""

    def qualify_node_id(hierarchy: str, id_column: str) -> Column:
        node = F.struct(
            F.lit(hierarchy).alias("hierarchy"), F.col(id_column).alias("id")
        )
        return F.when(F.col(id_column).isNotNull(), node)

    return union_all(
        select_parent_links(
            _LINK_BUILDERS[name](tables),
            qualify_node_id(name, "node"),
            qualify_node_id(name, "parent"),
        )
        for name in hierarchies
    )
