"""Hierarchy bridge tables: one row per node-ancestor pair, so reports can roll up with a join.

A bridge contains only nodes connected to a root. Nodes whose parent chain ends in an orphan or a
cycle are written to a separate table.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.text import person_name
from dockhand.operators.chains import (
    ROOT,
    explode_ancestors,
    follow_links,
    follow_to_roots,
    select_parent_links,
)
from dockhand.operators.filters import is_root
from dockhand.operators.joins import lookup, with_parent
from dockhand.operators.projection import union_all
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import run_concurrently, build_ddl
from dockhand.sources.tables import Source, open_source
from dockhand.storage import Location


@dataclass(frozen=True)
class Hierarchy:
    """Configuration for flattening a hierarchy.

    `own` and `above` map output string columns to source columns of the node and its ancestor,
    respectively. On the row that pairs a node with itself, `self_row` can override an ancestor
    column with one of the `own` columns. `root_level` is the level of roots in the levels table.
    """

    name: str
    key: str
    parent_key: str
    own: Mapping[str, str]
    above: Mapping[str, str]
    self_row: Mapping[str, str] = field(default_factory=dict)
    root_level: int | None = None

    def schema(self, *counters: str) -> str:
        """Return the DDL schema: node columns, ancestor columns, then int columns such as level."""
        node_fields = {self.key: "bigint"} | dict.fromkeys(self.own, "string")
        ancestor_fields = {self.parent_key: "bigint"} | dict.fromkeys(
            self.above, "string"
        )
        return build_ddl(node_fields | ancestor_fields | dict.fromkeys(counters, "int"))


EMPLOYEES = Hierarchy(
    "employee",
    "employee_id",
    "supervisor_id",
    own={"employee_name": "full_name", "employee_job_title": "jobtitle"},
    above={"supervisor_name": "full_name", "supervisor_job_title": "jobtitle"},
    root_level=0,
)
LOCATIONS = Hierarchy(
    "location",
    "location_id",
    "parent_id",
    own={"location": "name", "address": "address"},
    above={"parent_location": "name", "parent_loc_address": "address"},
)
SUBSIDIARIES = Hierarchy(
    "subsidiary",
    "subsidiary_id",
    "parent_id",
    own={"full_name": "full_name"},
    above={"parent_full_name": "name"},
    self_row={"parent_full_name": "full_name"},
)
LEGACY_EMPLOYEES = Hierarchy(
    "employee_legacy",
    "employee_id",
    "supervisor_id",
    own={"name": "name"},
    above={},
    root_level=0,
)


def build_edge_rows(nodes: DataFrame, tree: Hierarchy) -> DataFrame:
    """Join each node to its direct parent's attributes."""
    edges = with_parent(nodes, tree.key, tree.parent_key, tree.above)
    node_columns = (F.col(source).alias(name) for name, source in tree.own.items())
    return edges.select(tree.key, *node_columns, tree.parent_key, *tree.above)


def build_level_rows(edges: DataFrame, chains: DataFrame, tree: Hierarchy) -> DataFrame:
    """Return the edges of nodes connected to a root, with each node's depth as `level`.

    Roots are unioned in without the parent columns, so those columns are null.
    """
    roots = edges.where(is_root(tree.parent_key))
    roots = roots.select(tree.key, *tree.own, F.lit(tree.root_level).alias("level"))
    descendant_chains = chains.where((F.col("ending") == ROOT) & (F.col("depth") > 0))
    descendants = lookup(
        edges, tree.key, descendant_chains, "node", {"level": "depth"}, required=True
    )
    return union_all([descendants, roots])


def build_bridge_rows(
    nodes: DataFrame, chains: DataFrame, tree: Hierarchy
) -> DataFrame:
    """Pair each node connected to a root with itself at level 0 and its k-th ancestor at level k.

    The traversal carries only ids. Node attributes are joined before exploding the ancestors.
    """
    rooted_nodes = lookup(
        chains.where(F.col("ending") == ROOT), "node", nodes, tree.key, tree.own
    )
    pairs = explode_ancestors(rooted_nodes, "depth", *tree.own)
    pairs = lookup(pairs, "ancestor", nodes, tree.key, tree.above)
    is_self = F.col("distance") == 0
    for ancestor_column, node_column in tree.self_row.items():
        pairs = pairs.withColumn(
            ancestor_column,
            F.when(is_self, F.col(node_column)).otherwise(F.col(ancestor_column)),
        )
    return pairs.select(
        F.col("node").alias(tree.key),
        *tree.own,
        F.col("ancestor").alias(tree.parent_key),
        *tree.above,
        F.col("distance").alias("level"),
        F.when(~is_self, _q_level()).alias("q_level"),
    )


def build_bridge(warehouse: Warehouse, nodes: DataFrame, tree: Hierarchy) -> DataFrame:
    """Recreate `<name>_edges`, `_levels`, `_left_out` and `_bridge`; return the bridge table."""
    chains = _build_validated_chains(nodes, tree, with_lineage=True)
    unrooted_nodes = chains.where(F.col("ending") != ROOT).select(
        F.col("node").alias(tree.key), F.col("ending").alias("chain_ends_in")
    )
    bridge = build_bridge_rows(nodes, chains, tree)
    write_tasks = [
        partial(_recreate_table, warehouse, tree, "bridge", bridge, "level", "q_level"),
        partial(_recreate_edges_and_levels, warehouse, nodes, chains, tree),
        partial(warehouse.table(f"{tree.name}_left_out").recreate, unrooted_nodes),
    ]
    return run_concurrently(warehouse.spark, write_tasks)[0]


def build_levels(warehouse: Warehouse, nodes: DataFrame, tree: Hierarchy) -> DataFrame:
    """Recreate `<name>_edges` and `<name>_levels`; return the levels table."""
    chains = _build_validated_chains(nodes, tree, with_lineage=False)
    return _recreate_edges_and_levels(warehouse, nodes, chains, tree)


def employee_bridge(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Build the bridge from employees to direct and indirect managers, with names and titles."""
    employees = open_source(spark, source)["employees"]
    return build_bridge(Warehouse(spark, target), employees, EMPLOYEES)


def location_bridge(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Build the bridge from locations to all their ancestors, with names and addresses."""
    locations = open_source(spark, source)["locations"]
    return build_bridge(Warehouse(spark, target), locations, LOCATIONS)


def subsidiary_bridge(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Build the bridge from subsidiaries to all their ancestors, using ancestors' short names."""
    subsidiaries = open_source(spark, source)["subsidiaries"]
    return build_bridge(Warehouse(spark, target), subsidiaries, SUBSIDIARIES)


def location_levels(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Build the table of each location's depth and direct parent. A root's level is null."""
    locations = open_source(spark, source)["locations"]
    return build_levels(Warehouse(spark, target), locations, LOCATIONS)


def employee_levels(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Build the table of each employee's depth and direct supervisor. A root's level is 0."""
    employees = open_source(spark, source)["employees"]
    return build_levels(Warehouse(spark, target), employees, EMPLOYEES)


def subsidiary_levels(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Build the table of each subsidiary's depth and direct parent. A root's level is null."""
    subsidiaries = open_source(spark, source)["subsidiaries"]
    return build_levels(Warehouse(spark, target), subsidiaries, SUBSIDIARIES)


def employee_bridge_legacy(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Build the employee bridge in the format expected by legacy reports.

    Supervisor id 0 also marks a root, only roots have a space between first and last name, and
    level 0 rows reference the direct supervisor instead of the employee.
    """
    warehouse = Warehouse(spark, target)
    tree = LEGACY_EMPLOYEES
    is_root_node = is_root("supervisor_id", zero_is_root=True)
    spaced_name, unspaced_name = (
        person_name("firstname", "lastname", sep) for sep in (" ", "")
    )
    nodes = open_source(spark, source)["employees"].select(
        "employee_id",
        F.when(is_root_node, spaced_name).otherwise(unspaced_name).alias("name"),
        F.when(~is_root_node, F.col("supervisor_id")).alias("supervisor_id"),
    )
    rooted_nodes = _build_validated_chains(nodes, tree, with_lineage=True).where(
        F.col("ending") == ROOT
    )
    node_columns = {
        "name": "name",
        "supervisor_id": F.coalesce("supervisor_id", F.lit(0)),
    }
    rooted_nodes = lookup(rooted_nodes, "node", nodes, "employee_id", node_columns)

    employee_id = F.col("node").alias("employee_id")
    is_self = F.col("distance") == 0
    levels = rooted_nodes.select(
        employee_id, *node_columns, F.col("depth").alias("level")
    )
    bridge = explode_ancestors(rooted_nodes, "depth", *node_columns).select(
        employee_id,
        "name",
        F.when(is_self, F.col("supervisor_id"))
        .otherwise(F.col("ancestor"))
        .alias("supervisor_id"),
        F.col("distance").alias("level"),
        F.when(is_self, 0).otherwise(_q_level()).alias("q_level"),
    )
    write_tasks = [
        partial(_recreate_table, warehouse, tree, "bridge", bridge, "level", "q_level"),
        partial(_recreate_table, warehouse, tree, "levels", levels, "level"),
    ]
    return run_concurrently(spark, write_tasks)[0]


def validate_unique_ids(nodes: DataFrame, key: str) -> None:
    """Reject duplicate ids, which fan out descendant rows, and null ids, which cannot be joined."""
    counts = nodes.groupBy(key).count()
    violation = counts.where((F.col("count") > 1) | F.col(key).isNull()).first()
    if violation:
        raise ValueError(
            f"Every node needs its own {key}, but {violation[1]} have {violation[0]}"
        )


def _q_level() -> Column:
    """Return the node's depth, or 0 for a root's children, as downstream consumers expect."""
    return F.when(F.col("depth") > 1, F.col("depth")).otherwise(0)


def _build_validated_chains(
    nodes: DataFrame, tree: Hierarchy, with_lineage: bool
) -> DataFrame:
    validate_unique_ids(nodes, tree.key)
    traverse = follow_to_roots if with_lineage else follow_links
    return traverse(select_parent_links(nodes, tree.key, tree.parent_key))


def _recreate_table(
    warehouse: Warehouse, tree: Hierarchy, suffix: str, rows: DataFrame, *counters: str
) -> DataFrame:
    return warehouse.table(f"{tree.name}_{suffix}").recreate(
        rows, tree.schema(*counters)
    )


def _recreate_edges_and_levels(
    warehouse: Warehouse, nodes: DataFrame, chains: DataFrame, tree: Hierarchy
) -> DataFrame:
    edges = _recreate_table(warehouse, tree, "edges", build_edge_rows(nodes, tree))
    return _recreate_table(
        warehouse, tree, "levels", build_level_rows(edges, chains, tree), "level"
    )
