"""Parent-child hierarchy traversal at any depth, with orphan and cycle handling.

Links are a `(node, parent)` table with one row per node. Traversal uses pointer jumping: each node
tracks its path so far and extends it with the path of the next ancestor. The maximum path length
grows fivefold per pass, so 20 levels take two passes and a million levels take nine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhand.functions.columns import ColumnOrName, column
from dockhand.operators.joins import lookup, semi_join
from dockhand.operators.projection import union_all
from dockhand.runtime import materialize, materialize_with_metrics

# How a chain terminates: at a node with no parent, at one whose parent is missing, or never.
ROOT, ORPHAN, CYCLE = "root", "orphan", "cycle"

JUMPS_PER_PASS = 4

# The path length covered by three passes, which exceeds the depth of any typical hierarchy.
SEGMENT_LENGTH = (JUMPS_PER_PASS + 1) ** 3


def select_parent_links(
    df: DataFrame, node: ColumnOrName, parent: ColumnOrName
) -> DataFrame:
    return df.select(column(node).alias("node"), column(parent).alias("parent"))


def follow_links(node_links: DataFrame, *, with_lineage: bool = False) -> DataFrame:
    """Return one row per `node` with its chain's `ending`, the chain's `top` node and its `depth`.

    `with_lineage` adds `lineage`, an array of the node and its ancestors, nearest first. When the
    ending is CYCLE, `top`, `depth` and `lineage` are null.

    The links are read several times, so `materialize` them if they are expensive to compute.
    """
    paths, _ = _traverse_links(node_links, with_lineage)
    return _walks_to_chains(paths)


def follow_to_roots(node_links: DataFrame) -> DataFrame:
    """Like `follow_links`, but populate `lineage` only for chains that end at a ROOT.

    Total lineage size is quadratic in chain length, so if any chain is long, orphans and cycles
    are first identified without lineage and excluded from the lineage computation.
    """
    is_rooted = F.col("ending") == ROOT
    segments, truncated_count = build_initial_segments(node_links)
    if not truncated_count:
        return _walks_to_chains(segments).withColumn(
            "lineage", F.when(is_rooted, F.col("lineage"))
        )
    chains = follow_links(node_links)
    rooted = materialize(semi_join(node_links, "node", chains.where(is_rooted), "node"))
    return follow_links(rooted, with_lineage=True).unionByName(
        chains.where(~is_rooted), True
    )


def build_initial_segments(
    node_links: DataFrame, *, through_cycles: bool = False
) -> tuple[DataFrame, int]:
    """Return each chain's first SEGMENT_LENGTH nodes and a bound on the truncated chain count.

    Rows are as in `follow_links` with lineage. A truncated chain has a null `ending`, and `above`
    is its next node. Cycles never terminate and do not count as truncated unless `through_cycles`
    is set, in which case they are followed until a node would repeat and then end as CYCLE.
    """
    return _traverse_links(
        node_links,
        with_lineage=True,
        through_cycles=through_cycles,
        stop_at=SEGMENT_LENGTH,
    )


def explode_ancestors(chains: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode `lineage` into one row per node and `ancestor`; the node itself has `distance` 0."""
    return chains.select(
        "node", *extra_cols, F.posexplode("lineage").alias("distance", "ancestor")
    )


def break_cycles(node_links: DataFrame, chains: DataFrame) -> DataFrame:
    """Make every cycle member a root and add `cycle`, the smallest node in its cycle.

    `chains` is the output of `follow_links`. Each chain then ends at its first cycle member.
    """
    cyclic_chains = chains.where(F.col("ending") == CYCLE)
    cyclic_links = materialize(
        lookup(node_links, "node", cyclic_chains, "node", {}, required=True)
    )
    marked = lookup(
        node_links,
        "node",
        _find_cycle_members(cyclic_links),
        "node",
        {"cycle": "cycle"},
    )
    return materialize(
        marked.withColumn("parent", F.when(F.isnull("cycle"), F.col("parent")))
    )


def _walks_to_chains(paths: DataFrame) -> DataFrame:
    has_ended = F.col("ending").isNotNull()
    result_cols = (
        name for name in ("top", "depth", "lineage") if name in paths.columns
    )
    return paths.select(
        "node",
        F.coalesce("ending", F.lit(CYCLE)).alias("ending"),
        *(F.when(has_ended, F.col(name)).alias(name) for name in result_cols),
    )


def _find_cycle_members(cyclic_links: DataFrame) -> DataFrame:
    """Return each `node` on a cycle and `cycle`, the smallest node in that cycle.

    The input holds the links of non-terminating chains. After at least as many steps as there are
    nodes, every path has entered a cycle, and a path that started on one has visited all of it.
    Nodes that no path points to are pruned after each pass.
    """
    paths = cyclic_links.withColumn("cycle", F.col("node"))
    max_length = 1
    while True:
        known_paths = paths
        for _ in range(JUMPS_PER_PASS):
            joined = lookup(
                paths,
                "parent",
                known_paths,
                "node",
                {"next": "parent", "least": "cycle"},
            )
            paths = joined.select(
                "node",
                F.col("next").alias("parent"),
                F.least("cycle", "least").alias("cycle"),
            )
        max_length *= JUMPS_PER_PASS + 1
        paths, metrics = materialize_with_metrics(paths, nodes=F.count("*"))
        paths = semi_join(paths, "node", paths, "parent")
        if max_length >= metrics["nodes"]:
            return paths.select("node", "cycle")
        paths = materialize(paths)


def _traverse_links(
    node_links: DataFrame,
    with_lineage: bool,
    through_cycles: bool = False,
    stop_at: int | None = None,
) -> tuple[DataFrame, int]:
    """Return the paths and, if `stop_at` truncated any, the number still active (otherwise 0)."""
    is_active = F.col("ending").isNull()
    # An orphan's chain length is its node count plus one, for the lookup of the missing parent.
    length = F.col("depth") + F.when(F.col("ending") == ORPHAN, 2).when(~is_active, 1)

    active_paths = known_paths = _start(node_links, with_lineage)
    finished_paths, max_length = [], 1
    while True:
        for _ in range(JUMPS_PER_PASS):
            active_paths = _pointer_jump(active_paths, known_paths, through_cycles)
        max_length *= JUMPS_PER_PASS + 1
        extended_paths, metrics = materialize_with_metrics(
            active_paths, open=F.count_if(is_active), longest=F.max(length)
        )
        known_paths = union_all([*finished_paths, extended_paths])
        if with_lineage and max_length >= SEGMENT_LENGTH:
            # Force a sort-merge join: long lineages compress so well Spark would broadcast them.
            known_paths = known_paths.hint("merge")
        finished_paths.append(extended_paths.where(~is_active))
        active_paths = extended_paths.where(is_active)
        # A terminating chain longer than max_length contains one of exactly that length. If there
        # is none, the remaining active paths never terminate.
        if not metrics["open"] or (
            metrics["longest"] != max_length and not through_cycles
        ):
            return known_paths, 0
        if max_length == stop_at:
            return known_paths, metrics["open"]


def _start(node_links: DataFrame, with_lineage: bool) -> DataFrame:
    paths = node_links.select(
        "node",
        F.when(F.col("parent").isNull(), ROOT).alias("ending"),
        F.col("node").alias("top"),
        F.lit(0).alias("depth"),
        F.col("parent").alias("above"),
    )
    return paths.withColumn("lineage", F.array("node")) if with_lineage else paths


def _pointer_jump(
    paths: DataFrame, known_paths: DataFrame, through_cycles: bool
) -> DataFrame:
    """Extend each active path with the known path of its `top` node's parent."""
    next_paths = known_paths.toDF(*(f"onward_{name}" for name in known_paths.columns))
    is_active = F.col("ending").isNull()
    # Finished paths use their own id as a no-op join key; null keys would skew them into one task.
    join_key = F.when(is_active, F.col("above")).otherwise(F.col("node"))
    joined = paths.join(
        next_paths, (join_key == F.col("onward_node")) & is_active, "left"
    )

    endings = [F.col("ending"), F.when(F.col("onward_node").isNull(), ORPHAN)]
    updated_cols = {
        "top": F.coalesce("onward_top", "top"),
        "depth": F.coalesce(F.col("depth") + 1 + F.col("onward_depth"), "depth"),
        "above": F.col("onward_above"),
    }
    if "lineage" in known_paths.columns:
        lineage = F.concat("lineage", "onward_lineage")
        if through_cycles:
            endings.append(F.when(F.arrays_overlap("lineage", "onward_lineage"), CYCLE))
            lineage = F.array_distinct(lineage)
        updated_cols["lineage"] = F.coalesce(lineage, "lineage")
    updated_cols["ending"] = F.coalesce(*endings, "onward_ending")
    return joined.select(
        "node", *(value.alias(name) for name, value in updated_cols.items())
    )
