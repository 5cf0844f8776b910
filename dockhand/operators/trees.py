"""Hierarchy rollups and ancestor searches that avoid building the full transitive closure.

Each operates on the first segment of every ancestor chain, which in a typical hierarchy is the
whole chain. For longer chains, linking each node to its ancestor one segment above gives a
hierarchy that is SEGMENT_LENGTH times shallower, and the operation is repeated on that.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockhand.functions.columns import total
from dockhand.operators.chains import (
    ROOT,
    SEGMENT_LENGTH,
    explode_ancestors,
    break_cycles,
    build_initial_segments,
    follow_links,
    select_parent_links,
)
from dockhand.operators.joins import lookup, lookup_roles
from dockhand.runtime import materialize


def roll_up(
    node_links: DataFrame,
    values_df: DataFrame,
    totals: Mapping[str, Callable[[str], Column]],
    own: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `totals` over each `node` that reaches a root and its descendants, grouped by `by`.

    `totals` maps each column to an aggregate function, which must also be able to merge its own
    partial results. Columns in `own`, which may include `depth`, exclude descendants and are 0 if
    the node has no values.
    """
    segments, num_long_chains = build_initial_segments(node_links)
    rooted_nodes = (follow_links(node_links) if num_long_chains else segments).where(
        F.col("ending") == ROOT
    )
    if num_long_chains:
        rooted_nodes = lookup(
            rooted_nodes, "node", segments, "node", {"lineage": "lineage"}
        )
    df = values_df.join(rooted_nodes, "node")
    while True:
        df = (
            explode_ancestors(df, *by, *own, *totals)
            .groupBy(F.col("ancestor").alias("node"), *by)
            .agg(
                *(
                    total(name, where=F.col("distance") == 0).alias(name)
                    for name in own
                ),
                *(agg_func(name).alias(name) for name, agg_func in totals.items()),
            )
        )
        if not num_long_chains:
            return df
        segments, num_long_chains = build_initial_segments(
            select_parent_links(segments, "node", "above")
        )
        df = lookup(df, "node", segments, "node", {"lineage": "lineage"})


def with_prefix_maxima(segments: DataFrame, scored_links: DataFrame) -> DataFrame:
    """Add `ladder`: the segment's links that set a new running maximum `score`, nearest first."""
    ancestor_links = lookup(
        explode_ancestors(segments),
        "ancestor",
        scored_links.dropna(subset=["score"]),
        "node",
        {"parent": "parent", "score": "score"},
        required=True,
    )
    window = Window.partitionBy("node").orderBy("distance")
    previous_max = F.max("score").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    link = F.struct("distance", F.col("ancestor").alias("node"), "parent", "score")
    prefix_maxima = (
        ancestor_links.withColumn("to_beat", previous_max)
        .where(F.col("to_beat").isNull() | (F.col("score") > F.col("to_beat")))
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(link)).alias("ladder"))
    )
    return materialize(segments.join(prefix_maxima, "node", "left"))


def first_link_meeting_threshold(threshold_col: str) -> Column:
    """Return the first `ladder` link (`distance`, `node`, `parent`) scoring at least the threshold."""
    return F.get(
        F.filter("ladder", lambda link: link["score"] >= F.col(threshold_col)), 0
    )


def with_first_link(
    df: DataFrame,
    start_col: str,
    threshold_col: str,
    scored_links: DataFrame,
    max_nodes: int | None = None,
) -> DataFrame:
    """Add `link`, like `first_link_meeting_threshold` but over the whole chain from `start_col`.

    `max_nodes` bounds the number of nodes in a chain, which terminates the search on long cycles.
    """
    segments, num_long_chains = build_initial_segments(
        scored_links, through_cycles=True
    )
    segments = with_prefix_maxima(segments, scored_links)
    max_nodes = min(
        max_nodes or num_long_chains + SEGMENT_LENGTH, num_long_chains + SEGMENT_LENGTH
    )
    segment_start = F.col(start_col)
    distance_offset = F.lit(0)
    if max_nodes > SEGMENT_LENGTH:
        max_score = F.array_max("ladder.score").alias("score")
        segment_links = segments.select(
            "node", F.col("above").alias("parent"), max_score
        )
        df = with_first_link(
            df, start_col, threshold_col, segment_links, max_nodes // SEGMENT_LENGTH + 1
        )
        segment_start = F.col("link.node")
        distance_offset = F.col("link.distance") * SEGMENT_LENGTH
    df = df.withColumns({"_begin": segment_start, "_skipped": distance_offset})
    return (
        lookup(df, "_begin", segments, "node", {"ladder": "ladder"})
        .withColumn("link", first_link_meeting_threshold(threshold_col))
        .withColumn(
            "link",
            F.col("link").withField("distance", F.expr("link.distance + _skipped")),
        )
        .drop("_begin", "_skipped", "ladder")
    )


def with_on_chain(
    df: DataFrame, start_col: str, target_col: str, node_links: DataFrame
) -> DataFrame:
    """Add `on_chain`: whether the chain from the `start_col` node contains the `target_col` node.

    This is true if the target is on the cycle that the chain leads into, or if it is the node
    reached by traversing up from the start to the target's depth.
    """
    acyclic_links = break_cycles(node_links, follow_links(node_links))
    node_positions = materialize(
        lookup(
            follow_links(acyclic_links),
            "top",
            acyclic_links,
            "node",
            {"cycle": "cycle"},
        )
    )
    position = F.struct("depth", "cycle")
    joined_df = lookup_roles(
        df, {"_low": start_col, "_high": target_col}, node_positions, "node", position
    )
    depth_diff = F.greatest(F.col("_low.depth") - F.col("_high.depth"), F.lit(0))
    traversal_df = joined_df.withColumns(
        {"_at": F.col(start_col), "_to_climb": depth_diff}
    )

    current_links = acyclic_links
    has_long_chains = True
    while has_long_chains:
        segments, has_long_chains = build_initial_segments(current_links)
        next_state = {
            "_at": F.get("_lineage", F.col("_to_climb") % SEGMENT_LENGTH),
            "_to_climb": F.floor(F.col("_to_climb") / SEGMENT_LENGTH).cast("int"),
        }
        traversal_df = lookup(
            traversal_df, "_at", segments, "node", {"_lineage": "lineage"}
        )
        traversal_df = traversal_df.withColumns(next_state).drop("_lineage")
        current_links = select_parent_links(segments, "node", "above")

    is_on_cycle = (F.col("_high.depth") == 0) & (
        F.col("_high.cycle") == F.col("_low.cycle")
    )
    is_on_chain = (is_on_cycle | (F.col("_at") == F.col(target_col))).eqNullSafe(True)
    return traversal_df.select(*df.columns, is_on_chain.alias("on_chain"))
