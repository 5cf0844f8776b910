"""Bridge tables with validity periods, for point-in-time hierarchy queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.times import timestamp_ntz_literal
from dockhand.operators.intervals import overlap_join
from dockhand.operators.ordered import OrderedGroups, consecutive_series
from dockhand.operators.projection import union_all
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import materialize, materialize_with_metrics
from dockhand.sources.tables import Source, open_source
from dockhand.storage import Location

# Sentinel end time for open-ended periods. Replaced with null before the result is written.
_MAX_TIMESTAMP = datetime.max


def employee_bridge_history(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Build the full history of the employee bridge, for point-in-time rollups of documents.

    There is one row per employee, ancestor, level and contiguous period. `valid_to` is exclusive,
    and null for current rows. Employees have no rows while they or any of their ancestors are
    orphaned or part of a cycle.
    """
    versions = open_source(spark, source)["employee_versions"]
    bridge = build_temporal_closure(
        build_link_periods(versions, "employee_id", "supervisor_id")
    )
    bridge = bridge.toDF(
        "employee_id", "ancestor_id", "level", "valid_from", "valid_to"
    )
    return Warehouse(spark, target).table("employee_bridge_history").recreate(bridge)


def build_link_periods(versions: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return each `node`-to-`parent` link with its validity period, [`since`, `until`)."""
    link = F.when(~F.col("is_deleted"), F.struct(F.col(parent_key).alias("parent")))
    states = versions.select(F.col(key).alias("node"), "visible_at", link.alias("link"))
    series = consecutive_series(states, ["node"], ["visible_at"], "link")
    return series.where(F.isnotnull("first.link")).select(
        "node",
        "first.link.parent",
        F.col("first.visible_at").alias("since"),
        F.coalesce("next.visible_at", timestamp_ntz_literal(_MAX_TIMESTAMP)).alias(
            "until"
        ),
    )


def build_temporal_closure(periods: DataFrame) -> DataFrame:
    """Build the transitive closure for the periods in which each node reaches a root.

    The result has `node`, `ancestor`, `distance`, `since` and `until`. A pair's adjacent periods
    are merged by summing +1 for each start and -1 for each end, so shared boundaries cancel out.
    Because this is an aggregation, only the remaining boundaries need to be sorted.
    """
    pair_keys = ["node", "ancestor", "distance"]
    boundaries = (
        find_root_paths(periods)
        .select("*", F.posexplode("lineage").alias("distance", "ancestor"))
        .select(
            *pair_keys, F.posexplode(F.array("since", "until")).alias("is_end", "time")
        )
        .groupBy(*pair_keys, "time")
        .agg(F.sum(1 - 2 * F.col("is_end")).alias("opens"))
        .where(F.col("opens") != 0)
    )
    intervals = (
        OrderedGroups.of(materialize(boundaries), pair_keys, ["time"])
        .previous("since", "time")
        .rows
    )
    until = F.nullif(F.col("time"), timestamp_ntz_literal(_MAX_TIMESTAMP)).alias(
        "until"
    )
    return intervals.where(F.col("opens") < 0).select(*pair_keys, "since", until)


def find_root_paths(periods: DataFrame) -> DataFrame:
    """Return each node's path to a root (`lineage`), for every period in which it is unchanged.

    Uses pointer doubling: each iteration extends an incomplete path with the paths of its next
    ancestor (`above`) that overlap it in time. Paths with no match (orphans) and paths that
    revisit a node (cycles) are dropped.
    """
    is_incomplete = F.isnotnull("above")
    paths = periods.select(
        "node",
        F.array("node").alias("lineage"),
        F.col("parent").alias("above"),
        "since",
        "until",
    )
    root_paths = []
    while True:
        paths, metrics = materialize_with_metrics(paths, open=F.count_if(is_incomplete))
        all_paths = union_all([*root_paths, paths])
        root_paths.append(paths.where(~is_incomplete))
        if not metrics["open"]:
            return union_all(root_paths)
        extension_columns = {"further": "lineage", "beyond": "above"}
        paths = (
            overlap_join(
                paths,
                "above",
                all_paths,
                "node",
                extension_columns,
                identity=["node", "since"],
            )
            .where(~F.arrays_overlap("lineage", "further"))
            .select("node", F.concat("lineage", "further"), "beyond", "since", "until")
            .toDF(*paths.columns)
        )
