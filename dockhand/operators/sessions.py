"""Sessionization of each group's events by inactivity gap.

Events are bucketed into time slots as long as the gap, so all events in a slot share a session.
Slots are aggregated before sorting, which leaves each group with at most one row per time slot,
regardless of its event count.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockhand.functions.times import timestamp_ntz_literal, seconds_between


def time_slot_index(time: str, gap: timedelta) -> Column:
    """Return the index of the slot that contains `time`."""
    gap_seconds = gap // timedelta(seconds=1)
    if gap_seconds < 1:
        raise ValueError("The gap must be at least one second")
    return F.floor(
        seconds_between(timestamp_ntz_literal(datetime.min), time) / gap_seconds
    )


def sessionize_slots(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    gap: timedelta,
    /,
    **partial_aggs: Column,
) -> DataFrame:
    """Return one row per group and non-empty `slot`; slots in a session share a `session_start`.

    Inactivity of exactly `gap` does not end a session. `slot_end` is the slot's last event time,
    and `partial_aggs` are extra per-slot aggregates for the caller to combine by session.
    """
    slots = events.groupBy(*keys, time_slot_index(time, gap).alias("slot")).agg(
        F.min(time).alias("slot_start"),
        F.max(time).alias("slot_end"),
        *(agg_expr.alias(name) for name, agg_expr in partial_aggs.items()),
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    idle_time = F.col("slot_start") - F.lag("slot_end").over(window)
    new_session_start = F.when(
        idle_time.isNull() | (idle_time > gap), F.col("slot_start")
    )
    return (
        slots.withColumn("opening", new_session_start)
        .withColumn("session_start", F.max("opening").over(window))
        .drop("opening", "slot_start")
    )
