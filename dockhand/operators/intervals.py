"""Interval overlap join that scales with the number of overlaps instead of all candidate pairs.

This is a sweep line: the start and end events of both tables are sorted together per key. A running
count of one table's events numbers its periods and gives each row of the other table the range of
periods it overlaps. An equi-join on the period number then produces only overlapping pairs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhand.functions.columns import ColumnOrName, column
from dockhand.operators.joins import lookup
from dockhand.operators.ordered import OrderedGroups
from dockhand.operators.projection import union_all
from dockhand.runtime import materialize

# Event types, in tie-break order for equal timestamps. Adjacent periods do not overlap.
_ENDS, _ROW_ENDS, _ROW_BEGINS, _BEGINS = range(4)
# Period numbers are generated in batches of this size, to bound arrays for rows with many overlaps.
_NUMBERS_AT_ONCE = 4096


def overlap_join(
    rows: DataFrame,
    key: str,
    periods: DataFrame,
    period_key: str,
    take: Mapping[str, ColumnOrName],
    *,
    identity: Sequence[str],
) -> DataFrame:
    """Join each row to every overlapping period with the same key, adding the columns in `take`.

    Both tables hold half-open intervals [`since`, `until`), and the result holds their intersection.
    Periods with the same key must not overlap each other, or an error is raised. The `identity`
    columns must uniquely identify a row within its key. Null keys, null timestamps and empty
    intervals never match.
    """
    selected_cols = F.struct(
        *(column(value).alias(name) for name, value in take.items())
    )
    period_struct = F.struct("since", "until", selected_cols.alias("taken"))
    row_events = _to_boundary_events(
        rows, key, (_ROW_BEGINS, _ROW_ENDS), "row", F.struct("*"), F.struct(*identity)
    )
    period_events = _to_boundary_events(
        periods, period_key, (_BEGINS, _ENDS), "period", period_struct, F.lit(None)
    )
    timeline = OrderedGroups.of(
        union_all([row_events, period_events]), ["key"], ["time", "kind", "identity"]
    )
    is_period = F.col("kind").isin(_BEGINS, _ENDS)
    events = materialize(timeline.running_sum("passed", is_period.cast("int")).rows)

    lookup_cols = {"_period": "period"}
    pairs = lookup(
        _find_overlapping_periods(events),
        "_place",
        _number_periods(events),
        "place",
        lookup_cols,
        required=True,
    )
    intersection = {
        "since": F.greatest("since", "_period.since"),
        "until": F.least("until", "_period.until"),
    }
    return pairs.withColumns(intersection).select(
        *map(column, rows.columns), "_period.taken.*"
    )


def _to_boundary_events(
    table: DataFrame,
    key: str,
    event_types: tuple[int, int],
    name: str,
    payload: Column,
    identity: Column,
) -> DataFrame:
    """Explode each interval into a start and an end event. Only the start carries the payload."""
    valid_df = table.where(column(key).isNotNull() & (F.col("since") < F.col("until")))
    intervals = valid_df.select(
        column(key).alias("key"),
        identity.alias("identity"),
        payload.alias(name),
        "since",
        "until",
    )
    event_times = F.create_map(
        F.lit(event_types[0]), "since", F.lit(event_types[1]), "until"
    )
    events = intervals.select(
        "key", "identity", name, F.explode(event_times).alias("kind", "time")
    )
    return events.withColumn(name, F.when(F.col("kind") == event_types[0], F.col(name)))


def _number_periods(events: DataFrame) -> DataFrame:
    """Number each key's periods from 0. Events alternate, so period n starts at event 2n + 1."""
    error_message = F.concat(
        F.lit("Periods overlap for the key "), F.col("key").cast("string")
    )
    period_number = F.when(F.col("passed") % 2 == 1, F.shiftright("passed", 1))
    join_key = _place(
        F.col("key"), period_number.otherwise(F.raise_error(error_message))
    )
    return events.where(F.col("kind") == _BEGINS).select(
        join_key.alias("place"), "period"
    )


def _find_overlapping_periods(events: DataFrame) -> DataFrame:
    """Pair each row with the periods that end after it starts and start before it ends."""
    first = F.col("_first")
    last = F.col("_last")
    batch_start = F.col("_run")
    period_numbers = F.sequence(
        batch_start, F.least(batch_start + _NUMBERS_AT_ONCE - 1, last)
    )
    return (
        events.where(F.col("kind").isin(_ROW_BEGINS, _ROW_ENDS))
        .groupBy(F.col("key").alias("_key"), "identity")
        .agg(
            F.any_value("row", True).alias("row"),
            F.shiftright(F.min("passed"), 1).alias("_first"),
            F.shiftright(F.max("passed") - 1, 1).alias("_last"),
        )
        .select("row.*", "_key", first, last)
        .where(first <= last)
        .withColumn("_run", F.explode(F.sequence(first, last, F.lit(_NUMBERS_AT_ONCE))))
        .withColumn("_number", F.explode(period_numbers))
        .withColumn("_place", _place(F.col("_key"), F.col("_number")))
    )


def _place(key: Column, number: Column) -> Column:
    return F.struct(key.alias("key"), number.alias("number"))
