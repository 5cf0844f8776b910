"""Window functions for groups that may be too large for one task.

Spark evaluates each window partition in a single task. When a group is large, `OrderedGroups`
instead range-partitions the table into evenly sized slices, evaluates the window within each slice,
and combines the result with a carry-over value from the group's preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockhand.functions.columns import ColumnOrName, column
from dockhand.operators.projection import union_all
from dockhand.runtime import materialize, materialize_with_metrics

# Session config key and default for the maximum group size to sort in a single task.
GROUP_ROWS_SETTING = "spark.dockhand.window.maxGroupRows"
DEFAULT_GROUP_ROWS = 200_000

_SLICE = "_slice"
_GROUP = "_group"
_SUMMARY = "_summary"
_CARRIED = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Chainable window operations over groups of rows sorted in ascending order.

    Each operation adds one column, and `rows` returns the result. The order columns must be unique
    within a group, unless the result does not depend on how ties are broken.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    # The rows of each slice's first and last group, the only groups that can span slices.
    _border_rows: DataFrame | None = None
    # The number of slices, or 0 once each has been assigned its own partition.
    _unplaced_slices: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        drop_copies: bool = False,
    ) -> OrderedGroups:
        """Group rows by `keys`; without keys the whole table is one group.

        Checking the largest group's size takes an extra scan of the keys. `drop_copies` removes
        duplicate rows, reusing the window's shuffle where possible.
        """
        if keys and _groups_fit_in_tasks(df, keys):
            return cls(
                df.repartition(*keys).distinct() if drop_copies else df, keys, order_by
            )
        group_key = F.struct(*keys) if keys else F.lit(0)
        partitioned_df = (df.distinct() if drop_copies else df).repartitionByRange(
            *keys, *order_by
        )
        sliced_df, metrics = materialize_with_metrics(
            partitioned_df.withColumns(
                {_SLICE: F.spark_partition_id(), _GROUP: group_key}
            ),
            last=F.max(_SLICE),
        )
        if not metrics["last"]:
            return cls(sliced_df, [_SLICE, *keys], order_by)
        return cls(
            sliced_df,
            [_SLICE, *keys],
            order_by,
            _border_rows(sliced_df),
            metrics["last"] + 1,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE, _GROUP)

    def running_sum(self, name: str, value: ColumnOrName) -> OrderedGroups:
        """Add the group's cumulative sum up to and including the current row."""
        return self._add(
            name,
            inside=F.sum(value).over(self._so_far),
            summary=(column(value), F.sum),
            carried=F.sum(_SUMMARY).over(_preceding_slices_window()),
            combine=lambda inside, carried: F.coalesce(
                inside + carried, inside, carried
            ),
        )

    def last_known(self, name: str, value: ColumnOrName) -> OrderedGroups:
        """Forward-fill: add the group's last non-null value up to and including the current row."""
        return self._add(
            name,
            inside=F.last(value, ignorenulls=True).over(self._so_far),
            summary=(column(value), self._last_non_null),
            carried=F.last(_SUMMARY, ignorenulls=True).over(_preceding_slices_window()),
            combine=F.coalesce,
        )

    def previous(self, name: str, value: ColumnOrName) -> OrderedGroups:
        """Add the previous row's value, or null for the first row. Values must not be null."""
        return self._add(
            name,
            inside=F.lag(value).over(self._window),
            summary=(column(value), self._last_non_null),
            carried=F.last(_SUMMARY).over(_preceding_slices_window(1)),
            combine=F.coalesce,
        )

    def preceding(self, name: str, value: ColumnOrName, count: int) -> OrderedGroups:
        """Add an array of the values of up to `count` preceding rows. Values must not be null."""

        def take_last_values(inside: Column, carried: Column) -> Column:
            values = F.coalesce(F.concat(carried, inside), inside)
            return F.slice(
                values, F.greatest(F.size(values) - count + 1, F.lit(1)), count
            )

        trailing_values = F.collect_list(value).over(
            self._window.rowsBetween(1 - count, 0)
        )
        return self._placed()._add(
            name,
            inside=F.collect_list(value).over(self._window.rowsBetween(-count, -1)),
            summary=(trailing_values, self._last_non_null),
            carried=F.flatten(
                F.collect_list(_SUMMARY).over(_preceding_slices_window(count))
            ),
            combine=take_last_values,
        )

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(*self._order)

    @property
    def _so_far(self) -> WindowSpec:
        return self._window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _placed(self) -> OrderedGroups:
        """Assign each slice its own partition; a window's hash partitioning causes collisions."""
        if not self._unplaced_slices:
            return self
        rows, border_rows = (
            df.repartitionById(self._unplaced_slices, _SLICE)
            for df in (self._rows, self._border_rows)
        )
        return replace(self, _rows=rows, _border_rows=border_rows, _unplaced_slices=0)

    def _last_non_null(self, value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), F.struct(*self._order)))

    def _add(
        self,
        name: str,
        inside: Column,
        summary: tuple[Column, Callable[[Column], Column]],
        carried: Column,
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Add the window expression `inside`, adjusted for groups that span slices.

        `summary` is a per-row value and the aggregate that reduces it to one per slice. `carried`
        aggregates the summaries of the preceding slices, and `combine` merges that with `inside`.
        """
        if self._border_rows is None:
            return replace(self, _rows=self._rows.withColumn(name, inside))
        row_value, agg_func = summary
        carry_df = (
            self._border_rows.withColumn(_SUMMARY, row_value)
            .groupBy(_SLICE, _GROUP)
            .agg(agg_func(F.col(_SUMMARY)).alias(_SUMMARY))
            .select(_SLICE, _GROUP, carried.alias(_CARRIED))
        )

        def add_window_column(df: DataFrame) -> DataFrame:
            windowed_df = df.withColumn(name, inside)
            # Safe to broadcast: at most two rows per shuffle partition, regardless of table size.
            joined_df = windowed_df.join(
                F.broadcast(carry_df), [_SLICE, _GROUP], "left"
            )
            return joined_df.withColumn(
                name, combine(F.col(name), F.col(_CARRIED))
            ).drop(_CARRIED)

        groups = self._placed()
        return replace(
            groups,
            _rows=add_window_column(groups._rows),
            _border_rows=add_window_column(groups._border_rows),
        )


def consecutive_series(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and maximal series of consecutive equal values (gaps and islands).

    The output has the keys, `series_no` (1-based), `length`, and three structs of the non-key
    columns: the series' `first` and `last` rows, and the `next` row after it, if any. Nulls compare
    equal, and duplicate rows count once.
    """
    value_struct = F.struct(value_col)
    is_series_start = ~value_struct.eqNullSafe(F.col("_before"))
    numbered_df = (
        OrderedGroups.of(df, keys, order_by, drop_copies=True)
        .previous("_before", value_struct)
        .running_sum("_own_series", is_series_start.cast("int"))
        .rows
    )
    # The first row of a series is also emitted for the previous series, to become its `next`.
    own_series = F.col("_own_series")
    series_numbers = F.when(
        is_series_start & (own_series > 1), F.array(own_series - 1, own_series)
    ).otherwise(F.array(own_series))
    is_member = F.col("series_no") == own_series
    row = F.struct(*(name for name in df.columns if name not in keys))
    sort_key = F.when(is_member, F.struct(*order_by))
    return (
        numbered_df.withColumn("series_no", F.explode(series_numbers))
        .groupBy(*keys, "series_no")
        .agg(
            F.count_if(is_member).alias("length"),
            F.min_by(row, sort_key).alias("first"),
            F.max_by(row, sort_key).alias("last"),
            F.any_value(F.when(~is_member, row), True).alias("next"),
        )
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    *,
    on: Mapping[str, str],
    time: str,
    since: str,
    take: Sequence[str],
) -> DataFrame:
    """Add the columns in `take` from the latest history row whose `since` is at or before `time`.

    `on` maps key columns of `df` to those of `history`, which has one row per key and `since`.
    Null keys and timestamps never match. The tables are unioned and sorted instead of range-joined,
    so the cost scales with the sum of their sizes rather than the product.
    """
    keys = [f"_key_{name}" for name in on]
    left_df = df.select(
        *(F.col(name).alias(key) for name, key in zip(on, keys)),
        F.col(time).alias("_time"),
        # History rows have a null tie-breaker and sort first. The hash lets ties span slices.
        F.xxhash64(*df.columns).alias("_tie_break"),
        F.struct(*df.columns).alias("_row"),
    )
    right_df = history.dropna(subset=[*on.values(), since]).select(
        *(F.col(name).alias(key) for name, key in zip(on.values(), keys)),
        F.col(since).alias("_time"),
        F.struct(*take).alias("_answer"),
    )
    combined_df = union_all([left_df, right_df])
    timeline = OrderedGroups.of(
        materialize(combined_df) if keys else combined_df, keys, ["_time", "_tie_break"]
    )
    filled_df = timeline.last_known("_known", "_answer").rows
    return filled_df.where(F.col("_row").isNotNull()).select("_row.*", "_known.*")


def _groups_fit_in_tasks(df: DataFrame, keys: Sequence[str]) -> bool:
    max_group_rows = int(
        df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS))
    )
    return df.groupBy(*keys).count().where(F.col("count") > max_group_rows).isEmpty()


def _border_rows(sliced_df: DataFrame) -> DataFrame:
    slice_bounds = sliced_df.groupBy(_SLICE).agg(
        F.array(F.min(_GROUP), F.max(_GROUP)).alias("ends")
    )
    # Safe to broadcast: two rows per shuffle partition, regardless of table size.
    boundary_groups = slice_bounds.select(_SLICE, F.explode("ends").alias(_GROUP))
    return sliced_df.join(F.broadcast(boundary_groups), [_SLICE, _GROUP], "left_semi")


def _preceding_slices_window(count: int | None = None) -> WindowSpec:
    start = Window.unboundedPreceding if count is None else -count
    return Window.partitionBy(_GROUP).orderBy(_SLICE).rowsBetween(start, -1)
