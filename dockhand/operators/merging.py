"""Upsert and delete semantics for merging a delta into a target table by key."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhand.functions.columns import column
from dockhand.runtime import materialize, observe_metrics


@dataclass(frozen=True)
class MergeRule:
    """Upsert rule: insert rows with new `keys` and overwrite matching rows, even with nulls.

    Columns missing from the source keep their target values, as do `first_wins` columns that are
    already non-null. A source row matching the SQL condition `delete_when` deletes the target row
    instead. If a `version` column is set, a target row with the same version is left unchanged.
    """

    keys: Sequence[str]
    delete_when: str = "false"
    version: str | None = None
    first_wins: Collection[str] = ()

    def before_and_after(
        self, target_df: DataFrame, source_df: DataFrame, how: str = "full"
    ) -> DataFrame:
        """Return the keys with `_before` and `_after` row structs, null where the row is absent.

        The source must have one row per key and a subset of the target's columns. A `right` join
        omits target rows that have no match in the source.
        """
        key_cols = list(map(column, self.keys))
        before = F.col("_before")
        incoming = F.col("_given")

        def merge_column(name: str) -> Column:
            if name not in source_df.columns:
                return before[name]
            return (
                F.coalesce(before[name], incoming[name])
                if name in self.first_wins
                else incoming[name]
            )

        is_unchanged = incoming.isNull()
        if self.version:
            is_unchanged |= before[self.version] == incoming[self.version]
        merged_row = F.struct(
            *(merge_column(name).alias(name) for name in target_df.columns)
        )
        after = (
            F.when(is_unchanged, before)
            .when(F.col("_deletes"), None)
            .otherwise(merged_row)
        )
        row = F.struct("*")
        is_delete = F.expr(self.delete_when)
        changes_df = source_df.select(
            *key_cols, row.alias("_given"), is_delete.alias("_deletes")
        )
        joined_df = target_df.select(*key_cols, row.alias("_before")).join(
            changes_df, list(self.keys), how
        )
        return joined_df.select(*key_cols, before, after.alias("_after"))


def deduplicate_and_validate_keys(
    df: DataFrame, keys: Sequence[str], **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the materialized distinct rows and metrics over their keys, computed in one pass.

    Raises ValueError if a key contains a null or is shared by rows that differ.
    """
    key_cols = list(map(column, keys))
    row = F.struct("*")
    grouped_df = df.groupBy(*key_cols).agg(
        F.min(row).alias("_least"), F.max(row).alias("_greatest")
    )
    observed_df, observation = observe_metrics(
        grouped_df,
        lacks_key=F.bool_or(F.array_contains(F.array(*map(F.isnull, key_cols)), True)),
        conflict=F.min(
            F.when(
                F.col("_least") != F.col("_greatest"), F.to_json(F.struct(*key_cols))
            )
        ),
        **metrics,
    )
    deduplicated_df = materialize(observed_df.select("_least.*"))
    metric_values = observation.get
    if metric_values["lacks_key"]:
        raise ValueError(f"A row with a null in {', '.join(keys)} cannot be merged")
    if metric_values["conflict"]:
        raise ValueError(
            f"Different rows with the key {metric_values['conflict']} cannot be merged"
        )
    return deduplicated_df, metric_values
