"""Joins for denormalising a table.

Each is an equi-join against only the columns it needs. Spark broadcasts a lookup table that it
knows to be small. Otherwise, hot and null keys are salted across multiple tasks; see `skew`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from dockhand.functions.columns import ColumnOrName, column
from dockhand.operators.skew import skew_aware_join

_MATCH_KEY = "_match"


def lookup(
    rows: DataFrame,
    key: str,
    table: DataFrame,
    table_key: str,
    take: Mapping[str, ColumnOrName],
    *,
    required: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the columns in `take` (output name -> expression over `table`) from the matching row.

    A null or unmatched key yields nulls, or drops the row if the match is `required`. If `rows` is
    the result of other joins, pass the upstream table as `keys_from` to detect hot keys from it.
    """
    selected_cols = (column(value).alias(name) for name, value in take.items())
    lookup_df = table.select(column(table_key).alias(_MATCH_KEY), *selected_cols)
    how = "inner" if required else "left"
    return skew_aware_join(rows, key, lookup_df, _MATCH_KEY, how, keys_from).drop(
        _MATCH_KEY
    )


def lookup_roles(
    rows: DataFrame,
    roles: Mapping[str, str],
    table: DataFrame,
    table_key: str,
    label: ColumnOrName,
) -> DataFrame:
    """Look up a role-playing dimension's label once per role (output name -> key column).

    All roles read the same two columns, so Spark exchanges the table once and reuses it.
    """
    result_df = rows
    for name, key in roles.items():
        result_df = lookup(
            result_df, key, table, table_key, {name: label}, keys_from=rows
        )
    return result_df


def with_parent(
    nodes: DataFrame, key: str, parent_key: str, take: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add attributes of each node's parent. Roots and orphans are kept, with null attributes."""
    return lookup(nodes, parent_key, nodes, key, take)


def join_to_selected_owners(
    rows: DataFrame,
    key: str,
    mapping: DataFrame,
    owners: DataFrame,
    owner_key: str,
    owner_filter: Column,
) -> DataFrame:
    """Return each row once per mapping row that links it to an owner matching `owner_filter`.

    Duplicate mapping rows produce duplicate output rows.
    """
    filtered_mapping = lookup(
        mapping, owner_key, owners.where(owner_filter), owner_key, {}, required=True
    )
    return lookup(rows, key, filtered_mapping, key, {}, required=True)


def semi_join(
    rows: DataFrame, key: str, other_df: DataFrame, other_key: str
) -> DataFrame:
    """Return the rows whose key exists in `other_df`, without duplicating them."""
    return _filter_by_key(rows, key, other_df, other_key, "left_semi")


def anti_join(
    rows: DataFrame, key: str, other_df: DataFrame, other_key: str
) -> DataFrame:
    """Return the rows whose key does not exist in `other_df`, including those with a null key."""
    return _filter_by_key(rows, key, other_df, other_key, "left_anti")


def _filter_by_key(
    rows: DataFrame, key: str, other_df: DataFrame, other_key: str, how: str
) -> DataFrame:
    # Salting only splits hot keys on the left side, so deduplicate the right side first.
    distinct_keys = other_df.select(column(other_key).alias(_MATCH_KEY)).distinct()
    return skew_aware_join(rows, key, distinct_keys, _MATCH_KEY, how)
