"""Deduplication to one record version per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhand.functions.columns import ColumnOrName, column


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the highest `order_by` for each key. Tied rows must be exact duplicates.

    This is an aggregation, so hot keys are partially aggregated before the shuffle. Each column is
    aggregated separately, which lets Spark prune unused columns from the scan.
    """
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def get_latest_wide_records(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Like `get_latest_records`, but with a single aggregate over the whole row.

    This is cheaper for wide rows when all columns are used.
    """
    latest_row = F.max_by(F.struct("*"), column(order_by))
    return df.groupBy(*keys).agg(latest_row.alias("_row")).select("_row.*")


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the lowest `order_by` for each key; see `get_latest_records`."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    order_by = column(order_by)
    agg_exprs = [
        agg_func(column(name), order_by).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*map(column, df.columns))
