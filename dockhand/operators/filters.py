"""Filter predicates for extracts. They compare typed columns to allow predicate pushdown."""

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockhand.functions.times import timestamp_ntz_literal

LAST_MODIFIED_COLUMN = "date_last_modified"

# The lower bound for dimension snapshots, and the watermark of a fact that has never been loaded.
MIN_TIMESTAMP = datetime(1900, 1, 1)


def equal_to(**values: str | int | float) -> Column:
    """Match rows where every named column equals its value exactly. Nulls never match."""
    return reduce(
        operator.and_, (F.col(name) == value for name, value in values.items())
    )


def modified_since(
    watermark: datetime = MIN_TIMESTAMP,
    *,
    inclusive: bool = True,
    time_column: str = LAST_MODIFIED_COLUMN
) -> Column:
    """Match rows modified after the watermark, or at it if `inclusive`. Nulls never match."""
    modified = F.col(time_column)
    return (
        modified >= timestamp_ntz_literal(watermark)
        if inclusive
        else modified > timestamp_ntz_literal(watermark)
    )


def is_root(parent_key: str, *, zero_is_root: bool = False) -> Column:
    """Match rows with no parent. Legacy records use 0 instead of null; see `zero_is_root`."""
    parent = F.col(parent_key)
    return parent.isNull() | (parent == 0) if zero_is_root else parent.isNull()
