"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a top-level name that may contain dots or spaces."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a name for use as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by `where`. Return 0 if there are none."""
    filtered_value = column(value) if where is None else F.when(where, column(value))
    return F.coalesce(F.sum(filtered_value), F.lit(0))


def first_matching_case(
    cases: Mapping[str | int, Column], otherwise: str | None = None
) -> Column:
    """Return the key of the first case whose condition is true, or `otherwise` if none is."""
    branches = (F.when(condition, value) for value, condition in cases.items())
    return F.coalesce(*branches, F.lit(otherwise))
