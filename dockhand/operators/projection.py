"""Projections that apply column roles, add run IDs and constants, and conform to schemas."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from enum import Enum
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from dockhand.functions.columns import column
from dockhand.functions.numbers import id_to_text
from dockhand.functions.text import (
    NULL_TOKEN,
    newlines_delete,
    newlines_keep,
    newlines_to_space,
    without_null_token,
)
from dockhand.functions.times import timestamp_to_text
from dockhand.runtime import Schema, to_struct_type

RUN_ID = "run_id"


class ColumnRole(Enum):
    """How a column is formatted in an extract."""

    ID = "print as digits"
    TIME = "print in whole seconds"
    SPACED = "turn line breaks into spaces"
    UNBROKEN = "delete line breaks"
    MULTILINE = "keep line breaks"
    AS_IS = "pass through"


ColumnLayout = Mapping[str, ColumnRole]

_ROLE_TRANSFORMS = {
    ColumnRole.ID: id_to_text,
    ColumnRole.TIME: timestamp_to_text,
    ColumnRole.SPACED: newlines_to_space,
    ColumnRole.UNBROKEN: newlines_delete,
    ColumnRole.MULTILINE: newlines_keep,
    ColumnRole.AS_IS: column,
}


@dataclass(frozen=True)
class RolesByType:
    """A layout that infers every column's role from its data type, for tables too wide to list.

    Numeric `*_id` columns get `ID`, dates and timestamps get `TIME`, and strings get the role `text`.
    """

    text: ColumnRole
    exceptions: ColumnLayout = field(default_factory=dict)

    def role_of(self, source_field: StructField) -> ColumnRole:
        if source_field.name in self.exceptions:
            return self.exceptions[source_field.name]
        if isinstance(
            source_field.dataType, NumericType
        ) and source_field.name.lower().endswith("_id"):
            return ColumnRole.ID
        if isinstance(
            source_field.dataType, (TimestampNTZType, TimestampType, DateType)
        ):
            return ColumnRole.TIME
        return (
            self.text
            if isinstance(source_field.dataType, StringType)
            else ColumnRole.AS_IS
        )


@dataclass(frozen=True)
class ConstantColumn:
    """A literal column. `position` is 0-based; if omitted, the column is appended."""

    name: str
    value: str | int | float | bool
    position: int | None = None


def normalize(df: DataFrame, layout: ColumnLayout | RolesByType) -> DataFrame:
    """Select the layout's columns in order and transform each by its role, in one projection."""
    if isinstance(layout, RolesByType):
        layout = {f.name: layout.role_of(f) for f in df.schema}
    integer_cols = {f.name for f in df.schema if isinstance(f.dataType, IntegralType)}
    return df.select(
        *(
            _apply_role(name, role, name in integer_cols)
            for name, role in layout.items()
        )
    )


@lru_cache(maxsize=4096)
def _apply_role(name: str, role: ColumnRole, is_integer: bool) -> Column:
    """Build a role's expression. Cached because it takes many JVM calls and every run reuses it."""
    is_integer_id = role is ColumnRole.ID and is_integer
    return (
        column(name).cast("string") if is_integer_id else _ROLE_TRANSFORMS[role](name)
    ).alias(name)


def insert_constants(df: DataFrame, constants: Iterable[ConstantColumn]) -> DataFrame:
    """Insert literal columns in the given order, each at its specified position."""
    columns = [column(name) for name in df.columns]
    for constant in constants:
        position = len(columns) if constant.position is None else constant.position
        if not 0 <= position <= len(columns):
            raise ValueError(
                f"There is no position {position} among {len(columns)} columns"
            )
        columns.insert(position, F.lit(constant.value).alias(constant.name))
    return df.select(*columns)


def with_run_id(df: DataFrame, run_id: int) -> DataFrame:
    """Add the run ID as the first column, replacing any existing run ID column."""
    return df.drop(RUN_ID).select(F.lit(run_id).alias(RUN_ID), "*")


def move_first_column_to_end(df: DataFrame) -> DataFrame:
    """Reorder a,b,c to b,c,a, freeing the first position for the run ID as in flat-file staging."""
    first_col, *other_cols = df.columns
    return df.select(*map(column, [*other_cols, first_col]))


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Reorder and cast columns to match `schema`, filling missing columns with nulls."""
    schema = to_struct_type(schema)
    existing_cols = set(df.columns)
    if unknown_cols := sorted(existing_cols - set(schema.names)):
        raise ValueError(f"The table has no columns named {unknown_cols}")
    exprs = {
        name: column(name) if name in existing_cols else F.lit(None)
        for name in schema.names
    }
    return df.select(*(exprs[f.name].cast(f.dataType).alias(f.name) for f in schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def clear_null_tokens(
    df: DataFrame, columns: Iterable[str] | None = None, count_as: str | None = None
) -> DataFrame:
    """Replace the string `null` with SQL nulls, by default in every string column.

    `count_as` names an extra column that counts the values replaced in each row.
    """
    if columns is None:
        columns = [name for name, data_type in df.dtypes if data_type == "string"]
    exprs = {name: without_null_token(name) for name in columns}
    if count_as:
        token_flags = [
            column(name).eqNullSafe(NULL_TOKEN).cast("int") for name in exprs
        ]
        exprs[count_as] = sum(token_flags, F.lit(0))
    return df.withColumns(exprs)
