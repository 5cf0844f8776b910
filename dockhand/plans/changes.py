"""Atomic insert, update, delete and merge operations on final tables.

A table with a layout is partitioned by ID range. Changes are copy-on-write: only the affected
partitions are rewritten, and all other files are shared with the previous version. A table without
a layout has a single partition. Changes are invisible to other readers until the transaction
commits.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from dockhand.functions.columns import column
from dockhand.operators.merging import MergeRule, deduplicate_and_validate_keys
from dockhand.operators.projection import conform_to_schema, union_all
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import (
    Schema,
    to_struct_type,
    next_monotonic_id,
    create_small_dataframe,
)
from dockhand.sources.stored import (
    IDS_PER_RANGE,
    BucketedTable,
    StoredTable,
    TableVersion,
)

# Non-numeric keys are hashed into this many partitions.
_NUM_HASH_PARTITIONS = 64


@dataclass(frozen=True)
class IdRangePartitioning:
    """Table layout in which each partition covers `width` consecutive values of `key`."""

    key: str
    width: int = IDS_PER_RANGE

    def store(self, table: StoredTable) -> BucketedTable:
        key_str = column(self.key).cast("string")
        hashed = F.pmod(F.xxhash64(key_str), _NUM_HASH_PARTITIONS) * self.width
        return BucketedTable(
            table.folder, F.coalesce(key_str.try_cast("bigint"), hashed), self.width
        )


@dataclass(frozen=True)
class SchemaDrift:
    """Differences between incoming and stored schemas. Column names are case-insensitive."""

    added: list[str]
    missing: list[str]
    retyped: list[str]

    @classmethod
    def between(cls, stored: StructType, incoming: StructType) -> SchemaDrift:
        old, new = (
            {f.name.lower(): f for f in schema} for schema in (stored, incoming)
        )
        column_types = [
            (
                field.name,
                field.dataType.simpleString(),
                new[name].dataType.simpleString(),
            )
            for name, field in old.items()
            if name in new
        ]
        return cls(
            [field.name for name, field in new.items() if name not in old],
            [field.name for name, field in old.items() if name not in new],
            [
                f"{name} ({before} to {after})"
                for name, before, after in column_types
                if before != after
            ],
        )


class Transaction:
    """A multi-table transaction.

    A table in `declared_schemas` has exactly the declared columns and is initially empty.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        declared_schemas: Mapping[str, Schema] | None = None,
        **notes: Any,
    ):
        self._warehouse = warehouse
        self._declared = declared_schemas or {}
        self._notes = notes
        self._tables: dict[str, WorkingTable] = {}

    def table(self, name: str) -> WorkingTable:
        if name not in self._tables:
            schema = (
                to_struct_type(self._declared[name]) if name in self._declared else None
            )
            self._tables[name] = WorkingTable(
                self._warehouse.table(name), schema, self._notes
            )
        return self._tables[name]

    def commit(self) -> None:
        """Publish all changed tables atomically.

        When several tables change, their new versions share one commit marker, created last.
        """
        new_versions = {
            name: table.version
            for name, table in self._tables.items()
            if table.is_changed
        }
        commit_marker = (
            f"commits/{next_monotonic_id()}" if len(new_versions) > 1 else None
        )
        relative_marker_path = commit_marker and f"../../{commit_marker}"
        for name, version in new_versions.items():
            self._warehouse.table(name).publish(
                replace(version, awaits=relative_marker_path)
            )
        if commit_marker:
            (self._warehouse.folder / commit_marker).create(b"")


class WorkingTable:
    """A table with a transaction's uncommitted changes. DML methods return affected row counts."""

    def __init__(
        self,
        table: StoredTable,
        declared_schema: StructType | None,
        notes: Mapping[str, Any],
    ):
        self._stored = table
        self._declared = declared_schema
        self._notes = notes
        self.version: TableVersion | None = table.current()
        self.is_changed = False
        layout = self.version and self.version.notes.get("layout")
        self.layout = IdRangePartitioning(**layout) if layout else None
        self._replaced: list[DataFrame] = []

    @property
    def schema(self) -> StructType | None:
        return self.version.schema if self.version else self._declared

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing files in the others."""
        if self.schema is None:
            raise FileNotFoundError(
                f"No table has been published at {self._stored.folder}"
            )
        if self.version is None:
            return create_small_dataframe(self._stored.spark, [], self.schema)
        return self._stored.read_version(
            replace(self.version, parts=self._parts_in(partitions))
        )

    def rows_near(self, ids_df: DataFrame) -> DataFrame:
        """Read all rows of the partitions that cover the IDs in a single-column DataFrame."""
        if self.layout is None:
            return self.rows()
        keys_df, _ = self._fitted(ids_df.toDF(self.layout.key))
        return self.rows(self.layout.store(self._stored).buckets_of(keys_df))

    def replaced_rows(self) -> DataFrame:
        """Return the pre-images of all overwritten or deleted rows."""
        return union_all([self.rows([]), *self._replaced])

    def lay_out(self, layout: IdRangePartitioning) -> None:
        """Set the table's partitioning, which may require a full rewrite."""
        if layout != self.layout:
            self.layout = layout
            if self.version:
                self._write(self.rows(), instead_of=None)

    def replace(
        self, rows: DataFrame, layout: IdRangePartitioning | None = None
    ) -> int:
        """Overwrite the table's rows and partitioning, and its schema unless one is declared."""
        self._replaced += [self.rows()] if self.version else []
        self.layout = layout
        return self._write(
            conform_to_schema(rows, self._declared or rows.schema), instead_of=None
        )

    def insert(self, rows: DataFrame) -> int:
        """Append rows without a rewrite. Missing columns are null, and new columns are added."""
        rows, schema = self._fitted(rows)
        return self._write(conform_to_schema(rows, schema), instead_of=[])

    def update(
        self, matched_df: DataFrame, assign_values: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Update the rows in `matched_df`.

        `assign_values` maps each row to two structs: `old` holds the existing row, and `new` holds
        the values to set, or is null to leave the row unchanged.
        """

        def apply_updates(pairs_df: DataFrame) -> DataFrame:
            update_columns = {
                name.lower() for name in pairs_df.schema["new"].dataType.names
            }
            if unknown := sorted(
                update_columns - set(map(str.lower, self.schema.names))
            ):
                raise ValueError(f"The table has no columns named {unknown}")
            select_exprs = []
            for field in self.schema:
                value = F.col("old")[field.name]
                if field.name.lower() in update_columns:
                    new_value = F.col("new")[field.name].cast(field.dataType)
                    value = F.when(F.isnull("new"), value).otherwise(new_value)
                select_exprs.append(value.alias(field.name))
            return pairs_df.select(select_exprs)

        return self._rewrite(matched_df, assign_values, apply_updates)

    def delete(
        self, matched_df: DataFrame, flag_deletes: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Delete the rows for which `flag_deletes` returns a non-null `new`. See `update`."""
        return self._rewrite(
            matched_df, flag_deletes, lambda df: df.where("new IS NULL").select("old.*")
        )

    def merge(self, delta_df: DataFrame, rule: MergeRule) -> int:
        """Merge a delta using `rule` and return the number of rows inserted, updated or deleted.

        Exact duplicates in the delta are removed. A null key, or conflicting rows with the same
        key, raises an error. New columns in the delta are added to the table.
        """
        keys = rule.keys
        delta_df, schema = self._fitted(delta_df)
        if self.layout is None:
            self.lay_out(IdRangePartitioning(_choose_range_key(delta_df, keys)))
        # Prune only if the partition key is a merge key; otherwise a match can be in any partition.
        can_prune = self.layout.key.lower() in map(str.lower, keys)
        partition_col = self._section if can_prune else F.lit(0)
        delta_df, stats = deduplicate_and_validate_keys(
            delta_df, keys, touched=F.collect_set(partition_col)
        )

        def resolve_partitions(partition_ids: Sequence[int]) -> list[str] | None:
            return _to_partition_names(partition_ids) if can_prune else None

        def join_with_delta(partition_ids: Sequence[int], how: str) -> DataFrame:
            target_df = (
                self.rows(resolve_partitions(partition_ids))
                if self.schema
                else delta_df.limit(0)
            )
            source_df = delta_df.where(partition_col.isin(list(partition_ids)))
            return rule.before_and_after(
                conform_to_schema(target_df, schema), source_df, how
            )

        changes_df = join_with_delta(stats["touched"], "right").where(
            "NOT _before <=> _after"
        )
        count, changed_partitions = _get_row_count_and_partitions(
            changes_df, partition_col
        )
        self._replaced.append(
            changes_df.where(F.isnotnull("_before")).select("_before.*")
        )
        if count:
            merged_df = (
                join_with_delta(changed_partitions, "full")
                .where(F.isnotnull("_after"))
                .select("_after.*")
            )
            self._write(merged_df, instead_of=resolve_partitions(changed_partitions))
        elif self.version is None or schema.names != self.schema.names:
            self.insert(delta_df.limit(0))
        return count

    def _rewrite(
        self,
        matched_df: DataFrame,
        build_pairs: Callable[[DataFrame], DataFrame],
        apply_changes: Callable[[DataFrame], DataFrame],
    ) -> int:
        count, partition_ids = _get_row_count_and_partitions(matched_df, self._section)
        partitions = _to_partition_names(partition_ids) if self.layout else None
        pairs_df = build_pairs(self.rows(partitions))
        result_df = apply_changes(pairs_df)
        if count:
            self._replaced.append(pairs_df.where(F.isnotnull("new")).select("old.*"))
            self._write(result_df, instead_of=partitions)
        return count

    def _fitted(self, rows: DataFrame) -> tuple[DataFrame, StructType]:
        """Return the rows aligned to the table's column names and types, and the merged schema."""
        known_fields = [*(self._declared or ()), *(self.schema or ())]
        fields = {f.name.lower(): f for f in known_fields}
        new_fields = [f for f in rows.schema if f.name.lower() not in fields]
        if new_fields and self._declared:
            raise ValueError(
                f"The table has no columns named {[f.name for f in new_fields]}"
            )
        fields |= {f.name.lower(): f for f in new_fields}
        aligned_fields = [fields[name.lower()] for name in rows.columns]
        aligned_df = conform_to_schema(
            rows.toDF(*(f.name for f in aligned_fields)), StructType(aligned_fields)
        )
        return aligned_df, StructType(list(fields.values()))

    @property
    def _section(self) -> Column:
        return self.layout.store(self._stored).bucket if self.layout else F.lit(0)

    def _parts_in(self, partitions: Collection[str] | None) -> dict[str, str]:
        parts = dict(self.version.parts) if self.version else {}
        if partitions is None:
            return parts
        selected = set(partitions)
        return {
            name: part
            for name, part in parts.items()
            if name.partition("/")[0] in selected
        }

    def _write(self, rows: DataFrame, instead_of: Collection[str] | None) -> int:
        """Drop the partitions in `instead_of` (all if None) and append `rows` to their partitions."""
        if self.layout:
            notes = {**self._notes, "layout": asdict(self.layout)}
            draft = self.layout.store(self._stored).draft_in_buckets(rows, notes)
        else:
            draft = self._stored.draft(rows, **self._notes)
        dropped_parts = self._parts_in(instead_of)
        retained_parts = {
            name: part
            for name, part in self._parts_in(None).items()
            if name not in dropped_parts
        }
        new_parts = {
            f"{partition}/{draft.name}": part for partition, part in draft.parts.items()
        }
        schema_widened = bool(retained_parts) and (
            self.version.notes.get("was_widened", False)
            or len(rows.columns) > len(self.schema)
        )
        notes = {**draft.notes, "was_widened": schema_widened}
        self.version, self.is_changed = (
            replace(draft, parts=retained_parts | new_parts, notes=notes),
            True,
        )
        return draft.rows_written


def _choose_range_key(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return the first key with an integral type, falling back to the first key."""
    fields = rows.select(*map(column, keys)).schema
    return min(
        fields, key=lambda field: not isinstance(field.dataType, IntegralType)
    ).name


def _get_row_count_and_partitions(
    rows: DataFrame, partition_col: Column
) -> tuple[int, list[int]]:
    """Return the row count and distinct partition IDs.

    The number of partitions is bounded, so the IDs are safe to collect regardless of row count.
    """
    return rows.agg(F.count("*"), F.collect_set(partition_col)).first()


def _to_partition_names(partition_ids: Sequence[int]) -> list[str]:
    return list(map(str, partition_ids))
