"""Versioned Parquet tables that can be replaced during reads, and append-only logs.

A table is a directory of numbered versions. Each version is written in full and then published by
creating a manifest file, and readers use the latest published version. A failed job therefore
leaves the table unchanged, and a job can read the table it replaces. Files are never overwritten.
"""

from __future__ import annotations

import dataclasses
import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockhand.functions.columns import ColumnOrName, column
from dockhand.operators.projection import conform_to_schema
from dockhand.runtime import (
    NO_SUCCESS_MARKER_OPTIONS,
    Schema,
    create_arrow_table,
    observe_metrics,
    create_small_dataframe,
)
from dockhand.storage import StoragePath

MANIFEST = "_published.json"

IDS_PER_RANGE = 4096
BUCKETS = 16_384


@dataclasses.dataclass(frozen=True)
class TableVersion:
    """A table snapshot. `parts` holds its data directories, relative to the table directory.

    If `awaits` is set, the version is visible only once that file exists. Its path is also relative
    to the table directory.
    """

    name: str
    schema: StructType
    parts: Mapping[str, str]
    rows_written: int
    notes: Mapping[str, Any]
    awaits: str | None = None


class StoredTable:
    """A versioned table that supports a single writer and concurrent readers."""

    def __init__(self, folder: StoragePath):
        self.folder = folder
        self.spark = folder.spark
        # Maps each version written by this instance to the time it was first seen as superseded.
        self._own_versions: dict[str, float | None] = {}

    def current(self) -> TableVersion | None:
        """Return the latest published version, or None if there is none."""
        for folder in reversed(self._version_folders()):
            if (folder / MANIFEST).exists():
                manifest = (folder / MANIFEST).read_json()
                version = TableVersion(
                    **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
                )
                if version.awaits is None or (self.folder / version.awaits).exists():
                    return version
        return None

    def read(self, if_missing: Schema | None = None) -> DataFrame:
        """Read the current version.

        If none is published, return an empty DataFrame with the `if_missing` schema, or raise
        FileNotFoundError if no schema is given.
        """
        version = self.current()
        if version:
            return self.read_version(version)
        if if_missing is None:
            raise FileNotFoundError(f"No table has been published at {self.folder}")
        return create_small_dataframe(self.spark, [], if_missing)

    def read_version(self, version: TableVersion) -> DataFrame:
        return self._read_parts(version.parts.values(), version.schema)

    def replace(self, rows: DataFrame, **notes: Any) -> TableVersion:
        """Replace the table's data and schema. `notes` are stored as JSON in the manifest."""
        return self.publish(self.draft(rows, **notes))

    def recreate(self, rows: DataFrame, schema: Schema | None = None) -> DataFrame:
        """Replace the table, conforming to `schema` if given, and read back the new version."""
        return self.read_version(
            self.replace(conform_to_schema(rows, schema) if schema else rows)
        )

    def append(self, rows: DataFrame, schema: Schema) -> TableVersion:
        """Append rows atomically without rewriting existing data. Missing columns become null."""
        previous = self.current()
        draft = self.draft(
            conform_to_schema(rows, previous.schema if previous else schema)
        )
        parts = {**(previous.parts if previous else {}), draft.name: draft.name}
        return self.publish(dataclasses.replace(draft, parts=parts))

    def draft(self, rows: DataFrame, **notes: Any) -> TableVersion:
        """Stage a new version, which is invisible to readers until it is published."""
        name = self._next_version_name()
        return TableVersion(
            name, rows.schema, {name: name}, self._write(rows, name), notes
        )

    def publish(self, version: TableVersion) -> TableVersion:
        manifest = {**vars(version), "schema": version.schema.jsonValue()}
        (self.folder / version.name / MANIFEST).create_json(manifest)
        return version

    def superseded(self) -> list[StoragePath]:
        """List older versions that the current one does not reference, for retention cleanup."""
        version = self.current()
        if version is None:
            return []
        referenced_versions = {
            part.partition("/")[0] for part in version.parts.values()
        }
        older_folders = (
            folder for folder in self._version_folders() if folder.name < version.name
        )
        return [
            folder for folder in older_folders if folder.name not in referenced_versions
        ]

    def remove_own_superseded(self, grace_period: timedelta) -> None:
        """Delete superseded versions written by this instance, after a grace period for readers.

        This keeps a long-running writer from filling up storage. Versions from other writers or
        earlier runs are never deleted.
        """
        now = time.monotonic()
        for folder in self.superseded() if len(self._own_versions) > 1 else ():
            if folder.name in self._own_versions:
                superseded_at = self._own_versions[folder.name] = (
                    self._own_versions[folder.name] or now
                )
                if now - superseded_at >= grace_period.total_seconds():
                    folder.remove()
                    del self._own_versions[folder.name]

    def _version_folders(self) -> list[StoragePath]:
        return self.folder.glob("v[0-9]*")

    def _next_version_name(self) -> str:
        latest_number = max(
            (int(folder.name[1:]) for folder in self._version_folders()), default=0
        )
        return f"v{latest_number + 1:010d}"

    def _write(self, rows: DataFrame, version_name: str, *partition_by: str) -> int:
        observed_df, observation = observe_metrics(rows, rows=F.count("*"))
        writer = observed_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            *partition_by
        )
        writer.parquet(str(self.folder / version_name))
        self._own_versions[version_name] = None
        return observation.get["rows"]

    def _read_parts(self, parts: Iterable[str], schema: Schema) -> DataFrame:
        paths = [str(self.folder / part) for part in parts]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class BucketedTable(StoredTable):
    """A large table partitioned into buckets, so that updates rewrite only the affected ones.

    The integer `key` is grouped into ranges of `ids_per_range` consecutive values. Changes cluster
    around recent IDs, so they affect few ranges. Ranges map to buckets modulo BUCKETS, which bounds
    the size of any bucket list. Use wider ranges if a table has far more ranges than buckets.
    """

    def __init__(
        self, folder: StoragePath, key: ColumnOrName, ids_per_range: int = IDS_PER_RANGE
    ):
        super().__init__(folder)
        self._ids_per_range = ids_per_range
        self._id = F.coalesce(column(key), F.lit(0))
        self.bucket = F.pmod(F.floor(self._id / ids_per_range), F.lit(BUCKETS))

    def buckets_of(self, rows: DataFrame) -> list[str]:
        return [str(row[0]) for row in rows.select(self.bucket).distinct().collect()]

    def read_buckets(self, buckets: Iterable[str], schema: Schema) -> DataFrame:
        return self._read_parts(self._parts_in(buckets).values(), schema)

    def replace_buckets(
        self, buckets: Sequence[str], rows: DataFrame, **notes: Any
    ) -> TableVersion:
        """Replace the given buckets with `rows`. Every row must belong to one of those buckets."""
        return self.publish(self.draft_buckets(buckets, rows, **notes))

    def draft_buckets(
        self, buckets: Sequence[str], rows: DataFrame, **notes: Any
    ) -> TableVersion:
        draft = self.draft_in_buckets(rows, notes)
        if unexpected_buckets := sorted(draft.parts.keys() - set(buckets)):
            raise ValueError(
                f"Rows belong to buckets that are not being replaced: {unexpected_buckets}"
            )
        parts = self._current_parts()
        replaced_parts = self._parts_in(buckets)
        unchanged_parts = {
            name: part for name, part in parts.items() if name not in replaced_parts
        }
        return dataclasses.replace(draft, parts=unchanged_parts | draft.parts)

    def add(self, rows: DataFrame) -> TableVersion:
        """Append rows to their buckets atomically, without rewriting existing data."""
        draft = self.draft_in_buckets(rows, {})
        new_parts = {
            f"{bucket}/{draft.name}": part for bucket, part in draft.parts.items()
        }
        return self.publish(
            dataclasses.replace(draft, parts=self._current_parts() | new_parts)
        )

    def merge(
        self,
        changes_df: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> list[str]:
        """Upsert changes by applying `resolve` to their union with the existing rows.

        Returns all buckets present in `changes_df`, which is evaluated several times. Buckets that
        gain no new or updated rows, as is typical of late or duplicate data, are not rewritten.
        """
        buckets = changed_buckets = self.buckets_of(changes_df)
        if self._parts_in(buckets):
            existing_df = self.read_buckets(buckets, changes_df.schema)
            keys_df = changes_df.select(self._id.alias("_id")).distinct()
            matched_df = existing_df.join(
                keys_df, self._id == F.col("_id"), "left_semi"
            )
            changed_buckets = self.buckets_of(
                resolve(matched_df.unionByName(changes_df)).subtract(matched_df)
            )
        if changed_buckets:
            updates_df = changes_df.where(
                self.bucket.isin([int(bucket) for bucket in changed_buckets])
            )
            combined_df = self.read_buckets(
                changed_buckets, changes_df.schema
            ).unionByName(updates_df)
            self.replace_buckets(changed_buckets, resolve(combined_df), **notes)
        return buckets

    def draft_in_buckets(
        self, rows: DataFrame, notes: Mapping[str, Any]
    ) -> TableVersion:
        """Stage an unpublished version containing only `rows`, with one partition per bucket."""
        name = self._next_version_name()
        bucketed_df = rows.withColumn("_bucket", self.bucket).hint(
            "rebalance", "_bucket"
        )
        rows_written = self._write(bucketed_df, name, "_bucket")
        parts = {
            folder.name.removeprefix("_bucket="): f"{name}/{folder.name}"
            for folder in (self.folder / name).glob("_bucket=*")
        }
        notes = {**notes, "ids_per_range": self._ids_per_range}
        return TableVersion(name, rows.schema, parts, rows_written, notes)

    def _parts_in(self, buckets: Iterable[str]) -> dict[str, str]:
        bucket_set = set(buckets)
        parts = self._current_parts()
        return {
            name: part
            for name, part in parts.items()
            if name.partition("/")[0] in bucket_set
        }

    def _current_parts(self) -> Mapping[str, str]:
        version = self.current()
        if version and version.notes.get("ids_per_range") != self._ids_per_range:
            raise ValueError(
                f"{self.folder} is not stored in ranges of {self._ids_per_range} ids"
            )
        return version.parts if version else {}


class AppendLog:
    """An append-only Parquet table with an explicit schema."""

    def __init__(self, folder: StoragePath, schema: Schema):
        self.folder = folder
        self.schema = schema

    def append(self, rows: DataFrame) -> None:
        """Append rows in bulk. Missing columns become null."""
        conform_to_schema(rows, self.schema).write.mode("append").parquet(
            str(self.folder)
        )

    def append_records(self, records: Sequence[Sequence[Any]]) -> None:
        """Append a small batch of control records as a single file.

        No Spark job is started, so this works from multiple threads and when executors are failing.
        """
        if records:
            buffer = pa.BufferOutputStream()
            pq.write_table(create_arrow_table(records, self.schema), buffer)
            file_path = self.folder / f"part-{uuid.uuid4().hex}.parquet"
            file_path.create(buffer.getvalue().to_pybytes())

    def read(self) -> DataFrame:
        spark = self.folder.spark
        if not self.folder.exists():
            return create_small_dataframe(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(str(self.folder))
