"""Warehouse directory layout and SQL table names."""

import re

from pyspark.sql import SparkSession

from dockhand.plans.audit import AuditTrail
from dockhand.plans.marks import WatermarkStore
from dockhand.runtime import next_monotonic_id
from dockhand.sources.extracts import ExtractFormat
from dockhand.sources.landing import LandingArea
from dockhand.sources.stored import StoredTable
from dockhand.sources.views import create_schema, define_view
from dockhand.storage import Location, StoragePath, scratch_folder


class Warehouse:
    """Provides access to all data stored by the loader under one root folder.

    If `folder` is omitted, a scratch warehouse is created for a trial run. Set `landing_folder` to
    land extracts outside the root.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location | None = None,
        *,
        landing_folder: Location | None = None,
        extract_format: ExtractFormat = ExtractFormat(),
    ):
        self.spark = spark
        self.folder = (
            scratch_folder(spark) if folder is None else StoragePath(spark, folder)
        )
        landing_path = StoragePath(spark, landing_folder or self.folder / "landing")
        self.landing = LandingArea(landing_path, extract_format)
        self.marks = WatermarkStore(self.folder / "marks")
        self.audit = AuditTrail(self.folder / "audit")

    def staging(self, entity: str) -> StoredTable:
        """Return the entity's staging table: its latest dimension snapshot or fact delta."""
        return StoredTable(self.folder / "staging" / entity)

    def quarantine(self, entity: str) -> StoredTable:
        """Return the table of files the entity's latest load rejected, with reason and content."""
        return StoredTable(self.folder / "quarantine" / entity)

    def table(self, name: str) -> StoredTable:
        """Return a final-layer table, as published by a post-load step or a job."""
        return StoredTable(self.folder / "tables" / name)

    def new_export_folder(self, name: str) -> StoragePath:
        """Return a new export path for downstream systems, with a monotonically increasing id."""
        return self.folder / "exports" / name / str(next_monotonic_id())

    def model_folder(self, name: str) -> StoragePath:
        return self.folder / "models" / name

    def superseded(self) -> list[StoragePath]:
        """Return the paths of superseded attempts and table versions, which are no longer read."""
        entities = self.landing.entities()
        tables = map(StoredTable, self.folder.glob("{staging,quarantine,tables}/*"))
        attempts = [
            path for entity in entities for path in self.landing.superseded(entity)
        ]
        return attempts + [path for table in tables for path in table.superseded()]

    def catalog(self) -> dict[str, StoredTable]:
        """Map SQL names to tables: `<name>` for final tables and `staged_<entity>` for staging."""
        staged = {f"staged_{path.name}": path for path in self.folder.glob("staging/*")}
        final = {path.name: path for path in self.folder.glob("tables/*")}
        return {
            name.lower(): StoredTable(path) for name, path in (staged | final).items()
        }

    def expose(self, schema: str) -> None:
        """Create SQL views: staging as `<schema>.<entity>`, and final tables in `<schema>_final`.

        The schema name is persisted, and every load refreshes its views to point at the new data.
        """
        if not re.fullmatch(r"[A-Za-z]\w*", schema, re.ASCII):
            raise ValueError(f"{schema!r} cannot name a schema")
        if not (marker := self.folder / f"schemas/{schema}/_exposed").exists():
            marker.create(b"")
        self.refresh_views()

    def refresh_views(self) -> None:
        """Define each exposed schema's views in this session over the current table versions."""
        for schema_dir in self.folder.glob("schemas/*"):
            staging_schema = schema_dir.name
            final_schema = f"{schema_dir.name}_final"
            for schema in (staging_schema, final_schema):
                create_schema(schema, schema_dir / schema)
            for entity in (self.folder / "staging").names():
                table = self.staging(entity)
                # A fact with only empty deltas has no staged version, so use its landed schema.
                if metadata := table.current() or self.landing.newest(entity):
                    define_view(staging_schema, table, metadata.schema)
            for table in map(StoredTable, self.folder.glob("tables/*")):
                if version := table.current():
                    define_view(final_schema, table, version.schema)
