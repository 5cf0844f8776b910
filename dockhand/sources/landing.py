"""The landing area, which stores extracts partitioned by entity, date and run.

    <entity>/extract_date=2025-01-01/run=3/attempt=<id>/part-*

An attempt supersedes all earlier attempts for the same entity and run, regardless of date. Those
stay on storage as `_replaced-<id>`, and unfinished attempts are staged as `_draft-<id>`. Spark,
Hive and similar engines skip such names, so a plain CSV read of an entity's folder returns every
row once. Each attempt's manifest records a digest per file, which is used to detect later changes.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dockhand.operators.projection import with_run_id, union_all
from dockhand.runtime import next_monotonic_id
from dockhand.sources.extracts import ExtractFormat
from dockhand.sources.files import digests, is_marker_file
from dockhand.storage import ChecksumMismatchError, StoragePath, StoredFile

MANIFEST = "_landed.json"


@dataclass(frozen=True)
class Batch:
    """One attempt at landing an entity's extract for a run. Later attempts have higher IDs.

    `digests` is keyed by file name, and is None for batches that predate digest recording.
    """

    entity: str
    extract_date: date
    run_id: int
    attempt: int
    rows: int
    schema: StructType
    extract_format: ExtractFormat
    digests: Mapping[str, str] | None = None

    def to_json(self) -> dict[str, Any]:
        return vars(self) | {
            "extract_date": self.extract_date.isoformat(),
            "schema": self.schema.jsonValue(),
            "extract_format": asdict(self.extract_format),
        }

    @classmethod
    def from_json(cls, manifest: dict[str, Any]) -> Batch:
        parsed_fields = {
            "extract_date": date.fromisoformat(manifest["extract_date"]),
            "schema": StructType.fromJson(manifest["schema"]),
            "extract_format": ExtractFormat(**manifest["extract_format"]),
        }
        return cls(**manifest | parsed_fields)


@dataclass(frozen=True)
class Inspection:
    """The names of the files that differ between an attempt's folder and its manifest.

    If the manifest is missing or unreadable, `batch` is None and only the manifest is reported.
    """

    folder: StoragePath
    batch: Batch | None
    changed: Collection[str] = ()
    missing: Collection[str] = ()
    unexpected: Collection[str] = ()

    @property
    def damage(self) -> list[str]:
        """An error message for each changed, missing or unexpected file."""
        files_by_issue = {
            "has changed since it landed": self.changed,
            "is missing": self.missing,
            "was never landed": self.unexpected,
        }
        return sorted(
            f"{self.folder / name} {issue}"
            for issue, names in files_by_issue.items()
            for name in names
        )


class LandingArea:
    def __init__(
        self, folder: StoragePath, extract_format: ExtractFormat = ExtractFormat()
    ):
        self.folder = folder
        self.extract_format = extract_format

    def land(
        self, entity: str, extract_date: date, run_id: int, rows: DataFrame
    ) -> Batch:
        """Add the run ID to the rows and publish them as the entity's batch for this run."""
        return self.publish(self.draft(entity, extract_date, run_id, rows))

    def draft(
        self, entity: str, extract_date: date, run_id: int, rows: DataFrame
    ) -> Batch:
        """Stage the rows, with the run ID added, as a new attempt that is hidden until published."""
        output_df = with_run_id(rows, run_id)
        attempt_id = next_monotonic_id()
        folder = self._run_folder(entity, extract_date, run_id) / f"_draft-{attempt_id}"
        row_count = self.extract_format.write(output_df, folder)
        metadata = (
            row_count,
            output_df.schema,
            self.extract_format,
            *_compute_file_digests([folder]),
        )
        return Batch(entity, extract_date, run_id, attempt_id, *metadata)

    def publish(self, batch: Batch) -> Batch:
        previous_attempts = (self.folder / batch.entity).glob(
            f"*/run={batch.run_id}/attempt=*"
        )
        draft_folder = self.folder_of(batch).parent / f"_draft-{batch.attempt}"
        (draft_folder / MANIFEST).create_json(batch.to_json())
        draft_folder.move_to(self.folder_of(batch))
        for folder in previous_attempts:
            folder.move_to(
                folder.parent / folder.name.replace("attempt=", "_replaced-")
            )
        return batch

    def entities(self) -> list[str]:
        return self.folder.names()

    def attempts(self, entity: str) -> list[StoragePath]:
        """Return the entity's latest attempt folder for each run, in landing order."""
        folders = (self.folder / entity).glob("extract_date=*/run=*/attempt=*")
        latest_by_run = {
            get_attempt_run_id(folder): folder
            for folder in sorted(folders, key=_parse_folder_number)
        }
        return sorted(latest_by_run.values(), key=_parse_folder_number)

    def batches(self, entity: str) -> list[Batch]:
        """Return the entity's batch for each run, in landing order."""
        return list(map(_read_manifest, self.attempts(entity)))

    def newest(self, entity: str) -> Batch | None:
        """Return the last batch to land. After reprocessing, it may not have the highest run ID."""
        attempts = self.attempts(entity)
        return _read_manifest(attempts[-1]) if attempts else None

    def files_of(self, batch: Batch) -> list[StoredFile]:
        """List the data files currently in a batch's folder."""
        return _list_data_files(self.folder_of(batch))

    def superseded(self, entity: str) -> list[StoragePath]:
        """List the folders of superseded attempts, for a retention job to delete."""
        return (self.folder / entity).glob("*/run=*/_replaced-*")

    def read(self, batches: Iterable[Batch]) -> DataFrame:
        """Read one or more batches as typed rows, with one scan per distinct format and schema."""
        folders_by_layout: dict[tuple[ExtractFormat, StructType], list[StoragePath]] = (
            {}
        )
        for batch in batches:
            layout = (batch.extract_format, batch.schema)
            folders_by_layout.setdefault(layout, []).append(self.folder_of(batch))
        return union_all(
            extract_format.read(self.folder.spark, schema, *folders)
            for (extract_format, schema), folders in folders_by_layout.items()
        )

    def folder_of(self, batch: Batch) -> StoragePath:
        run_folder = self._run_folder(batch.entity, batch.extract_date, batch.run_id)
        return run_folder / f"attempt={batch.attempt}"

    def _run_folder(self, entity: str, extract_date: date, run_id: int) -> StoragePath:
        return self.folder / f"{entity}/extract_date={extract_date}/run={run_id}"


def get_attempt_run_id(attempt_folder: StoragePath) -> int:
    """Return the ID of the run that an attempt folder belongs to."""
    return _parse_folder_number(attempt_folder.parent)


def inspect_attempts(attempt_folders: Sequence[StoragePath]) -> list[Inspection]:
    """Verify each attempt's files against its manifest, reading all files in a single job."""
    return list(
        map(
            _compare_with_manifest,
            attempt_folders,
            _compute_file_digests(attempt_folders),
        )
    )


def _compare_with_manifest(folder: StoragePath, found: Mapping[str, str]) -> Inspection:
    if not (folder / MANIFEST).exists():
        return Inspection(folder, None, missing=[MANIFEST])
    try:
        batch = _read_manifest(folder)
    except (ChecksumMismatchError, KeyError, TypeError, ValueError):
        return Inspection(folder, None, changed=[MANIFEST])
    if (expected := batch.digests) is None:
        return Inspection(folder, batch)
    changed = {
        name for name in found.keys() & expected.keys() if found[name] != expected[name]
    }
    return Inspection(
        folder, batch, changed, expected.keys() - found, found.keys() - expected
    )


def _parse_folder_number(folder: StoragePath) -> int:
    return int(folder.name.partition("=")[2])


def _read_manifest(folder: StoragePath) -> Batch:
    return Batch.from_json((folder / MANIFEST).read_json())


def _list_data_files(folder: StoragePath) -> list[StoredFile]:
    return [
        file
        for file in folder.files()
        if file.name != MANIFEST and not is_marker_file(file)
    ]


def _compute_file_digests(folders: Sequence[StoragePath]) -> list[dict[str, str]]:
    """Return a mapping from file name to digest for each folder."""
    if not folders:
        return []
    listings = [
        (f"{folder.qualified()}/", _list_data_files(folder)) for folder in folders
    ]
    digests_by_location = digests(
        folders[0].spark, [file for _, files in listings for file in files]
    )
    return [
        {
            file.location.removeprefix(prefix): digests_by_location[file.location]
            for file in files
        }
        for prefix, files in listings
    ]
