"""Integrity checks that detect corrupt landed batches before they are needed for restaging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dockhand.plans.load import LoadError
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import create_small_dataframe
from dockhand.sources.landing import Inspection, inspect_attempts, get_attempt_run_id

# A batch is unverified if it was landed before digests were recorded.
INTACT = "intact"
DAMAGED = "damaged"
UNVERIFIED = "unverified"

_REPORT_SCHEMA = (
    "entity string, run_id int, folder string, rows_landed bigint, verdict string,"
    " changed array<string>, missing array<string>, unexpected array<string>"
)


def inspect_landing(
    warehouse: Warehouse, entities: Sequence[str] | None = None
) -> list[tuple[str, Inspection]]:
    """Return an (entity, inspection) pair for each run's batch. Defaults to all entities.

    A single job reads all files by byte range and shuffles only a few sums per range. It continues
    after finding corruption, so every problem is reported. Raises LoadError if a requested entity
    has no landed batches.
    """
    landing = warehouse.landing
    attempts = {
        entity: landing.attempts(entity) for entity in entities or landing.entities()
    }
    if missing_entities := [
        entity for entity in entities or () if not attempts[entity]
    ]:
        raise LoadError(f"No batch of {', '.join(missing_entities)} has landed")
    entity_by_folder = {
        folder: entity for entity, folders in attempts.items() for folder in folders
    }
    return list(
        zip(entity_by_folder.values(), inspect_attempts(list(entity_by_folder)))
    )


def build_verification_report(
    warehouse: Warehouse, entities: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per landed batch with its verdict and changed, missing or unexpected files."""

    def build_row(entity: str, inspection: Inspection) -> tuple:
        batch_fields = (
            entity,
            get_attempt_run_id(inspection.folder),
            inspection.folder.uri,
            inspection.batch and inspection.batch.rows,
        )
        file_lists = map(
            sorted, (inspection.changed, inspection.missing, inspection.unexpected)
        )
        return *batch_fields, get_verdict(inspection), *file_lists

    rows = (build_row(*result) for result in inspect_landing(warehouse, entities))
    return create_small_dataframe(warehouse.spark, rows, _REPORT_SCHEMA)


def get_verdict(inspection: Inspection) -> str:
    if inspection.damage:
        return DAMAGED
    return UNVERIFIED if inspection.batch.digests is None else INTACT
