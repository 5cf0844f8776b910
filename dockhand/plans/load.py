"""Orchestration of a single load run.

Each entity is extracted once into a typed draft table version, which is landed as CSV files and
then published as the staging table. A fact's watermark advances only after its post-load steps
finish. Every step overwrites its own earlier output, so a run killed at any point can be restarted.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import functions as F

from dockhand.functions.columns import column
from dockhand.functions.secrets import redact_credentials
from dockhand.operators.projection import normalize, with_run_id
from dockhand.plans.audit import JobLogger
from dockhand.plans.entity import Attempt, Entity, EntityKind, Run
from dockhand.plans.job_log import EXTRACT, LANDING, LOAD, RunMode, Status
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import run_concurrently, observe_metrics
from dockhand.sources.landing import Batch
from dockhand.sources.stored import TableVersion
from dockhand.sources.tables import Source, Tables, open_source

_LOG = logging.getLogger(__name__)


class LoadError(Exception):
    """Raised when a run or one of its entities fails."""


# Callback for reporting a failure from a job that still returns its DataFrame.
FailureHandler = Callable[[LoadError], object]


def log_failure(error: LoadError) -> None:
    _LOG.error("%s", error)


def format_error(error: Exception) -> str:
    """Format an exception for logging, with credentials redacted."""
    return redact_credentials(f"{type(error).__name__}: {error}")


@dataclass(frozen=True)
class EntityOutcome:
    """An entity's load result: its landed batch, if any, and resulting staging table and watermark."""

    entity: Entity
    batch: Batch | None
    staged: TableVersion | None
    mark: datetime | None
    error: str | None

    @property
    def status(self) -> Status:
        return Status.SUCCESS if self.error is None else Status.ERROR


@dataclass(frozen=True)
class RunReport:
    run: Run
    outcomes: Sequence[EntityOutcome]

    @property
    def failures(self) -> list[EntityOutcome]:
        return [outcome for outcome in self.outcomes if outcome.status is Status.ERROR]

    @property
    def error(self) -> LoadError | None:
        causes = "\n".join(
            f"{failure.entity.name}: {failure.error}" for failure in self.failures
        )
        return LoadError(f"Run {self.run.run_id} failed.\n{causes}") if causes else None

    def raise_on_failure(self) -> None:
        if self.error:
            raise self.error


def run_load(
    warehouse: Warehouse, source: Source, entities: Sequence[Entity], run: Run
) -> RunReport:
    """Load dimensions, then flat files, then facts, and report each entity's outcome.

    All entities are first extracted concurrently. A failed entity is skipped while the others
    continue, except that no fact is landed or loaded if a dimension failed. Once a kind is staged,
    its post-load steps run in the order of `entities`, so later steps can depend on earlier ones.
    """
    if len({entity.name.lower() for entity in entities}) < len(entities):
        raise ValueError("A run can load each entity only once")
    tables = open_source(warehouse.spark, source)
    all_loaders = [_EntityLoader(warehouse, tables, entity, run) for entity in entities]
    run_concurrently(warehouse.spark, [loader.prepare for loader in all_loaders])
    outcomes: list[EntityOutcome] = []
    failed_dimensions: list[str] = []
    for kind in EntityKind:
        loaders = [
            loader
            for loader, entity in zip(all_loaders, entities)
            if entity.kind is kind
        ]
        if kind is EntityKind.FACT and failed_dimensions:
            for loader in loaders:
                loader.block(failed_dimensions)
        run_concurrently(warehouse.spark, [loader.stage for loader in loaders])
        outcomes += [loader.finish() for loader in loaders]
        if kind is EntityKind.DIMENSION:
            failed_dimensions = [
                outcome.entity.name for outcome in outcomes if outcome.error
            ]
    warehouse.refresh_views()
    return RunReport(run, outcomes)


def land_only(
    warehouse: Warehouse, source: Source, entities: Sequence[Entity], run: Run
) -> RunReport:
    """Extract and land entities without updating their staging tables or watermarks."""
    tables = open_source(warehouse.spark, source)
    loaders = [_EntityLoader(warehouse, tables, entity, run) for entity in entities]
    return RunReport(
        run, run_concurrently(warehouse.spark, [loader.land_only for loader in loaders])
    )


def reprocess(
    warehouse: Warehouse, source: Source, entities: Sequence[Entity], run: Run
) -> RunReport:
    """Reload entities under an existing run ID, replacing the batches that run landed for them.

    A fact resumes from its current watermark, and only dimensions in `entities` can block it.
    """
    if run.run_id not in warehouse.audit.run_ids():
        raise LoadError(f"There is no run {run.run_id} to re-process")
    return run_load(warehouse, source, entities, replace(run, mode=RunMode.REPROCESS))


def backfill(
    warehouse: Warehouse,
    source: Source,
    entities: Sequence[Entity],
    run_times: Iterable[datetime],
    first_run_id: int | None = None,
) -> list[RunReport]:
    """Run one load per run time, reading documents as of that time. Raise if a run fails."""
    tables = open_source(warehouse.spark, source)
    reports = []
    for run_id, run_time in enumerate(
        run_times, first_run_id or next_run_id(warehouse)
    ):
        report = run_load(
            warehouse, tables, entities, Run(run_id, run_time, point_in_time=True)
        )
        report.raise_on_failure()
        reports.append(report)
    return reports


def next_run_id(warehouse: Warehouse) -> int:
    """Return the highest run ID in the job log plus one."""
    return max(warehouse.audit.run_ids(), default=0) + 1


class _EntityLoader:
    """Runs the load steps for one entity, skipping the remaining steps after the first error."""

    def __init__(self, warehouse: Warehouse, tables: Tables, entity: Entity, run: Run):
        self._warehouse = warehouse
        self._tables = tables
        self._entity = entity
        self._run = run
        self._job = JobLogger(warehouse.audit, run.run_id, entity.name, run.mode)
        self._mark: datetime | None = None
        self._newest_extracted: datetime | None = None
        self._staging = warehouse.staging(entity.name)
        self._draft: TableVersion | None = None
        self._staged: TableVersion | None = None
        self._batch: Batch | None = None
        self._error: str | None = None
        self._step(self._read_mark)

    def block(self, failed_dimensions: Sequence[str]) -> None:
        def raise_upstream_failure() -> None:
            raise LoadError(
                f"Not loaded, because of the failure of {', '.join(failed_dimensions)}"
            )

        self._step(raise_upstream_failure)

    def prepare(self) -> None:
        """Run the steps that do not depend on other entities."""
        self._step(self._extract)
        if self._entity.kind is not EntityKind.FACT:
            self._step(self._land)

    def stage(self) -> None:
        if self._batch is None:
            self._step(self._land)
        self._step(self._replace_staging)

    def finish(self) -> EntityOutcome:
        self._step(self._run_post_load)
        self._step(self._commit)
        return self._outcome()

    def land_only(self) -> EntityOutcome:
        self._step(self._extract)
        self._step(self._land)
        self._step(self._job.complete)
        return self._outcome()

    def _outcome(self) -> EntityOutcome:
        staged = self._staged or self._staging.current()
        return EntityOutcome(self._entity, self._batch, staged, self._mark, self._error)

    def _step(self, step_fn: Callable[[], None]) -> None:
        if self._error is not None:
            return
        try:
            step_fn()
        except Exception as error:
            self._error = format_error(error)
            _LOG.error(
                "Run %s, %s: %s", self._run.run_id, self._entity.name, self._error
            )
            self._job.fail(self._error)

    def _attempt(self) -> Attempt:
        args = self._entity, self._run, self._tables, self._warehouse, self._job
        return Attempt(*args, self._mark, self._draft)

    def _is_empty_delta(self) -> bool:
        """Check for an empty delta, which leaves staging unchanged. An empty snapshot clears it."""
        return self._entity.mark_column is not None and self._batch.rows == 0

    def _read_mark(self) -> None:
        entity = self._entity
        watermarks = self._warehouse.marks
        if entity.mark_column:
            self._mark = (
                watermarks.current(entity.name, entity.targets) or entity.first_mark
            )

    def _extract(self) -> None:
        entity, attempt = self._entity, self._attempt()
        with self._job.phase(EXTRACT):
            df, observation = entity.extract(attempt), None
            if entity.mark_column:
                # Observe the maximum during the write, before the layout drops fractional seconds.
                max_timestamp = F.max(column(entity.mark_column).cast("timestamp_ntz"))
                df, observation = observe_metrics(df, newest=max_timestamp)
            if entity.layout:
                df = normalize(df, entity.layout)
            attempt.announce(entity.post_load, df.schema)
            write_draft = partial(
                self._staging.draft, with_run_id(df, self._run.run_id)
            )
            self._draft, *_ = run_concurrently(
                self._warehouse.spark, [write_draft, *attempt.side_jobs]
            )
            if observation and self._draft.rows_written:
                self._newest_extracted = observation.get["newest"]

    def _land(self) -> None:
        landing, run = self._warehouse.landing, self._run
        with self._job.phase(LANDING):
            df = self._staging.read_version(self._draft)
            self._batch = landing.land(
                self._entity.name, run.time.date(), run.run_id, df
            )
            self._job.info(
                f"{self._batch.rows} row(s) landed in {landing.folder_of(self._batch)}"
            )

    def _replace_staging(self) -> None:
        if self._is_empty_delta():
            return
        with self._job.phase(LOAD):
            metadata = {"run_id": self._run.run_id, "attempt": self._batch.attempt}
            self._staged = self._staging.publish(replace(self._draft, notes=metadata))
            self._job.info(f"{self._staged.rows_written} row(s) staged.")

    def _run_post_load(self) -> None:
        if self._entity.post_load:
            self._job.stage = "post-load"
            self._attempt().carry_on(self._entity.post_load)

    def _commit(self) -> None:
        entity = self._entity
        watermarks = self._warehouse.marks
        if entity.mark_column:
            self._job.stage = "commit"
            watermark = max(self._mark, self._newest_extracted or self._mark)
            watermarks.commit(
                entity.name, self._run.run_id, self._mark, watermark, entity.targets
            )
            self._mark = watermark
            self._job.info(f"The mark is {watermark}.")
        self._job.complete()
