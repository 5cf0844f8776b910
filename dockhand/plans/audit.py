"""Audit trail for load runs: job events, messages and post-load step results.

The log directories use the same naming as source tables, so the jobs in `dockhand.monitoring` can
read a warehouse's audit directory directly.
"""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame

from dockhand.functions.secrets import mask_access_keys, redact_credentials
from dockhand.plans.job_log import Event, Phase, job_log
from dockhand.runtime import next_monotonic_id
from dockhand.sources.stored import AppendLog
from dockhand.storage import StoragePath

JOB_EVENTS_SCHEMA = (
    "event_id bigint, job_id bigint, event_name string, event_time timestamp_ntz,"
    " runid bigint, entity string, run_mode string"
)
MESSAGES_SCHEMA = (
    "runid bigint, message_desc string, target_table string, message_stage string,"
    " message_type string, message_timestamp timestamp_ntz"
)
STEP_RESULTS_SCHEMA = (
    "job_id bigint, run_id int, entity string, step_no int, label string, table_name string,"
    " outcome string, step_rows bigint"
)


def now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class AuditTrail:
    def __init__(self, folder: StoragePath):
        self.events = AppendLog(folder / "job_events.parquet", JOB_EVENTS_SCHEMA)
        self.messages = AppendLog(folder / "message_log.parquet", MESSAGES_SCHEMA)
        self.steps = AppendLog(folder / "step_log.parquet", STEP_RESULTS_SCHEMA)
        # One empty marker file per run, so run IDs can be listed without scanning the logs.
        self._runs = folder / "runs"
        self._registering = Lock()

    def register_run(self, run_id: int) -> None:
        with self._registering, suppress(FileExistsError):
            (self._runs / str(run_id)).create(b"")

    def run_ids(self) -> set[int]:
        return {int(name) for name in self._runs.names()}

    def job_log(self) -> DataFrame:
        """Return one row per entity load attempt, with its status and phase timestamps."""
        return job_log(self.events.read())

    def append_messages(self, messages_df: DataFrame) -> None:
        """Append messages in bulk, masking access keys before writing."""
        self.messages.append(
            messages_df.withColumn("message_desc", mask_access_keys("message_desc"))
        )


class JobLogger:
    """Logs the events and messages of a single entity load attempt.

    Events are flushed at the start of each phase, so the log shows how far a killed run got.
    Messages are flushed when the attempt ends. Each message is tagged with the current `stage`.
    """

    def __init__(
        self, audit_trail: AuditTrail, run_id: int, entity: str, run_mode: str
    ):
        audit_trail.register_run(run_id)
        self.job_id = next_monotonic_id()
        self.stage = "start"
        self._trail = audit_trail
        self._run_id = run_id
        self._entity = entity
        self._events = [
            (
                next_monotonic_id(),
                self.job_id,
                Event.OPEN,
                now(),
                run_id,
                entity,
                run_mode,
            )
        ]
        self._messages: list[tuple] = []

    @contextmanager
    def phase(self, phase: Phase) -> Iterator[None]:
        """Log a phase's start and end events. No end event is logged if the phase raises."""
        self.stage = phase.name
        self._event(phase.start)
        self._write_events()
        yield
        self._event(phase.end)

    def info(self, message: str) -> None:
        self._message("info", message)

    def complete(self) -> None:
        self._end(Event.COMPLETED)

    def fail(self, message: str) -> None:
        self._message("error", message)
        self._end(Event.ERROR)

    def _event(self, name: str) -> None:
        self._events.append(
            (next_monotonic_id(), self.job_id, name, now(), None, None, None)
        )

    def _message(self, level: str, message: str) -> None:
        message = redact_credentials(message)
        self._messages.append(
            (self._run_id, message, self._entity, self.stage, level, now())
        )

    def _write_events(self) -> None:
        self._trail.events.append_records(self._events)
        self._events = []

    def _end(self, event: Event) -> None:
        self._trail.messages.append_records(self._messages)
        self._messages = []
        self._event(event)
        self._write_events()
