"""Build the job log by aggregating loader events into one row per entity load attempt.

Events are ordered by `event_id` only, because their timestamps may be missing or late. Duplicate
events have no effect, and event names are case-insensitive.
"""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhand.functions.text import ascii_upper


class RunMode(StrEnum):
    NORMAL = "Normal"
    REPROCESS = "Re-Process"


class Status(StrEnum):
    IN_PROGRESS = "In-Progress"
    ERROR = "Error"
    SUCCESS = "SUCCESS"


class Event(StrEnum):
    """Events that start and end an attempt. Only OPEN carries the run ID and entity."""

    OPEN = "OPEN"
    ERROR = "ERROR"
    COMPLETED = "COMPLETED"


@dataclass(frozen=True)
class Phase:
    """A timed phase of an attempt, with the names of its start and end events."""

    name: str
    start: str
    end: str


EXTRACT = Phase("extract", "EXTRACTSTART", "EXTRACTEND")
LANDING = Phase("landing", "LANDSTART", "LANDEND")
LOAD = Phase("load", "LOADSTART", "LOADEND")
PHASES = (EXTRACT, LANDING, LOAD)


def uppercase_event_names(events: DataFrame) -> DataFrame:
    return events.withColumn("event_name", ascii_upper("event_name"))


def event_id_if_named(*names: str) -> Column:
    """Return `event_id` for events with these names, else null, so `min_by`/`max_by` skip others."""
    return F.when(F.col("event_name").isin(*map(str, names)), F.col("event_id"))


def last_event_time(*names: str) -> Column:
    """Return an aggregate for the last non-null timestamp among events with these names."""
    return F.max_by(
        "event_time", F.when(F.col("event_time").isNotNull(), event_id_if_named(*names))
    )


def attempts(events: DataFrame, **further: Column) -> DataFrame:
    """Return one row per job that has an OPEN event, with any extra aggregates in `further`.

    `runid`, `entity`, `run_mode` and `opened_at` come from the first OPEN. `job_status` is derived
    from the last ERROR or COMPLETED, so an attempt can still succeed after an error.
    """
    open_event_id = event_id_if_named(Event.OPEN)
    end_event_id = event_id_if_named(Event.ERROR, Event.COMPLETED)
    is_completed = F.max_by(F.col("event_name") == Event.COMPLETED, end_event_id)
    status = F.when(is_completed, Status.SUCCESS).when(~is_completed, Status.ERROR)
    events_by_job = uppercase_event_names(events).groupBy("job_id")
    return (
        events_by_job.agg(
            *(
                F.min_by(name, open_event_id).alias(name)
                for name in ("runid", "entity", "run_mode")
            ),
            F.min_by("event_time", open_event_id).alias("opened_at"),
            status.otherwise(Status.IN_PROGRESS).alias("job_status"),
            *(aggregate.alias(name) for name, aggregate in further.items()),
            F.count(open_event_id).alias("openings"),
        )
        .where(F.col("openings") > 0)
        .drop("openings")
    )


def job_log(events: DataFrame) -> DataFrame:
    """Return attempts with each phase's start and end times. Load includes post-load steps."""
    return attempts(
        events,
        extract_start=last_event_time(EXTRACT.start),
        extract_end=last_event_time(EXTRACT.end),
        landing_start=last_event_time(LANDING.start),
        landing_end=last_event_time(LANDING.end),
        load_start=last_event_time(LOAD.start),
        load_end=last_event_time(LOAD.end, Event.COMPLETED),
    ).drop("opened_at")
