"""Streaming jobs that monitor the loader's own logs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.times import cast_to_date, timestamp_ntz_literal
from dockhand.monitoring.messages import is_error
from dockhand.operators.sessions import sessionize_slots, time_slot_index
from dockhand.plans.audit import JOB_EVENTS_SCHEMA, MESSAGES_SCHEMA
from dockhand.plans.job_log import Event, event_id_if_named, uppercase_event_names
from dockhand.runtime import to_struct_type, materialize, materialize_with_metrics
from dockhand.sources.stored import BUCKETS, IDS_PER_RANGE
from dockhand.storage import Location
from dockhand.streaming.job import StreamingJob


class StalledJobs(StreamingJob):
    """Alerts on unfinished job attempts that have logged no events for over `stall_timeout`.

    Inactivity is measured against the maximum event time seen rather than processing time, so
    replays produce the same alerts. A late-arriving terminal event clears the job's alert.
    """

    input_schema = JOB_EVENTS_SCHEMA
    _UNFINISHED = (
        "job_id bigint, runid bigint, entity string, last_event string, last_seen timestamp_ntz,"
        " is_stalled boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        stall_timeout: timedelta = timedelta(hours=1),
        ids_per_range: int = IDS_PER_RANGE,
    ):
        super().__init__(spark, folder)
        self._patience = stall_timeout
        self._jobs = self._bucketed_table("jobs", "job_id", ids_per_range)
        self._unfinished = self._bucketed_table("unfinished", "job_id", ids_per_range)

    def apply(self, batch_df: DataFrame) -> None:
        events_df = uppercase_event_names(batch_df).select(
            "job_id",
            "runid",
            "entity",
            F.col("event_name").alias("last_event"),
            F.col("event_time").alias("last_seen"),
            F.col("event_id").alias("last_id"),
            event_id_if_named(Event.OPEN).alias("opening_id"),
            event_id_if_named(Event.ERROR, Event.COMPLETED)
            .isNotNull()
            .alias("has_ended"),
        )
        updates_df, metrics = materialize_with_metrics(
            _aggregate_job_states(events_df), clock=F.max("last_seen")
        )
        batch_buckets = self._jobs.merge(updates_df, _aggregate_job_states)
        version = self._unfinished.current()
        previous_max_time = (
            datetime.fromisoformat(version.notes["clock"]) if version else None
        )
        max_event_time = max(
            filter(None, (previous_max_time, metrics["clock"])), default=None
        )
        if max_event_time is None:
            return
        # Event time advances for all jobs, but can only raise alerts in buckets with running jobs.
        buckets = sorted(
            {*batch_buckets, *(version.notes["running"] if version else ())}
        )
        unfinished_df = (
            self._jobs.read_buckets(buckets, updates_df.schema)
            .where(~F.col("has_ended") & F.isnotnull("last_seen"))
            .withColumn(
                "is_stalled",
                F.col("last_seen")
                < timestamp_ntz_literal(max_event_time - self._patience),
            )
            .select(*to_struct_type(self._UNFINISHED).names)
        )
        running_buckets = self._unfinished.buckets_of(
            unfinished_df.where(~F.col("is_stalled"))
        )
        self._unfinished.replace_buckets(
            buckets, unfinished_df, clock=str(max_event_time), running=running_buckets
        )

    def result(self) -> DataFrame:
        return (
            self._unfinished.read(self._UNFINISHED)
            .where("is_stalled")
            .drop("is_stalled")
        )


class ErrorBursts(StreamingJob):
    """Sessionizes each entity's distinct errors into bursts, ended by `session_gap` of inactivity.

    A late message can extend a burst or merge two, so message fingerprints are retained, bucketed
    by period. Each burst is stored in every period it spans, so a micro-batch can find the affected
    bursts by reading its own periods and recompute only those.
    """

    input_schema = MESSAGES_SCHEMA
    _BURSTS = (
        "entity string, first_error timestamp_ntz, last_error timestamp_ntz, errors bigint,"
        " runs bigint, period bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        session_gap: timedelta = timedelta(minutes=10),
        days_per_period: int = 7,
    ):
        super().__init__(spark, folder)
        self._quiet = session_gap
        self._days_per_period = days_per_period
        self._errors = self._bucketed_table(
            "errors", self._period(F.col("time")), ids_per_range=1
        )
        self._bursts = self._bucketed_table("bursts", "period", ids_per_range=1)

    def apply(self, batch_df: DataFrame) -> None:
        errors_df = batch_df.where(is_error()).select(
            F.coalesce("target_table", F.lit("")).alias("entity"),
            F.col("message_timestamp").alias("time"),
            "runid",
            _fingerprint(
                "target_table", "message_stage", "message_type", "message_desc"
            ),
        )
        errors_df = materialize(errors_df)
        if not self._errors.merge(errors_df, lambda df: df.distinct()):
            return
        nearby_periods = self._periods(
            F.col("time") - self._quiet, F.col("time") + self._quiet
        )
        nearby_buckets = self._bursts.buckets_of(
            errors_df.select(F.explode(nearby_periods).alias("period"))
        )
        burst_periods = self._periods(F.col("first_error"), F.col("last_error"))
        affected_df = self._bursts.read_buckets(nearby_buckets, self._BURSTS)
        buckets = self._bursts.buckets_of(
            affected_df.withColumn("period", F.explode(burst_periods))
        )
        buckets = sorted({*nearby_buckets, *buckets})

        # These buckets fully cover bursts that overlap a nearby bucket. Others may be incomplete.
        is_affected = F.exists(
            burst_periods,
            lambda period: F.pmod(period, BUCKETS).isin([*map(int, nearby_buckets)]),
        )
        bursts_df = self._bursts_of(
            self._errors.read_buckets(buckets, errors_df.schema)
        )
        recomputed_df = bursts_df.where(is_affected).withColumn(
            "period", F.explode(burst_periods)
        )
        unchanged_df = self._bursts.read_buckets(buckets, self._BURSTS).where(
            ~is_affected
        )
        self._bursts.replace_buckets(buckets, unchanged_df.unionByName(recomputed_df))

    def result(self) -> DataFrame:
        bursts_df = self._bursts.read(if_missing=self._BURSTS)
        return bursts_df.where(
            F.col("period") == self._period(F.col("first_error"))
        ).drop("period")

    def _period(self, timestamp: Column) -> Column:
        return F.floor(F.unix_date(cast_to_date(timestamp)) / self._days_per_period)

    def _periods(self, start: Column, end: Column) -> Column:
        return F.sequence(self._period(start), self._period(end))

    def _bursts_of(self, errors_df: DataFrame) -> DataFrame:
        slots_df = sessionize_slots(errors_df, ["entity"], "time", self._quiet)
        return (
            errors_df.groupBy(
                "entity", time_slot_index("time", self._quiet).alias("slot"), "runid"
            )
            .count()
            .join(slots_df, ["entity", "slot"])
            .groupBy("entity", F.col("session_start").alias("first_error"))
            .agg(
                F.max("slot_end").alias("last_error"),
                F.sum("count").alias("errors"),
                F.count_distinct("runid").alias("runs"),
            )
        )


def _aggregate_job_states(states: DataFrame) -> DataFrame:
    """Aggregate individual events or previously aggregated states into one row per job."""
    return states.groupBy("job_id").agg(
        F.min_by("runid", "opening_id").alias("runid"),
        F.min_by("entity", "opening_id").alias("entity"),
        F.max_by("last_event", "last_id").alias("last_event"),
        F.max("last_seen").alias("last_seen"),
        F.max("last_id").alias("last_id"),
        F.min("opening_id").alias("opening_id"),
        F.bool_or("has_ended").alias("has_ended"),
    )


def _fingerprint(*columns: str) -> Column:
    """Hash the columns into a deduplication key.

    This avoids storing message text, which is long and may contain credentials.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)).alias("fingerprint")
