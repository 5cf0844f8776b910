"""Reports on runs and attempts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.times import month_of, seconds_between
from dockhand.monitoring.messages import is_error
from dockhand.operators.ordered import consecutive_series
from dockhand.operators.quantiles import summarize_distribution
from dockhand.operators.versions import get_latest_records
from dockhand.plans.job_log import (
    PHASES,
    RunMode,
    Status,
    attempts,
    job_log,
    last_event_time,
)
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import materialize
from dockhand.sources.tables import Source, open_source
from dockhand.storage import Location


def job_log_state(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Write the job log table: one row per attempt, with its status and phase times."""
    events = open_source(spark, source)["job_events"]
    return Warehouse(spark, target).table("job_log").recreate(job_log(events))


def run_summary(
    spark: SparkSession,
    source: Source,
    facts: Sequence[str] = ("PURCHASE_ORDERS",),
    flat_files: Sequence[str] = ("CUSTOM_FORM",),
) -> DataFrame:
    """Return one row per run with attempt counts by outcome and an error message count.

    `gate_breached` flags a normal run that loaded a fact although a dimension failed, which should
    never happen. Every entity that is neither a fact nor a flat file counts as a dimension.
    """
    tables = open_source(spark, source)
    status = F.col("job_status")
    entity = F.col("entity")
    is_normal = F.col("run_mode") == RunMode.NORMAL
    loaded_fact = is_normal & entity.isin(*facts) & (status == Status.SUCCESS)
    failed_dimension = (
        is_normal & ~entity.isin(*facts, *flat_files) & (status == Status.ERROR)
    )
    attempt_counts = (
        attempts(tables["job_events"])
        .groupBy("runid")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(status == Status.SUCCESS).alias("succeeded"),
            F.count_if(status == Status.ERROR).alias("failed"),
            F.count_if(status == Status.IN_PROGRESS).alias("in_progress"),
            F.count_if(F.col("run_mode") == RunMode.REPROCESS).alias("reprocessed"),
            (F.bool_or(loaded_fact) & F.bool_or(failed_dimension)).alias(
                "gate_breached"
            ),
        )
    )
    messages = tables["message_log"].groupBy("runid")
    error_counts = messages.agg(F.count_if(is_error()).alias("error_messages"))
    count_cols = [
        "attempts",
        "succeeded",
        "failed",
        "in_progress",
        "reprocessed",
        "error_messages",
    ]
    runs = attempt_counts.join(error_counts, "runid", "full").dropna(subset=["runid"])
    return runs.fillna(0).fillna(False).select("runid", *count_cols, "gate_breached")


def reprocess_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List each run's entities whose latest attempt did not succeed, formatted for `reprocess`."""
    valid_attempts = attempts(open_source(spark, source)["job_events"]).dropna(
        subset=["runid", "entity"]
    )
    latest_attempts = get_latest_records(valid_attempts, ["runid", "entity"], "job_id")
    return (
        latest_attempts.where(F.col("job_status") != Status.SUCCESS)
        .groupBy("runid")
        .agg(
            F.count("*").cast("int").alias("entity_count"),
            F.array_join(F.sort_array(F.collect_list("entity")), ",").alias("entities"),
        )
    )


def phase_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the median, p95 and maximum duration of each phase, by entity and month."""
    times = {
        event: last_event_time(event)
        for phase in PHASES
        for event in (phase.start, phase.end)
    }
    jobs = attempts(open_source(spark, source)["job_events"], **times).dropna(
        subset=["entity"]
    )
    intervals = (
        F.struct(
            F.lit(phase.name).alias("phase"),
            F.col(phase.start).alias("start"),
            F.col(phase.end).alias("end"),
        )
        for phase in PHASES
    )
    durations = (
        jobs.select("entity", F.inline(F.array(*intervals)))
        .where(F.col("start") <= F.col("end"))
        .withColumns(
            {"month": month_of("start"), "seconds": seconds_between("start", "end")}
        )
    )
    keys = ["entity", "phase", "month"]
    percentiles = {"median_seconds": 50, "p95_seconds": 95}
    return summarize_distribution(durations, keys, "seconds", percentiles).select(
        *keys,
        F.col("count").alias("jobs"),
        *percentiles,
        F.col("max").alias("max_seconds")
    )


def entity_failure_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find outages: streaks of consecutive unsuccessful normal-mode attempts for an entity."""
    outcomes = (
        attempts(open_source(spark, source)["job_events"])
        .where(F.col("run_mode") == RunMode.NORMAL)
        .dropna(subset=["runid", "entity"])
        .withColumn("failed", F.col("job_status") != Status.SUCCESS)
        .select("entity", "runid", "job_id", "failed")
    )
    streaks = consecutive_series(
        materialize(outcomes), ["entity"], ["runid", "job_id"], "failed"
    )
    return streaks.where(F.col("first.failed")).select(
        "entity",
        F.col("first.job_id").alias("first_job_id"),
        F.col("first.runid").alias("first_runid"),
        F.col("last.runid").alias("last_runid"),
        F.col("length").alias("attempts"),
        F.col("next.runid").alias("recovered_runid"),
    )
