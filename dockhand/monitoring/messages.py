"""Message log ingestion and reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.text import first_line
from dockhand.functions.times import timestamp_ntz_literal
from dockhand.operators.ordered import OrderedGroups, as_of_join
from dockhand.operators.versions import get_latest_records
from dockhand.plans.job_log import attempts
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import materialize
from dockhand.sources.tables import Source, open_source
from dockhand.storage import Location

# Matches the message logged by a post-load step and captures its row count.
_ROWS_AFFECTED_PATTERN = r"\A(\d{1,15}) row\(s\) affected\.\z"


def is_error() -> Column:
    """Match messages whose type is `error` (ASCII case-insensitive)."""
    return F.col("message_type").rlike(r"(?i)\Aerror\z")


def message_log_append(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    cutover: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Append source messages to the warehouse log with access keys masked, and return the log.

    Messages before `cutover` are backfilled first; the rest are appended as a second batch.
    """
    audit = Warehouse(spark, target).audit
    messages = open_source(spark, source)["message_log"]
    time = F.col("message_timestamp")
    audit.append_messages(messages.where(time < timestamp_ntz_literal(cutover)))
    audit.append_messages(
        messages.where(time.isNull() | (time >= timestamp_ntz_literal(cutover)))
    )
    return audit.messages.read()


def attempt_error_messages(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each distinct error message to the last attempt opened for its run and entity."""
    tables = open_source(spark, source)
    message_cols = [
        "runid",
        "message_timestamp",
        "target_table",
        "message_stage",
        "message_type",
        "message_desc",
    ]
    errors = tables["message_log"].where(is_error())
    return as_of_join(
        errors.groupBy(*message_cols).agg(F.count("*").alias("copies")),
        get_latest_records(
            attempts(tables["job_events"]), ["runid", "entity", "opened_at"], "job_id"
        ),
        on={"runid": "runid", "target_table": "entity"},
        time="message_timestamp",
        since="opened_at",
        take=["job_id", "run_mode"],
    )


def error_message_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Group errors by their first line, replacing quoted strings with `?` and numbers with `#`."""
    masked = F.regexp_replace(
        first_line(F.coalesce("message_desc", F.lit(""))), "'[^']*'", "?"
    )
    errors = open_source(spark, source)["message_log"].where(is_error())
    return errors.groupBy(F.regexp_replace(masked, r"\d+", "#").alias("pattern")).agg(
        F.count("*").alias("messages"),
        F.count_distinct("runid").alias("runs"),
        F.count_distinct(F.nullif("target_table", F.lit(""))).alias("entities"),
        F.min("message_timestamp").alias("first_seen"),
        F.max("message_timestamp").alias("last_seen"),
    )


def step_volume_outliers(
    spark: SparkSession, source: Source, lookback: int = 5, factor: int = 3
) -> DataFrame:
    """Find post-load steps whose row count is an outlier against the step's trailing median."""
    step_keys = ["target_table", "message_stage"]
    order_by = ["message_timestamp", "runid", "affected_rows"]
    volumes = (
        open_source(spark, source)["message_log"]
        .where(F.col("message_desc").rlike(_ROWS_AFFECTED_PATTERN))
        .dropna(subset=step_keys)
        .withColumn(
            "affected_rows", F.substring_index("message_desc", " ", 1).cast("bigint")
        )
        .select(*step_keys, *order_by)
    )
    histories = OrderedGroups.of(
        materialize(volumes), step_keys, order_by, drop_copies=True
    )
    row_count = F.col("affected_rows")
    baseline = F.col("baseline")
    direction = F.when(row_count > factor * baseline, "high").when(
        factor * row_count < baseline, "low"
    )
    return (
        histories.preceding("recent", "affected_rows", lookback)
        .rows.where(F.size("recent") == lookback)
        .withColumn("baseline", F.get(F.sort_array("recent"), lookback // 2))
        .withColumn("direction", direction)
        .dropna(subset=["direction"])
        .select(*step_keys, *order_by, "baseline", "direction")
    )
