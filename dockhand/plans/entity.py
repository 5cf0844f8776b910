"""Entity definitions, extract functions and the run context passed to them."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockhand.functions.columns import column
from dockhand.functions.times import timestamp_ntz_literal
from dockhand.operators.filters import MIN_TIMESTAMP, modified_since
from dockhand.operators.projection import (
    RUN_ID,
    ColumnLayout,
    RolesByType,
    move_first_column_to_end,
)
from dockhand.operators.sql import query
from dockhand.operators.versions import get_latest_wide_records
from dockhand.plans.audit import JobLogger, now
from dockhand.plans.job_log import RunMode
from dockhand.plans.warehouse import Warehouse
from dockhand.sources.database import Database
from dockhand.sources.delivered import parse_delivery, parse_flat_files, read_delivery
from dockhand.sources.stored import TableVersion
from dockhand.sources.strict_csv import ParsedFiles, reason_rank
from dockhand.sources.tables import Tables
from dockhand.storage import Location


class EntityKind(StrEnum):
    """Entity kinds, in load order."""

    DIMENSION = "dimension"
    FLAT_FILE = "flat_file"
    FACT = "fact"


@dataclass(frozen=True)
class Run:
    """A single execution of the loader. `time` is used as the extract timestamp.

    A `point_in_time` run reads documents as of that time, which is used to backfill a warehouse.
    Other runs read the latest versions.
    """

    run_id: int
    time: datetime = field(default_factory=now)
    mode: RunMode = RunMode.NORMAL
    point_in_time: bool = False

    @property
    def as_of(self) -> datetime | None:
        return self.time if self.point_in_time else None


@dataclass(frozen=True)
class Attempt:
    """Context for loading one entity in one run.

    `mark` is the watermark from which an incremental entity resumes. An extract may register
    `side_jobs`, which run while the extracted rows are being written. Post-load hooks access those
    rows through `batch`.
    """

    entity: Entity
    run: Run
    tables: Tables
    warehouse: Warehouse
    job: JobLogger
    mark: datetime | None = None
    batch: TableVersion | None = None
    side_jobs: list[Callable[[], object]] = field(default_factory=list)

    def rows(self) -> DataFrame:
        """Read the staged batch, including its audit columns."""
        return self.warehouse.staging(self.entity.name).read_version(self.batch)

    def carry_on(self, hook: Callable[[Attempt], object]) -> None:
        """Run a post-load hook. Skip it on an empty delta unless it sets `wants_empty_delta`."""
        is_empty_delta = self.entity.mark_column and not self.batch.rows_written
        if not is_empty_delta or getattr(hook, "wants_empty_delta", False):
            hook(self)

    def announce(
        self, hook: Callable[[Attempt], object] | None, schema: StructType
    ) -> None:
        """Validate the schema with the hook's `admit` method, if any, before rows are written."""
        if validate_schema := getattr(hook, "admit", None):
            validate_schema(self, schema)

    @property
    def since(self) -> datetime | None:
        """The extract's lower bound: the watermark minus the entity's lookback."""
        return self.mark and self.mark - min(
            self.entity.lookback, self.mark - datetime.min
        )


Extract = Callable[[Attempt], DataFrame]


@dataclass(frozen=True)
class Entity:
    """A table that the loader extracts, lands and stages.

    `extract` returns typed rows, and `layout` then selects and cleans their columns; without a
    layout they pass through unchanged. An entity with a `mark_column` is incremental: its extract
    starts at the attempt's watermark, initially `first_mark`, and that column's maximum becomes the
    next watermark. `lookback` re-reads a window before the watermark to catch late-arriving rows.

    The `post_load` hook processes the staged rows before the watermark is committed. If it declares
    `targets`, the extract starts early enough that no target misses any rows.
    """

    name: str
    kind: EntityKind
    extract: Extract
    layout: ColumnLayout | RolesByType | None = None
    mark_column: str | None = None
    first_mark: datetime = MIN_TIMESTAMP
    post_load: Callable[[Attempt], object] | None = None
    lookback: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        validate_name(self.name)
        if self.lookback < timedelta(0):
            raise ValueError("A lookback cannot be negative")

    @property
    def targets(self) -> Sequence[str]:
        return getattr(self.post_load, "targets", ())


def validate_name(name: str) -> None:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} cannot name a folder and a table")


def make_table_extract(table_name: str) -> Extract:
    """Build an extract that reads a source table as is, from the watermark if incremental."""

    def extract(attempt: Attempt) -> DataFrame:
        df = attempt.tables[table_name]
        watermark_column = attempt.entity.mark_column
        if watermark_column is None:
            return df
        return df.where(modified_since(attempt.since, time_column=watermark_column))

    return extract


def make_current_records_extract(table_name: str, key: str) -> Extract:
    """Build an extract that returns the latest version per key, unless flagged `is_deleted`."""

    def extract(attempt: Attempt) -> DataFrame:
        versions_df = attempt.tables[table_name]
        if attempt.run.as_of:
            versions_df = versions_df.where(
                F.col("visible_at") < timestamp_ntz_literal(attempt.run.as_of)
            )
        return get_latest_wide_records(versions_df, [key], "visible_at").where(
            ~F.col("is_deleted")
        )

    return extract


def make_spark_sql_extract(sql: str, table_names: Sequence[str]) -> Extract:
    """Build a Spark SQL extract over the named source tables. `sql` may use `:mark` and `:as_of`."""

    def extract(attempt: Attempt) -> DataFrame:
        tables = {name: attempt.tables[name] for name in table_names}
        spark = attempt.warehouse.spark
        return query(spark, sql, tables, mark=attempt.since, as_of=attempt.run.as_of)

    return extract


def make_database_extract(
    database: Database, sql: str, partition_column: str | None = None
) -> Extract:
    """Build an extract that runs SQL on the source database. `:mark` becomes a quoted timestamp.

    Partitions are read at different times while the source keeps changing, so a partitioned
    incremental extract is capped at the maximum timestamp found beforehand. Otherwise a change seen
    by a later partition read could advance the watermark past one that an earlier read missed.
    """

    def extract(attempt: Attempt) -> DataFrame:
        rendered_sql = (
            re.sub(r":mark\b", f"'{attempt.since}'", sql) if attempt.mark else sql
        )
        df = database.query(attempt.warehouse.spark, rendered_sql, partition_column)
        if attempt.mark is None or partition_column is None:
            return df
        modified_at = column(attempt.entity.mark_column).cast("timestamp_ntz")
        upper_bound = df.agg(F.max(modified_at)).first()[0] or attempt.mark
        return df.where(
            modified_at.isNull() | (modified_at <= timestamp_ntz_literal(upper_bound))
        )

    return extract


def flat_files(
    header: Sequence[str] | None = None, path: Location | None = None
) -> Extract:
    """Build an extract that reads CSV files as string columns and quarantines invalid files.

    The file or directory at `path` is a single delivery, which is rejected if any file is invalid.
    Its files may have any size and name, and may be compressed with gzip, bzip2 or xz. Without a
    path, the entity's files are read from the source's inbox, and invalid ones are skipped. In both
    cases, staged rows are never overwritten if there is no valid file or the header has changed
    without being declared.
    """

    def extract(attempt: Attempt) -> DataFrame:
        name = attempt.entity.name
        warehouse = attempt.warehouse
        if path is None:
            parsed = parse_flat_files(attempt.tables["landed_files"], name, header)
        else:
            parsed = parse_delivery(read_delivery(warehouse.spark, path), header)
        df = move_first_column_to_end(parsed.records())
        if reason := get_rejection_reason(
            parsed, df, warehouse.staging(name).current()
        ):
            _quarantine_rejected_files(attempt, parsed)
            raise ValueError(reason)
        attempt.side_jobs.append(partial(_quarantine_rejected_files, attempt, parsed))
        return df

    def get_rejection_reason(
        parsed: ParsedFiles, df: DataFrame, staged: TableVersion | None
    ) -> str | None:
        if path:
            rejected_df = parsed.rejected().drop("content")
            if top_rejection := rejected_df.orderBy(reason_rank(), "file_path").first():
                return f"{top_rejection.file_path} cannot be loaded: {top_rejection.reason}"
        if (staged or path) and parsed.verdicts().where(F.isnull("reason")).isEmpty():
            return "No sound file was delivered"
        if staged and not header and df.drop(RUN_ID).columns != staged.schema.names[1:]:
            return f"The columns have changed to {df.columns}; declare the header"
        return None

    return extract


def _quarantine_rejected_files(attempt: Attempt, parsed: ParsedFiles) -> None:
    quarantine_table = attempt.warehouse.quarantine(attempt.entity.name)
    version = quarantine_table.replace(parsed.rejected(), run_id=attempt.run.run_id)
    attempt.job.info(f"{version.rows_written} file(s) rejected.")
