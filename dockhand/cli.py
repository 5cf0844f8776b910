"""Load a purchasing warehouse, and run the jobs that report on it."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dockhand.jobs import JOBS
from dockhand.plans.audit import now
from dockhand.plans.config import load_entities_from_config
from dockhand.plans.entity import Entity, Run
from dockhand.plans.load import LoadError, land_only, next_run_id, reprocess, run_load
from dockhand.plans.post_load import with_scripts
from dockhand.plans.purchasing import ENTITIES
from dockhand.plans.restaging import bulk_load, restage
from dockhand.plans.verification import INTACT, inspect_landing, get_verdict
from dockhand.plans.warehouse import Warehouse
from dockhand.session import build_session
from dockhand.sources.delivered import read_delivered_files
from dockhand.sources.extracts import ExtractFormat
from dockhand.sources.tables import LazyTables, Tables, open_source
from dockhand.storage import StoragePath
from dockhand.streaming.alerts import ErrorBursts, StalledJobs
from dockhand.streaming.ingest import ExtractIngest
from dockhand.streaming.orders import OrderBillMatch, PurchaseOrderFact, SubsidiarySpend

DISPLAY_WIDTH = 200

VALUE_PARSERS = {
    str: str,
    int: int,
    float: float,
    bool: lambda text: {"true": True, "false": False}[text],
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

STREAMS = {
    "purchase_orders": PurchaseOrderFact,
    "subsidiary_spend": SubsidiarySpend,
    "order_bill_match": OrderBillMatch,
    "extract_ingest": ExtractIngest,
    "stalled_jobs": StalledJobs,
    "error_bursts": ErrorBursts,
}


class UsageError(Exception):
    """Raised when command-line arguments are invalid or incompatible."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. The exit code is 1 for a failed load and 2 for invalid arguments."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except UsageError as error:
        parser.error(str(error))
    except LoadError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    source_options = argparse.ArgumentParser(add_help=False)
    source_options.add_argument(
        "--source", help="folder of the source's Parquet tables"
    )
    source_options.add_argument(
        "--files", help="folder of delivered CSV files, in place of landed_files"
    )

    load_options = argparse.ArgumentParser(add_help=False, parents=[source_options])
    load_options.add_argument("--target", required=True, help="the warehouse's folder")
    load_options.add_argument(
        "--config", type=Path, help="TOML file of the entities to load"
    )
    load_options.add_argument(
        "--scripts", help="folder with a folder of post-load SQL per entity"
    )
    load_options.add_argument(
        "--run-time", type=datetime.fromisoformat, help="default: now, in UTC"
    )
    load_options.add_argument(
        "--point-in-time",
        action="store_true",
        help="see documents as of the run's time",
    )
    load_options.add_argument("--delimiter", default=",", help="of the landed extracts")
    load_options.add_argument("--compression", default="none", choices=["none", "gzip"])

    parser = argparse.ArgumentParser(prog="dockhand", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load", parents=[load_options], help="make a normal run"
    )
    load_parser.add_argument("--run-id", type=int, help="default: the next one")
    load_parser.add_argument(
        "--entities", help="names, separated by commas; default: all"
    )
    load_parser.add_argument(
        "--land-only",
        dest="loader",
        action="store_const",
        const=land_only,
        help="stage nothing",
    )
    load_parser.set_defaults(command=_load, loader=run_load)

    reprocess_parser = subparsers.add_parser(
        "reprocess", parents=[load_options], help="repeat part of a run"
    )
    reprocess_parser.add_argument("--run-id", type=int, required=True)
    reprocess_parser.add_argument(
        "--entities", required=True, help="names, separated by commas"
    )
    reprocess_parser.set_defaults(command=_load, loader=reprocess)

    restage_parser = subparsers.add_parser(
        "restage", help="stage the newest landed batches"
    )
    restage_parser.add_argument(
        "--target", required=True, help="the warehouse's folder"
    )
    restage_parser.add_argument(
        "--entities", required=True, help="names, separated by commas"
    )
    restage_parser.set_defaults(command=_restage)

    verify_parser = subparsers.add_parser(
        "verify", help="compare landed files with their digests"
    )
    verify_parser.add_argument("--target", required=True, help="the warehouse's folder")
    verify_parser.add_argument(
        "--entities", help="names, separated by commas; default: all"
    )
    verify_parser.set_defaults(command=_verify)

    bulk_parser = subparsers.add_parser(
        "bulk-load", help="stage a delivered extract, plain or compressed"
    )
    bulk_parser.add_argument("path", help="a file of any size, or a folder of files")
    bulk_parser.add_argument("--target", required=True, help="the warehouse's folder")
    bulk_parser.add_argument(
        "--entity", required=True, help="the staging table to replace"
    )
    bulk_parser.add_argument(
        "--columns", required=True, help="such as 'run_id int, name string'"
    )
    bulk_parser.add_argument("--run-id", type=int, help="default: the next one")
    bulk_parser.add_argument("--delimiter", default=",")
    bulk_parser.set_defaults(command=_bulk_load)

    sql_parser = subparsers.add_parser(
        "sql", help="query the warehouse's current tables"
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument("--target", required=True, help="the warehouse's folder")
    sql_parser.add_argument(
        "--schema", default="dw", help="of staging; final tables are in SCHEMA_final"
    )
    sql_parser.set_defaults(command=_query)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders that may be cleared"
    )
    superseded_parser.add_argument(
        "--target", required=True, help="the warehouse's folder"
    )
    superseded_parser.set_defaults(command=_list_superseded)

    subparsers.add_parser("jobs", help="list the batch jobs").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser(
        "run", parents=[source_options], help="run a batch job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--target", help="the warehouse in which the job stores what it makes"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run_parser.set_defaults(command=_run_job)

    stream_parser = subparsers.add_parser(
        "stream", parents=[source_options], help="run a streaming job"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("--inbox", help="folder in which Parquet files arrive")
    stream_parser.add_argument(
        "--target", required=True, help="folder for the job's tables and progress"
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; default: catch up and stop"
    )
    stream_parser.set_defaults(command=_run_stream)
    return parser


def _load(arguments: argparse.Namespace) -> None:
    spark = build_session()
    try:
        extract_format = ExtractFormat(arguments.delimiter, arguments.compression)
        entities = _select_entities(spark, arguments)
    except (OSError, ValueError) as error:
        raise UsageError(error) from error
    warehouse = Warehouse(spark, arguments.target, extract_format=extract_format)
    run_id = next_run_id(warehouse) if arguments.run_id is None else arguments.run_id
    run = Run(
        run_id, arguments.run_time or now(), point_in_time=arguments.point_in_time
    )

    report = arguments.loader(warehouse, _tables(spark, arguments), entities, run)
    print(f"Run {run_id} ({report.run.mode})")
    for outcome in report.outcomes:
        row_count_text = f"{outcome.batch.rows:>12,} row(s)" if outcome.batch else ""
        watermark_text = f"  mark {outcome.mark}" if outcome.mark else ""
        print(
            f"  {outcome.entity.name:<20} {outcome.status:<8}{row_count_text}{watermark_text}"
        )
    report.raise_on_failure()


def _select_entities(
    spark: SparkSession, arguments: argparse.Namespace
) -> Sequence[Entity]:
    entities = ENTITIES
    if arguments.config:
        config_uri = f"file:{arguments.config.resolve(strict=True)}"
        entities = load_entities_from_config(StoragePath(spark, config_uri))
    if arguments.scripts:
        entities = with_scripts(entities, StoragePath(spark, arguments.scripts))
    if not arguments.entities:
        return entities
    names = set(arguments.entities.split(","))
    if unknown := sorted(names - {entity.name for entity in entities}):
        raise UsageError(f"unknown entities: {', '.join(unknown)}")
    return [entity for entity in entities if entity.name in names]


def _restage(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.target)
    if errors := restage(warehouse, dict.fromkeys(arguments.entities.split(","))):
        raise LoadError(
            "\n".join(f"{entity}: {error}" for entity, error in errors.items())
        )


def _verify(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.target)
    names = arguments.entities and arguments.entities.split(",")
    inspections = [inspection for _, inspection in inspect_landing(warehouse, names)]
    if not inspections:
        raise LoadError(f"Nothing has landed in {warehouse.landing.folder}")
    if errors := [error for inspection in inspections for error in inspection.damage]:
        raise LoadError("\n".join(errors))
    intact_count = sum(get_verdict(inspection) == INTACT for inspection in inspections)
    print(
        f"{intact_count} of {len(inspections)} batch(es) have digests, and match them."
    )


def _bulk_load(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.target)
    extract_args = arguments.entity, arguments.columns, arguments.path
    row_count = bulk_load(
        warehouse, *extract_args, arguments.run_id, arguments.delimiter
    )
    print(f"{row_count:,} row(s) staged.")


def _query(arguments: argparse.Namespace) -> None:
    spark = build_session()
    Warehouse(spark, arguments.target).expose(arguments.schema)
    spark.sql(arguments.query).show(truncate=DISPLAY_WIDTH)


def _list_superseded(arguments: argparse.Namespace) -> None:
    for folder in Warehouse(build_session(), arguments.target).superseded():
        print(folder.qualified())


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:<32} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = dict(_parse_job_option(job, setting) for setting in arguments.set)
    parameters = inspect.signature(job).parameters
    failures = []
    if "on_failure" in parameters:
        options["on_failure"] = failures.append
    if arguments.target:
        if "target" not in parameters:
            raise UsageError(
                f"{arguments.job} stores no tables; use --output for its result"
            )
        options["target"] = arguments.target
    spark = build_session()
    result = job(spark, _tables(spark, arguments), **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=DISPLAY_WIDTH)
    if failures:
        raise failures[0]


def _parse_job_option(
    job: Callable[..., DataFrame], setting: str
) -> tuple[str, object]:
    """Parse `name=value`, converting the value to the type of the job parameter's default."""
    name, _, raw_value = setting.partition("=")
    parsers = {
        parameter.name: VALUE_PARSERS[type(parameter.default)]
        for parameter in inspect.signature(job).parameters.values()
        if type(parameter.default) in VALUE_PARSERS
    }
    if name not in parsers:
        raise UsageError(
            f"--set takes {', '.join(parsers) or 'nothing'} for this job, not {name}"
        )
    try:
        return name, parsers[name](raw_value)
    except (KeyError, ValueError) as error:
        raise UsageError(f"cannot read the value of {name}: {error}") from error


def _run_stream(arguments: argparse.Namespace) -> None:
    spark = build_session()
    job_class = STREAMS[arguments.job]
    static_tables = (
        [_tables(spark, arguments)["vendor_master"]]
        if job_class is SubsidiarySpend
        else []
    )
    job = job_class(spark, arguments.target, *static_tables)
    if arguments.inbox:
        streams = job.inputs(arguments.inbox)
    elif arguments.files and job_class is ExtractIngest:
        streams = [job.watch_files(arguments.files)]
    else:
        raise UsageError("--inbox is needed, or --files for extract_ingest")
    if arguments.every:
        job.start(*streams, every=arguments.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(*streams)
        job.result().show(truncate=DISPLAY_WIDTH)


def _tables(spark: SparkSession, arguments: argparse.Namespace) -> Tables:
    def read_table(name: str) -> DataFrame:
        if name == "landed_files" and arguments.files:
            return read_delivered_files(spark, arguments.files)
        if not arguments.source:
            raise UsageError(f"--source is needed for the table {name}")
        return open_source(spark, arguments.source)[name]

    return LazyTables(read_table)
