"""Small helpers for running multi-step Spark jobs."""

import re
import threading
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockhand.storage import scratch_folder

Result = TypeVar("Result")
Schema = StructType | str

CONCURRENT_JOBS = 8

# Write options for internal output folders. This library does not need a _SUCCESS marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def to_struct_type(schema: Schema) -> StructType:
    return _parsed(schema) if isinstance(schema, str) else schema


@lru_cache(maxsize=256)
def _parsed(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def build_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Write a DataFrame to Parquet in the shared scratch folder and read it back.

    This truncates the lineage and survives executor loss. Downstream joins also see a plain scan of
    known size, so Spark can broadcast it if it is small and split skewed partitions otherwise.
    """
    spark = rows.sparkSession
    folder = str(scratch_folder(spark))
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS, **options or {}).partitionBy(
        *partition_by
    ).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that become available once the returned DataFrame is written."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *aliased_metrics), observation


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a small but compute-heavy scan if it has fewer partitions than cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= cores:
        return rows
    return rows.repartition(cores)


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the plan's total input size is within the advisory partition size.

    Leaf sizes are summed because Spark's own estimate multiplies them at every join.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(n).stats().sizeInBytes())) for n in range(leaves.size())
    )
    return sum(sizes) <= _get_conf_bytes(
        rows.sparkSession, "adaptive.advisoryPartitionSizeInBytes"
    )


def will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the auto-broadcast join threshold."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _get_conf_bytes(
        table.sparkSession, "autoBroadcastJoinThreshold"
    )


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a Spark SQL size setting in bytes."""
    number, unit = re.match(
        r"(-?\d+)(\w?)", spark.conf.get(f"spark.sql.{name}").lower()
    ).groups()
    return int(number) << 10 * "bkmgtp".index(unit)


def create_arrow_table(rows: Iterable[Sequence[Any]], schema: Schema) -> pa.Table:
    arrow_schema = to_arrow_schema(to_struct_type(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few control rows, using Arrow to avoid starting Python workers."""
    schema = to_struct_type(schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


class _MonotonicIdGenerator:
    """Generate increasing ids from the system clock, so they also increase across applications."""

    def __init__(self) -> None:
        self._last = 0
        self._lock = threading.Lock()

    def __call__(self) -> int:
        with self._lock:
            self._last = max(self._last + 1, time.time_ns())
            return self._last


next_monotonic_id = _MonotonicIdGenerator()
