"""Helpers for running NumPy and Arrow code in Spark tasks, on slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.columns import ColumnOrName
from dockhand.workers import ship_library

# Intermediate arrays are tens of times larger than the input text, so texts are processed in slices
# of about this many bytes. A single text that exceeds this size is never split.
SLICE_BYTES = 1 << 21

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_slices(
    func: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply `func` to slices of a string or list column. It must return one result per row."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch_slice) for batch_slice in iter_slices(batch)]
        )

    return make_arrow_udf(process_batch, result_type)(values)


def make_arrow_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that takes and returns Arrow arrays.

    Limits the session's Arrow batch size to SLICE_BYTES unless a limit is already configured.
    """
    spark = SparkSession.active()
    ship_library(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    return F.arrow_udf(func, result_type)


def iter_slices(values: pa.Array, size: int | None = None) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `size` (default SLICE_BYTES) bytes or list elements."""
    split_points = (
        np.flatnonzero(np.diff(get_offsets(values)[:-1] // (size or SLICE_BYTES))) + 1
    )
    for start, end in pairwise([0, *split_points, len(values)]):
        yield values[start:end]


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the zero-based byte or element offset of each string or list, plus the end offset."""
    offsets = _get_buffer_offsets(values)
    return offsets - offsets[0]


def get_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all texts."""
    offsets = _get_buffer_offsets(texts)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of `get_bytes` and `get_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def aggregate_counts(
    rows: DataFrame,
    shape: tuple[int, ...],
    count: Callable[[pa.RecordBatch, np.ndarray], None],
) -> np.ndarray:
    """Aggregate counts over all rows into an array of the given `shape`.

    `count` updates such an array in place for one batch. Each task counts its own partition, and
    Spark sums the nonzero counters.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(shape, np.int64)
        for batch in batches:
            count(batch, counters)
        nonzero_indices = np.flatnonzero(counters)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counters.ravel()[nonzero_indices]}
        )

    ship_library(rows.sparkSession.sparkContext)
    partial_counts = rows.mapInArrow(count_partition, "cell bigint, count bigint")
    sums = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    totals = np.zeros(shape, np.int64)
    totals.ravel()[sums["cell"].to_numpy()] = sums["count"].to_numpy()
    return totals


def _get_buffer_offsets(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)
