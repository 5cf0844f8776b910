"""Read text files of any size into a DataFrame of line-aligned blocks.

Concatenating a file's block `content` in `position` order reconstructs its text. Large files are
read in parallel by byte range. A compressed file must be decompressed by a single task, but that
task streams one block at a time, and downstream processing runs in parallel again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dockhand.operators.joins import lookup
from dockhand.operators.projection import union_all
from dockhand.runtime import materialize, materialize_with_metrics, will_be_broadcast
from dockhand.sources.compression import is_packed, decompress_file
from dockhand.sources.dialects import LONG_RECORD, UnreadableFileError
from dockhand.sources.files import resolve_location, read_raw_lines
from dockhand.workers import ship_library

# Session config keys for the largest inline file parsed without splitting, and the size at which
# a record may be rejected. Neither affects the rows of a file that loads successfully.
FILE_BYTES_SETTING = "spark.dockhand.csv.maxFileBytes"
RECORD_BYTES_SETTING = "spark.dockhand.csv.maxRecordBytes"

# This encoding maps each byte to one character, so regular expressions can split and count bytes.
BYTE_PRESERVING_ENCODING = "ISO-8859-1"

# `is_whole` marks a file's only block. A non-null `defect` gives the reason the file is unreadable.
BLOCK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "position": pa.int64(),
        "is_first": pa.bool_(),
        "is_whole": pa.bool_(),
        "defect": pa.string(),
        "content": pa.binary(),
    }
)
_STORED_BLOCK_SCHEMA = pa.schema(
    {
        "location": pa.string(),
        "position": pa.int64(),
        "bytes": pa.int64(),
        "is_packed": pa.bool_(),
        "content": pa.binary(),
    }
)
_BYTE_ORDER_MARK_BYTES = 3

# Parquet is read one row group at a time, and row groups hold at least 100 rows by default.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class SizeLimits:
    file_bytes: int
    record_bytes: int

    @classmethod
    def of(cls, spark: SparkSession) -> SizeLimits:
        defaults = {FILE_BYTES_SETTING: 8 << 20, RECORD_BYTES_SETTING: 64 << 20}
        return cls(
            *(int(spark.conf.get(name, str(size))) for name, size in defaults.items())
        )

    @property
    def block_bytes(self) -> int:
        """Target block size. A block that reaches it extends to the end of the current line."""
        return min(1 << 20, self.file_bytes, self.record_bytes)


def materialize_blocks(rows: DataFrame) -> DataFrame:
    """Materialize large rows in small row groups, so that tasks read only a few at a time."""
    return materialize(rows, options=_SMALL_ROW_GROUP_OPTIONS)


def read_inline_blocks(files: DataFrame) -> DataFrame:
    """Split non-empty files stored inline in the `content` column into blocks."""
    block_bytes = SizeLimits.of(files.sparkSession).block_bytes
    block_pattern = rf"(?s).{{1,{block_bytes}}}+(?:(?<=\n)|[^\n]*+\n?+)"
    block_texts = F.regexp_extract_all(
        F.decode("content", BYTE_PRESERVING_ENCODING), F.lit(block_pattern), 0
    )
    files_with_size = files.withColumn("size", F.length("content"))
    blocks = files_with_size.select(
        "file_path", "size", F.posexplode(block_texts).alias("position", "text")
    )
    block_columns = {
        "is_first": F.col("position") == 0,
        "is_whole": F.length("text") == F.col("size"),
        "defect": F.lit(None).cast("string"),
        "content": F.encode("text", BYTE_PRESERVING_ENCODING),
    }
    return materialize_blocks(
        blocks.withColumns(block_columns).select(BLOCK_SCHEMA.names)
    )


def read_stored_blocks(files: DataFrame) -> DataFrame:
    """Read the listed files into decompressed blocks, at least one per file even if it is empty.

    File locations are collected to the driver, as they are for any Spark file reader.
    """
    spark = files.sparkSession
    limits = SizeLimits.of(files.sparkSession)
    ship_library(spark.sparkContext)
    locations = files.select("location").toArrow()["location"].to_pylist()
    lines = read_raw_lines(spark, locations, limits.record_bytes)
    raw_blocks = _map_and_materialize(
        lines, lambda batches: _assemble_blocks(batches, limits), _STORED_BLOCK_SCHEMA
    )

    file_stats, metrics = materialize_with_metrics(
        _compute_file_stats(files, raw_blocks), any_packed=F.bool_or("is_packed")
    )
    stats_columns = {name: name for name in file_stats.columns if name != "location"}
    is_last = F.col("position") == F.col("last")
    content_length = F.col("bytes") - (is_last & F.col("lacks_line_end")).cast("int")
    blocks = lookup(
        raw_blocks.drop("is_packed"), "location", file_stats, "location", stats_columns
    ).withColumns(
        {
            "is_first": F.col("position") == F.col("first"),
            "is_whole": F.col("first") == F.col("last"),
            "content": F.when(
                F.isnull("defect"), F.substr("content", F.lit(1), content_length)
            ),
        }
    )
    if not will_be_broadcast(file_stats):
        blocks = materialize_blocks(blocks)
    empty_block = {"position": 0, "is_first": True, "is_whole": True, "content": b""}
    parts = [
        blocks.where(~F.col("is_packed")),
        file_stats.where(F.isnull("first")).withColumns(
            {k: F.lit(v) for k, v in empty_block.items()}
        ),
    ]
    if metrics["any_packed"]:
        compressed_blocks = blocks.where("is_packed").select(
            "file_path", "position", "content"
        )
        sorted_blocks = compressed_blocks.repartition("file_path").sortWithinPartitions(
            "file_path", "position"
        )
        parts.append(
            _map_and_materialize(
                sorted_blocks,
                lambda batches: _decompress(batches, limits),
                BLOCK_SCHEMA,
            )
        )
    return union_all(part.select(BLOCK_SCHEMA.names) for part in parts)


def _compute_file_stats(files: DataFrame, raw_blocks: DataFrame) -> DataFrame:
    """Compute per-file block statistics and reconcile the bytes read against the file size.

    A newline is appended to every line, which adds one extra byte if the file has no trailing
    newline. A stripped byte order mark accounts for three missing bytes. Any other difference
    means that a line was too long to read or that the file changed during the read.
    """
    block_stats = raw_blocks.groupBy("location").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("bytes").alias("bytes"),
        F.min_by("is_packed", "position").alias("is_packed"),
    )
    missing_bytes = F.col("size") - F.coalesce("bytes", F.lit(0))
    lacks_line_end = missing_bytes.isin(-1, _BYTE_ORDER_MARK_BYTES - 1)
    is_complete = lacks_line_end | missing_bytes.isin(0, _BYTE_ORDER_MARK_BYTES)
    max_record_bytes = SizeLimits.of(files.sparkSession).record_bytes
    file_changed_error = F.raise_error(
        F.concat("location", F.lit(" changed while it was being read"))
    )
    defect = F.when(is_complete, None).when(
        missing_bytes >= max_record_bytes - 1, LONG_RECORD
    )
    return files.join(block_stats, "location", "left").select(
        "location",
        "file_path",
        "first",
        "last",
        lacks_line_end.alias("lacks_line_end"),
        (F.col("is_packed") & is_complete).alias("is_packed"),
        defect.otherwise(file_changed_error).alias("defect"),
    )


def _map_and_materialize(
    rows: DataFrame, map_partition: Callable[..., Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply `map_partition` to each partition's Arrow batches and materialize the result.

    Output rows are large, so each is emitted as its own batch.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in map_partition(batches):
            yield pa.record_batch([[value] for value in row], schema)

    return materialize_blocks(rows.mapInArrow(map_batches, from_arrow_schema(schema)))


def _assemble_blocks(
    batches: Iterator[pa.RecordBatch], limits: SizeLimits
) -> Iterator[tuple]:
    """Group each input split's lines into blocks, numbered from twice the split's start offset.

    A split of n bytes has at most n + 1 lines, so positions cannot collide across splits.
    """
    for (uri, split_offset), texts in groupby(
        _iter_text_by_split(batches), itemgetter(0)
    ):
        blocks = _split_at_line_boundaries(
            map(itemgetter(1), texts), limits.block_bytes
        )
        for position, block in enumerate(blocks, 2 * split_offset):
            yield resolve_location(uri), position, len(block), is_packed(block), block


def _iter_text_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], bytes]]:
    for batch in batches:
        uris, split_offsets, lines = batch.columns
        is_boundary = pc.or_(
            pc.not_equal(uris[1:], uris[:-1]),
            pc.not_equal(split_offsets[1:], split_offsets[:-1]),
        )
        starts = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
        texts = pc.binary_join(
            pa.ListArray.from_arrays([*starts, len(lines)], lines), b"\n"
        )
        for start, text in zip(starts, texts):
            yield (
                uris[start].as_py(),
                split_offsets[start].as_py(),
            ), text.as_py() + b"\n"


def _decompress(
    batches: Iterator[pa.RecordBatch], limits: SizeLimits
) -> Iterator[tuple]:
    rows = chain.from_iterable(
        zip(batch["file_path"], batch["content"]) for batch in batches
    )
    for file_path, file_rows in groupby(rows, lambda row: row[0].as_py()):
        chunks = (content.as_py() for _, content in file_rows)
        first_chunk = next(chunks)
        decompressed = decompress_file(first_chunk, chain([first_chunk], chunks))
        blocks = _split_at_line_boundaries(
            decompressed, limits.block_bytes, limits.record_bytes
        )
        try:
            first_blocks = list(islice(blocks, 2)) or [b""]
            for position, block in enumerate(chain(first_blocks, blocks)):
                yield file_path, position, position == 0, len(
                    first_blocks
                ) == 1, None, block
        except UnreadableFileError as error:
            yield file_path, None, False, False, str(error), None


def _split_at_line_boundaries(
    chunks: Iterable[bytes], block_bytes: int, max_line_bytes: float = np.inf
) -> Iterator[bytes]:
    """Split a byte stream into blocks that end at the first newline at or after `block_bytes`."""
    buffer = bytearray()

    def check_line_length(end: int) -> None:
        if end - (buffer.rfind(b"\n", 0, end - 1) + 1) >= max_line_bytes:
            raise UnreadableFileError(LONG_RECORD)

    for chunk in chunks:
        buffer += chunk
        while end := buffer.find(b"\n", block_bytes - 1) + 1:
            check_line_length(end)
            yield bytes(buffer[:end])
            del buffer[:end]
        check_line_length(len(buffer))
    if buffer:
        yield bytes(buffer)
