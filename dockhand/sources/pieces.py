"""Split CSV files into pieces of complete records that tasks can parse independently.

Quoted fields can contain line breaks, so parsing a block of lines depends on whether it starts
inside quotes. That is the only state carried between blocks, since a backslash before a line feed
escapes that line feed. Each block is therefore scanned under both quote states, and a running sum
over the small scan summaries resolves the actual state. Complete records stay in their block. Only
a record that spans blocks (identified by `seam`) is reassembled, and only once it is known to be
terminated and within the size limit. As a result, a stray quote triggers no reassembly, and
nothing after a file's first invalid quote is parsed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dockhand.operators.joins import semi_join
from dockhand.operators.ordered import OrderedGroups
from dockhand.operators.projection import union_all
from dockhand.runtime import materialize, repartition_small_scan, will_be_broadcast
from dockhand.sources.blocks import SizeLimits, materialize_blocks, read_stored_blocks
from dockhand.sources.dialects import LONG_RECORD, Dialect
from dockhand.sources.files import are_on_storage
from dockhand.sources.scanning import matches_fully, strip_prefix_pattern
from dockhand.workers import ship_library

_PIECE_COLUMNS = ["file_path", "is_first", "defect", "content"]
_BLOCK_KEY = ["file_path", "position"]
_SEAM_KEY = ["file_path", "seam"]

_BLOCK_SCAN_TYPE = pa.struct(
    {"head": pa.int32(), "tail": pa.int32(), "is_possible": pa.bool_()}
)
_BLOCK_SCANS_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "position": pa.int64(),
        "bytes": pa.int32(),
        "outside": _BLOCK_SCAN_TYPE,
        "inside": _BLOCK_SCAN_TYPE,
    }
)


@dataclass(frozen=True)
class OpenFiles:
    """Files that can be filtered by header before they are parsed.

    `files` has one row per file. Its `content` is either the full inline content or the first of
    a stored file's `pieces`, so it always includes the header.
    """

    files: DataFrame
    pieces: DataFrame | None = None

    @classmethod
    def of(cls, files: DataFrame | OpenFiles, dialect: Dialect) -> OpenFiles:
        """Read and split files that are on storage. Inline content is left unchanged."""
        if isinstance(files, OpenFiles):
            return files
        if not are_on_storage(files):
            return cls(files)
        pieces_df = record_pieces(read_stored_blocks(files), dialect)
        first_pieces_df = pieces_df.where("is_first").select("file_path", "content")
        return cls(
            files.drop("location", "size").join(first_pieces_df, "file_path", "left"),
            pieces_df,
        )

    def where(self, condition: Column) -> OpenFiles:
        filtered_df = self.files.where(condition)
        if self.pieces is None:
            return OpenFiles(filtered_df)
        paths_df = materialize(filtered_df.select("file_path"))
        return OpenFiles(
            filtered_df, semi_join(self.pieces, "file_path", paths_df, "file_path")
        )

    def with_column(self, name: str, value: Column) -> OpenFiles:
        return OpenFiles(self.files.withColumn(name, value), self.pieces)

    def with_flag(self, name: str, condition: Column) -> OpenFiles:
        """Add a boolean column that is true if a condition on `content` holds anywhere in a file."""
        if self.pieces is None:
            return self.with_column(name, condition)
        flags_df = materialize(
            self.pieces.groupBy("file_path").agg(F.bool_or(condition).alias(name))
        )
        return OpenFiles(self.files.join(flags_df, "file_path"), self.pieces)


def record_pieces(blocks: DataFrame, dialect: Dialect) -> DataFrame:
    """Return record-aligned pieces with `file_path`, `is_first`, `defect` and `content`.

    A file is valid if and only if all its pieces are. The first piece starts with the file's
    header, and every other piece starts with an empty line as a placeholder header.
    """
    is_ready = F.col("is_whole") | F.isnotnull("defect")
    ready_df = blocks.where(is_ready).select(_PIECE_COLUMNS)
    unaligned_df = blocks.where(~is_ready)
    if unaligned_df.isEmpty():
        return ready_df

    ranges_df = _compute_parse_ranges(
        _resolve_quote_states(
            materialize(
                _scan_both_quote_states(repartition_small_scan(unaligned_df), dialect)
            )
        )
    )
    parts_df = _extract_ranges(unaligned_df, ranges_df)
    sorted_contents = F.sort_array(F.collect_list(F.struct("position", "content")))[
        "content"
    ]
    spanning_records_df = (
        parts_df.where(F.isnotnull("seam"))
        .groupBy(_SEAM_KEY)
        .agg(
            F.bool_or("is_first").alias("is_first"),
            F.max("defect").alias("defect"),
            F.array_join(sorted_contents.cast("array<string>"), "")
            .cast("binary")
            .alias("content"),
        )
    )
    pieces_df = (
        parts_df.where(F.isnull("seam"))
        .select(_PIECE_COLUMNS)
        .union(materialize_blocks(spanning_records_df.select(_PIECE_COLUMNS)))
    )
    placeholder_header = F.when(F.col("is_first"), b"").otherwise(b"\n")
    return union_all(
        [
            ready_df,
            pieces_df.withColumn("content", F.concat(placeholder_header, "content")),
        ]
    )


def _scan_both_quote_states(blocks: DataFrame, dialect: Dialect) -> DataFrame:
    """Scan each block twice: assuming it starts `outside` quotes, and assuming it starts `inside`.

    In each scan result, `head` is the number of bytes that complete a record from an earlier block,
    or null if that record continues. `tail` is the number of bytes after the last complete record,
    and `is_possible` indicates whether that tail is empty or a valid partial record.
    """
    terminator = rf"(?:{dialect.record_break}|\z)"
    record = f"(?:{dialect.record()}{terminator})"
    records = f"{record}*"
    header_and_records = f"{dialect.header}{terminator}{record}*"
    valid_tail_pattern = f"(?:(?:\N{BOM})?{dialect.open_record})?"

    def build_scan_result(head_size: int | None, tail: bytes) -> tuple:
        return head_size, len(tail), matches_fully(tail, valid_tail_pattern)

    def scan_block(content: bytes, is_first: bool, **block_key: object) -> dict:
        quote_prefixed = b'"' + content
        after_head = strip_prefix_pattern(quote_prefixed, record)
        head_size = (
            len(content) - len(after_head) if after_head != quote_prefixed else None
        )
        return block_key | {
            "bytes": len(content),
            "outside": build_scan_result(
                0,
                strip_prefix_pattern(
                    content, header_and_records if is_first else records
                ),
            ),
            "inside": build_scan_result(
                head_size, strip_prefix_pattern(after_head, records)
            ),
        }

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [
                scan_block(**block.as_py()) for block in batch.to_struct_array()
            ]
            yield pa.RecordBatch.from_pylist(summaries, _BLOCK_SCANS_SCHEMA)

    ship_library(blocks.sparkSession.sparkContext)
    input_df = blocks.select(*_BLOCK_KEY, "is_first", "content")
    return input_df.mapInArrow(scan_batches, from_arrow_schema(_BLOCK_SCANS_SCHEMA))


def _resolve_quote_states(scans_df: DataFrame) -> DataFrame:
    """Select the scan for each block's actual quote state, through a file's first invalid block.

    When both scans are valid, they agree on whether the block toggles the quote state. `seam` is
    the running count of blocks in which a record could start.
    """
    toggles_state = F.when(F.col("outside.is_possible"), F.col("outside.tail") > 0)
    toggles_state = toggles_state.otherwise(F.col("inside.tail") == 0).cast("int")
    starts_in_quotes = (F.col("flips") - toggles_state) % 2 == 1
    actual_scan = F.when(starts_in_quotes, F.col("inside")).otherwise(F.col("outside"))
    is_invalid = (~actual_scan["is_possible"]).cast("int")
    cumulative_df = (
        OrderedGroups.of(scans_df, ["file_path"], ["position"])
        .running_sum("flips", toggles_state)
        .running_sum("breaks", is_invalid)
        .running_sum("seam", actual_scan["head"].isNotNull().cast("int"))
        .rows
    )
    resolved_df = cumulative_df.where(F.col("breaks") == is_invalid).withColumn(
        "true", actual_scan
    )
    return resolved_df.select(*_BLOCK_KEY, "bytes", "seam", "true.head", "true.tail")


def _compute_parse_ranges(scans_df: DataFrame) -> DataFrame:
    """Return the byte ranges to parse in each block: `start`, `bytes` and, if any, `seam`.

    If a record that spans blocks is unterminated or too long, only its opening range is kept,
    which is then rejected downstream.
    """

    def build_range(start: Column, end: Column, seam_id: Column, role: str) -> Column:
        fields = {
            "start": start,
            "bytes": end - start,
            "seam": seam_id,
            "role": F.lit(role),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    head_size, tail_size, block_size, seam_id = map(
        F.col, ("head", "tail", "bytes", "seam")
    )
    split_ranges = F.array(
        build_range(F.lit(0), head_size, seam_id - 1, "end"),
        build_range(head_size, block_size - tail_size, F.lit(None), "records"),
        build_range(block_size - tail_size, block_size, seam_id, "opening"),
    )
    full_range = F.array(build_range(F.lit(0), block_size, seam_id, "middle"))
    block_ranges = F.when(head_size.isNull(), full_range).otherwise(split_ranges)
    ranges_df = scans_df.select(*_BLOCK_KEY, F.inline(block_ranges)).where(
        F.col("bytes") > 0
    )
    spanning_records_df = ranges_df.groupBy(_SEAM_KEY).agg(
        F.bool_or(F.col("role") == "end").alias("ends"),
        (F.sum("bytes") < SizeLimits.of(ranges_df.sparkSession).record_bytes).alias(
            "fits"
        ),
    )
    should_parse = F.col("role").isin("records", "opening") | F.col("ends") & F.col(
        "fits"
    )
    defect = F.when(F.col("ends") & ~F.col("fits"), LONG_RECORD).alias("defect")
    parse_ranges_df = ranges_df.join(spanning_records_df, _SEAM_KEY, "left").where(
        should_parse
    )
    return materialize(
        parse_ranges_df.select(*_BLOCK_KEY, "start", "bytes", "seam", defect)
    )


def _extract_ranges(blocks: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Slice the given byte ranges out of the blocks.

    If `ranges_df` is too large to broadcast, the result is materialized so that the blocks are
    shuffled only once.
    """
    sliced_cols = {
        "is_first": F.col("is_first") & (F.col("start") == 0),
        "content": F.substr("content", F.col("start") + 1, "bytes"),
    }
    parts_df = (
        blocks.drop("defect").join(ranges_df, _BLOCK_KEY).withColumns(sliced_cols)
    )
    return parts_df if will_be_broadcast(ranges_df) else materialize_blocks(parts_df)
