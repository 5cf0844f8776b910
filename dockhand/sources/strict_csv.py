"""Strict CSV parsing that accepts or rejects each file as a whole.

Spark's CSV reader silently repairs malformed quoting, so files are validated and tokenized with
regular expressions instead. A small file stored inline in a column is parsed by the task that reads
it, without a shuffle. Large inline files and files in storage are first split into chunks
(`pieces`), which are validated in parallel against the same patterns and tokenized in bulk. A
file's rows and validation result are therefore independent of its size and compression.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from dockhand.functions.printed import read_printed
from dockhand.functions.text import first_line, repair_utf8
from dockhand.operators.joins import lookup
from dockhand.operators.projection import union_all
from dockhand.runtime import (
    Schema,
    to_struct_type,
    materialize,
    materialize_with_metrics,
    repartition_small_scan,
)
from dockhand.sources.blocks import SizeLimits, read_inline_blocks
from dockhand.sources.dialects import (
    BROKEN_QUOTING,
    EMPTY,
    EXTRACT_DIALECT,
    OTHER_HEADER,
    REJECTION_REASONS,
    UNREADABLE,
    WRONG_WIDTH,
    Dialect,
    UnreadableFileError,
)
from dockhand.sources.pieces import OpenFiles, record_pieces
from dockhand.sources.scanning import split_records
from dockhand.workers import ship_library

# Maps field names, in file order, to parsers that return a typed value, or null on failure.
FieldParsers = Mapping[str, Callable[[Column], Column]]

# Each chunk yields a status row (`defect` or a count of `records`) and one `values` row per record.
_SPLIT_RESULT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "defect": pa.string(),
        "records": pa.int64(),
        "values": pa.list_(pa.string()),
    }
)


def build_field_parsers(schema: Schema) -> FieldParsers:
    """Build parsers that map CSV fields to the schema's columns by position."""
    struct_type = to_struct_type(schema)
    if len({name.lower() for name in struct_type.names}) < len(struct_type):
        raise ValueError(f"The schema repeats a column name: {struct_type.names}")
    return {
        field.name: partial(read_printed, data_type=field.dataType)
        for field in struct_type
    }


@dataclass(frozen=True)
class ParsedFiles:
    """Validation results and parsed records in one DataFrame, with file metadata on every row.

    Each file has one status row, where `record` is null. For a valid file, `records` holds the
    record count. Only rejected files have a `reason` and retain their `content`, which is just a
    prefix for a large file that remains in storage.
    """

    rows: DataFrame

    def records(self, *file_columns: str) -> DataFrame:
        return self.rows.where(F.col("record").isNotNull()).select(
            *file_columns, "record.*"
        )

    def verdicts(self) -> DataFrame:
        is_status_row = F.col("reason").isNotNull() | F.col("records").isNotNull()
        return self.rows.where(is_status_row).drop("record")

    def rejected(self) -> DataFrame:
        """Return the rejected files to quarantine."""
        return self.rows.where(F.col("reason").isNotNull()).select(
            "file_path", "reason", "content"
        )


def reason_rank() -> Column:
    """Return the 1-based position of `reason` in REJECTION_REASONS."""
    return F.array_position(F.lit(list(REJECTION_REASONS)), F.col("reason"))


def header_names() -> Column:
    """Extract the comma-separated column names from the first line of `content`, without quotes."""
    header_line = repair_utf8(first_line(F.col("content").cast("string")))
    return F.split(F.replace(header_line, F.lit('"')), ",")


@dataclass(frozen=True)
class StrictReader:
    """Reads CSV fields by position. The header row is skipped, and validated if `header` is set."""

    fields: FieldParsers
    dialect: Dialect = EXTRACT_DIALECT
    header: Sequence[str] | None = None

    def parse(
        self, files: DataFrame | OpenFiles, with_records: bool = True
    ) -> ParsedFiles:
        """Parse the files and materialize the result for reuse. `file_path` must be unique."""
        open_files = OpenFiles.of(files, self.dialect)
        if open_files.pieces is not None:
            return ParsedFiles(
                self._parse_in_pieces(open_files.files, open_files.pieces, with_records)
            )

        inline_df = open_files.files
        is_large = (
            F.length("content") > SizeLimits.of(inline_df.sparkSession).file_bytes
        )
        # This pass only detects large files, so their content is set to null.
        content_if_small = F.when(~is_large, F.col("content"))
        flagged_df = inline_df.withColumns(
            {"large": is_large, "content": content_if_small}
        )
        parsed_df, metrics = materialize_with_metrics(
            self._parse_whole(repartition_small_scan(flagged_df), with_records).rows,
            any_large=F.bool_or("large"),
        )
        result_dfs = [parsed_df.where(~F.col("large")).drop("large")]
        if metrics["any_large"]:
            large_files_df = inline_df.where(is_large)
            pieces = record_pieces(read_inline_blocks(large_files_df), self.dialect)
            result_dfs.append(
                self._parse_in_pieces(large_files_df, pieces, with_records)
            )
        return ParsedFiles(union_all(result_dfs))

    def schema_for(self, files: DataFrame) -> StructType:
        """Return the output schema of `parse` without reading any data."""
        return self._parse_whole(files, with_records=True).rows.schema

    def parse_pieces(self, pieces: DataFrame, with_records: bool = True) -> ParsedFiles:
        """Parse each chunk independently. The result is lazy and is not materialized.

        A file can have several status rows: one per chunk, and one in place of each record with an
        unparseable value. Its records are valid only if none of those rows has a `reason`.
        """
        text_df = _with_column_evaluated_once(
            pieces, "text", repair_utf8("content")
        ).select(
            "file_path",
            F.coalesce("defect", self._opening_defect(F.col("text"))).alias("defect"),
            F.col("text").cast("binary"),
        )
        ship_library(pieces.sparkSession.sparkContext)
        split_batches = partial(
            _split_pieces, dialect=self.dialect, width=len(self.fields)
        )
        values, record = F.col("values"), F.col("record")
        # The loop in `array_compact` also stops codegen from emitting one method too large to JIT.
        typed_df = text_df.mapInArrow(
            split_batches, from_arrow_schema(_SPLIT_RESULT_SCHEMA)
        ).withColumns(
            {
                "record": self._typed(values, 0),
                "given": F.array_size(F.array_compact(values)),
            }
        )
        parsed_flags = F.array(*(record[name].isNotNull() for name in self.fields))
        has_parse_error = F.array_size(F.array_remove(parsed_flags, False)) < F.col(
            "given"
        )
        reason = F.coalesce("defect", F.when(has_parse_error, UNREADABLE))

        is_record = F.isnull("reason") & F.isnull("records")
        result_df = _with_column_evaluated_once(typed_df, "reason", reason).where(
            ~is_record | F.lit(with_records)
        )
        valid_record = F.when(is_record, record).alias("record")
        return ParsedFiles(
            result_df.select("file_path", "reason", "records", valid_record)
        )

    def _parse_whole(self, files: DataFrame, with_records: bool) -> ParsedFiles:
        stages = {
            "text": repair_utf8("content"),
            "defect": self._defect(F.col("text")),
            "values": F.when(F.col("defect").isNull(), self._values(F.col("text"))),
            "typed": self._typed_records(F.col("values")),
            "reason": F.coalesce(
                "defect", self._unreadable(F.col("values"), F.col("typed"))
            ),
        }
        staged_df = files.withColumn("is_first", F.lit(True))
        for name, expr in stages.items():
            staged_df = _with_column_evaluated_once(staged_df, name, expr)

        is_valid = F.col("reason").isNull()
        status_columns = {
            "reason": F.col("reason"),
            "content": F.when(~is_valid, F.col("content")),
            "records": F.when(is_valid, F.array_size("typed").cast("bigint")),
        }
        output_records = F.when(
            is_valid & F.lit(with_records), F.array_prepend("typed", None)
        )
        file_columns = files.drop("is_first", "defect", "content").columns
        result_df = staged_df.withColumns(status_columns).select(
            *file_columns,
            *status_columns,
            F.explode_outer(output_records).alias("record"),
        )
        record_count = F.when(F.col("record").isNull(), F.col("records"))
        return ParsedFiles(result_df.withColumn("records", record_count))

    def _parse_in_pieces(
        self, files: DataFrame, pieces: DataFrame, with_records: bool
    ) -> DataFrame:
        """Return status rows and record rows. A file is valid only if all of its chunks are."""
        parsed = ParsedFiles(
            materialize(
                self.parse_pieces(repartition_small_scan(pieces), with_records).rows
            )
        )
        primary_reason = F.min_by("reason", reason_rank())
        status_df = materialize(
            parsed.verdicts()
            .groupBy("file_path")
            .agg(primary_reason.alias("reason"), F.sum("records").alias("records"))
        )
        is_valid = F.col("reason").isNull()
        valid_df = files.drop("content").join(status_df.where(is_valid), "file_path")
        rejected_df = files.join(
            status_df.where(~is_valid).drop("records"), "file_path"
        )
        file_status_df = materialize(union_all([valid_df, rejected_df]))
        records_df = parsed.rows.where(F.isnotnull("record"))
        accepted_df = file_status_df.where(is_valid)
        file_columns = {
            name: name for name in files.drop("file_path", "content").columns
        }
        valid_records_df = lookup(
            records_df,
            "file_path",
            accepted_df,
            "file_path",
            file_columns,
            required=True,
        )
        return union_all([file_status_df, valid_records_df])

    def _opening_defect(self, text: Column) -> Column:
        """Return the rejection reason for empty input or a header mismatch, otherwise null."""
        defect = F.when(text.isin("", "\N{BOM}"), EMPTY)
        if self.header is not None:
            header_mismatch = self.dialect.first_record(text) != F.lit(
                list(self.header)
            )
            defect = defect.when(F.col("is_first") & header_mismatch, OTHER_HEADER)
        return defect

    def _defect(self, text: Column) -> Column:
        """Return the rejection reason for a structurally invalid file, otherwise null."""
        dialect = self.dialect

        def all_records_match(pattern: str) -> Column:
            end = dialect.record_break
            return text.rlike(
                rf"(?s)\A{dialect.header}(?:{end}(?!\z){pattern})*+(?:{end})?\z"
            )

        return (
            self._opening_defect(text)
            .when(all_records_match(dialect.record(len(self.fields))), None)
            .when(all_records_match(dialect.record()), WRONG_WIDTH)
            .otherwise(BROKEN_QUOTING)
        )

    def _values(self, text: Column) -> Column:
        """Extract and unquote all values of a well-formed file into a flat array."""
        dialect = self.dialect
        prefix = rf"(?:\A{dialect.header})?+(?:{dialect.separator}|{dialect.record_break}(?!\z))"
        fields = F.regexp_extract_all(text, F.lit(rf"(?s)\G{prefix}({dialect.field})"))
        return F.transform(fields, dialect.value)

    def _typed(self, values: Column, start: Column | int) -> Column:
        parsers = enumerate(self.fields.items())
        return F.struct(
            *(parse(values[start + i]).alias(name) for i, (name, parse) in parsers)
        )

    def _typed_records(self, values: Column) -> Column:
        value_count = F.array_size(values)
        offsets = F.sequence(F.lit(0), value_count, F.lit(len(self.fields)))
        return F.transform(
            F.filter(offsets, lambda start: start < value_count),
            lambda start: self._typed(values, start),
        )

    def _unreadable(self, values: Column, records: Column) -> Column:
        """Return a rejection reason if type conversion turned any non-null value into null."""

        def has_parse_error(record: Column, record_index: Column) -> Column:
            start = record_index * len(self.fields)
            field_errors = (
                record[name].isNull() & values[start + i].isNotNull()
                for i, name in enumerate(self.fields)
            )
            return reduce(operator.or_, field_errors)

        any_parse_error = F.array_contains(F.transform(records, has_parse_error), True)
        return F.when(any_parse_error, UNREADABLE)


def _split_pieces(
    batches: Iterator[pa.RecordBatch], dialect: Dialect, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_path, defect, text in zip(*batch.columns):
            try:
                if defect.is_valid:
                    raise UnreadableFileError(defect.as_py())
                records = split_records(text.as_py(), dialect, width)
            except UnreadableFileError as error:
                yield pa.record_batch(
                    [[file_path], [str(error)], [None], [None]], _SPLIT_RESULT_SCHEMA
                )
                continue
            yield pa.record_batch(
                [[file_path], [None], [len(records)], [None]], _SPLIT_RESULT_SCHEMA
            )
            paths = pa.repeat(file_path, len(records))
            nulls = pa.nulls(len(records))
            yield pa.record_batch([paths, nulls, nulls, records], _SPLIT_RESULT_SCHEMA)


def _with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that Spark evaluates once per row, by exploding a single-element array.

    The optimizer would otherwise inline the expression into downstream filters and loops.
    """
    return rows.withColumn(name, F.explode_outer(F.array(expr)))
