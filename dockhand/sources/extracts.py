"""The loader's CSV exchange format.

Every file starts with a quoted header. Every value is double-quoted, with backslashes and quotes
escaped by a backslash. Null is an unquoted empty field, to distinguish it from an empty string.
"""

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType

from dockhand.functions.columns import quoted
from dockhand.runtime import Schema, observe_metrics
from dockhand.sources.dialects import EXTRACT_DIALECT, Dialect
from dockhand.storage import Location

# Multiline CSV files are not splittable (one task reads each), so cap the records per file.
# The cap is a power of two, since monotonically_increasing_id counts rows in its low bits.
RECORDS_PER_FILE = 1 << 20

# Types that cannot round-trip through their string representation.
_UNPRINTABLE_TYPES = (BinaryType, ArrayType, MapType, StructType)


@dataclass(frozen=True)
class ExtractFormat:
    """Format options that the writer and reader must agree on. `compression` may be `gzip`."""

    delimiter: str = ","
    compression: str = "none"

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in '"\\\r\n':
            raise ValueError(
                "The delimiter is one character, and no quote, backslash or line end"
            )

    @property
    def dialect(self) -> Dialect:
        return replace(EXTRACT_DIALECT, delimiter=self.delimiter)

    def write(self, rows: DataFrame, folder: Location) -> int:
        """Write rows as part files in a new folder and return the row count.

        Spark's CSV writer cannot quote everything except nulls, so records are written as text,
        with the header prepended to the first row of each file. A leading placeholder row ensures
        that a header-only file is written even when the input is empty.
        """
        observed_df, observation = observe_metrics(rows, rows=F.count("*"))
        placeholder_df = rows.sparkSession.range(0, 1, 1, 1).select(
            F.lit(None).alias("line")
        )
        lines_df = placeholder_df.union(observed_df.select(self.record(rows.schema)))

        header = self.header(rows.schema)
        header_if_first = F.when(
            F.monotonically_increasing_id() % RECORDS_PER_FILE == 0, header
        )
        writer = lines_df.select(
            F.concat_ws("\n", header_if_first, "line").alias("text")
        ).write
        writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
            str(folder), self.compression
        )
        return observation.get["rows"]

    def read(
        self, spark: SparkSession, schema: Schema, *folders: Location
    ) -> DataFrame:
        """Read newly written files with Spark's built-in CSV reader, matching columns by position.

        A wrong field count or type fails the job, but malformed quoting is not detected. For files
        that may be corrupt, use `StrictReader` with this format's `dialect`.
        """
        return spark.read.csv(
            [str(folder) for folder in folders],
            schema=schema,
            header=True,
            sep=self.delimiter,
            escape="\\",
            multiLine=True,
            # The default null marker is the empty string, which would also turn `""` into null.
            nullValue=uuid.uuid4().hex,
            mode="FAILFAST",
        )

    def header(self, schema: StructType) -> str:
        return self.delimiter.join(map(_quote_column_name, schema.names))

    def record(self, schema: StructType) -> Column:
        """Serialize a row as a CSV record.

        One `transform` quotes all values, since an expression per column would overload the JIT.
        """
        for field in schema:
            if isinstance(field.dataType, _UNPRINTABLE_TYPES):
                raise TypeError(f"An extract cannot hold {field.simpleString()}")
        string_casts = ", ".join(f"string({quoted(name)})" for name in schema.names)
        values = F.expr(f"array({string_casts})")
        return F.array_join(
            F.transform(values, _quote_field), self.delimiter, null_replacement=""
        )


def _quote_field(value: Column) -> Column:
    escaped = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit('"'), F.lit('\\"'))
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def _quote_column_name(name: str) -> str:
    return '"' + name.replace("\\", "\\\\").replace('"', '\\"') + '"'
