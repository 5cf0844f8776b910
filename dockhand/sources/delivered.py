"""Delivered CSV files, represented as a DataFrame with one row per `file_path`.

Each row has the file's `modified_at`, and either its inline `content` or its storage location.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.columns import column
from dockhand.functions.numbers import digits_to_integer
from dockhand.functions.text import repair_utf8
from dockhand.functions.times import cast_to_date, text_to_timestamp
from dockhand.sources.dialects import FLAT_FILE
from dockhand.sources.files import are_on_storage, list_data_files, create_file_listing
from dockhand.sources.pieces import OpenFiles
from dockhand.sources.strict_csv import ParsedFiles, StrictReader
from dockhand.storage import Location, StoragePath

# Extract path, without the file extension: dd-MM-yyyy/ENTITY-RunID-RUN-ddMMyyyyHHmmss.PART
_EXTRACT_PATH_PATTERN = (
    r"\A(?<fd>\d\d)-(?<fm>\d\d)-(?<fy>\d{4})/(?<entity>[A-Z_]+)-RunID-(?<run>\d+)-"
    r"(?<d>\d\d)(?<m>\d\d)(?<y>\d{4})(?<h>\d\d)(?<min>\d\d)(?<s>\d\d)\.\d+"
)


def read_delivered_files(
    spark: SparkSession, folder: Location, stream: bool = False
) -> DataFrame:
    """List the files under a folder as a batch or streaming DataFrame, with relative paths.

    No file is opened, so a job can filter by path and read only the files it needs.
    """
    root = StoragePath(spark, folder)
    prefix = f"{root.qualified()}/"
    if not stream:
        return create_file_listing(spark, root.files(), prefix)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return spark.readStream.load(
        prefix, "binaryFile", schema, recursiveFileLookup=True
    ).select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("file_path"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("modified_at"),
        F.col("path").alias("location"),
        F.col("length").alias("size"),
    )


def read_delivery(spark: SparkSession, path: Location) -> DataFrame:
    """List a single delivered file, or all data files under a folder, regardless of name."""
    return create_file_listing(spark, list_data_files(StoragePath(spark, path)))


def select_extract_files(files_df: DataFrame, entity: str | None = None) -> DataFrame:
    """Filter to extract files and add `extract_date`, `entity`, `run_id` and `stamp`.

    Files with the same entity, run and stamp form one batch. The entity name must match exactly.
    """
    path = F.col("file_path")
    pattern = _EXTRACT_PATH_PATTERN + _file_suffix_pattern(files_df)

    def extract_from_path(template: str) -> Column:
        return F.regexp_replace(path, pattern, template)

    if entity is not None:
        files_df = files_df.where(path.contains(f"/{entity}-RunID-"))
    path_cols = {
        "extract_date": cast_to_date(
            text_to_timestamp(extract_from_path("${fy}-${fm}-${fd} 00:00:00"))
        ),
        "entity": extract_from_path("${entity}"),
        "run_id": digits_to_integer(extract_from_path("${run}"), "int"),
        "stamp": text_to_timestamp(
            extract_from_path("${y}-${m}-${d} ${h}:${min}:${s}")
        ),
    }
    return (
        files_df.where(path.rlike(pattern))
        .withColumns(path_cols)
        .dropna(subset=list(path_cols))
    )


def parse_flat_files(
    files_df: DataFrame, name: str, header: Sequence[str] | None = None
) -> ParsedFiles:
    """Parse the files `inbox/<name>.csv` and `inbox/<name>.<part>.csv`; see `parse_delivery`."""
    prefix, path = f"inbox/{name}", F.col("file_path")
    pattern = rf"\A{re.escape(prefix)}(\.\d+)?{_file_suffix_pattern(files_df)}"
    matches_name = path.startswith(prefix) & path.rlike(pattern)
    return parse_delivery(files_df.where(matches_name), header)


def parse_delivery(
    files: DataFrame | OpenFiles, header: Sequence[str] | None = None
) -> ParsedFiles:
    """Parse the flat files that match `header` into string columns, and reject the others.

    The header defaults to the most common one among the files. It is normalized to produce the
    column names: `Custom Form Id` becomes `custom_form_id`.
    """
    open_files = OpenFiles.of(files, FLAT_FILE)
    header = header or _most_common_header(open_files)
    names = ("_".join(re.findall(r"\w+", (title or "").lower())) for title in header)
    fields = {
        name or f"column_{position}": column for position, name in enumerate(names, 1)
    }
    if len(fields) != len(header):
        raise ValueError(f"The header {list(header)} repeats a column name")
    return StrictReader(fields, FLAT_FILE, header).parse(open_files)


def _file_suffix_pattern(files_df: DataFrame) -> str:
    """Return the regex for accepted file extensions. Only files on storage can be compressed."""
    return (
        r"\.csv(?:\.(?:gz|bz2|xz|zip|zst|lz4))?\z"
        if are_on_storage(files_df)
        else r"\.csv\z"
    )


def _most_common_header(open_files: OpenFiles) -> list[str]:
    """Return the most common header, ignoring empty files and HTML pages sent instead of data."""
    header_col = FLAT_FILE.first_record(repair_utf8("content")).alias("names")
    header_counts_df = open_files.files.groupBy(header_col).count()
    valid_df = header_counts_df.where(F.array_join("names", "").rlike(r"\A\s*+[^<]"))
    if most_common := valid_df.orderBy(
        F.desc("count"), F.desc(F.size("names")), "names"
    ).first():
        return most_common.names
    if open_files.pieces is not None:
        if (
            unreadable := open_files.pieces.select("file_path", "defect")
            .dropna()
            .first()
        ):
            raise ValueError(
                f"{unreadable.file_path} cannot be loaded: {unreadable.defect}"
            )
    raise ValueError("No delivered file starts with a header")
