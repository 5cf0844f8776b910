"""Utilities for listing files on storage, reading their raw bytes and computing their digests.

Spark's readers depend on file names: they skip names that start with a dot or an underscore, and
infer compression from the extension. Delivered files can have any name, so they are listed here,
and Spark reads affected files through aliases in a Hadoop ViewFs mount table.
"""

import re
import zlib
from collections.abc import Mapping, Sequence
from contextlib import suppress
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.operators.projection import union_all
from dockhand.runtime import create_small_dataframe
from dockhand.storage import ChecksumMismatchError, StoragePath, StoredFile

# A DataFrame of files has either inline `content` or, as here, each file's storage location.
LISTING_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, location string, size bigint"
)

# Files that writers create alongside their data: success markers, folder markers and checksums.
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|.*_\$folder\$|\..+\.crc")
# Temporary names of files and folders that are still being written.
_UNFINISHED = re.compile(r"(\A|/)_temporary/|\._COPYING_\Z")

_SAFE_FILENAME_PATTERN = re.compile(r"[^._](.*\.csv|.*\.txt|[^.]*)")
_ALIAS_ROOT_URI = "viewfs://dockhand/"
_ALIASES_PER_SCAN = 1024

# Prime modulus for a digest's weighted sum, chosen so that no product overflows.
_MODULUS = 2**31 - 1
# Up to this file count and total size, computing digests on the driver beats starting a job.
_FEW_FILES, _FEW_BYTES = 16, 2 << 20
# Bypass Hadoop's local checksum files, which would abort a scan at the first corrupt file.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def list_data_files(path: StoragePath) -> list[StoredFile]:
    """List the file at `path`, or all non-marker files under it. Reject incomplete deliveries."""
    if not path.exists():
        raise FileNotFoundError(f"Nothing was delivered at {path}")
    root = path.qualified()
    files = [
        file
        for file in path.files()
        if file.location == root or not is_marker_file(file)
    ]
    for file in files:
        if _UNFINISHED.search(file.location.removeprefix(root)):
            raise ValueError(f"{file.location} is still being written")
    return files


def is_marker_file(file: StoredFile) -> bool:
    return bool(_MARKER_FILE_PATTERN.fullmatch(file.name))


def create_file_listing(
    spark: SparkSession, files: Sequence[StoredFile], prefix: str = ""
) -> DataFrame:
    """Create a DataFrame of file metadata, where `file_path` is the location without `prefix`."""
    rows = [
        (f.location.removeprefix(prefix), f.modified_at, f.location, f.size)
        for f in files
    ]
    return create_small_dataframe(spark, rows, LISTING_SCHEMA)


def are_on_storage(files: DataFrame) -> bool:
    return "content" not in files.columns


def file_size(files: DataFrame) -> Column:
    """Return each file's raw size in bytes, whether its content is inline or on storage."""
    return F.col("size") if are_on_storage(files) else F.length("content")


def read_raw_lines(
    spark: SparkSession,
    locations: Sequence[str],
    longest: int = 2**31 - 1,
    **options: str,
) -> DataFrame:
    """Read LF-delimited bytes without decompression, returning `uri`, `split` and `line`.

    Each task reads a byte range starting at offset `split` and emits its lines in order. It skips
    a byte order mark at the start of a file, and any line of `longest` bytes or more.
    """

    def scan(paths: Sequence[str], mount_options: Mapping[str, str]) -> DataFrame:
        reader = spark.read.option(
            "mapreduce.input.linerecordreader.line.maxlength", longest
        )
        reader = reader.options(**options, **mount_options)
        lines_df = reader.text(list(paths), lineSep="\n", recursiveFileLookup=True)
        return lines_df.selectExpr(
            "_metadata.file_path uri",
            "_metadata.file_block_start split",
            "binary(value) line",
        )

    safe_paths, paths_to_alias = [], []
    for location in locations:
        name = location.rpartition("/")[2]
        (
            safe_paths if _SAFE_FILENAME_PATTERN.fullmatch(name) else paths_to_alias
        ).append(location)
    batch_starts = range(0, len(paths_to_alias), _ALIASES_PER_SCAN)
    scans = [
        scan(*_build_path_aliases(paths_to_alias[start : start + _ALIASES_PER_SCAN]))
        for start in batch_starts
    ]
    if safe_paths:
        scans.append(
            scan([re.sub(r"[][*?{}\\]", r"\\\g<0>", path) for path in safe_paths], {})
        )
    return union_all(
        scans
        or [create_small_dataframe(spark, [], "uri string, split bigint, line binary")]
    )


def resolve_location(uri: str) -> str:
    """Map a `uri` returned by `read_raw_lines` back to the file's original location."""
    if uri.startswith(_ALIAS_ROOT_URI):
        return bytes.fromhex(uri.removeprefix(_ALIAS_ROOT_URI)).decode()
    return unquote(uri)


def digests(spark: SparkSession, files: Sequence[StoredFile]) -> dict[str, str]:
    """Return a digest of each file's raw bytes, keyed by location.

    A digest detects corruption, not tampering. It consists of the file size, the line count, the
    sum of the lines' CRC-32s, and that sum weighted by line number. Tasks can compute partial
    results in parallel, regardless of where the file is split.
    """
    checksums = {}
    for location, partials in groupby(
        sorted(_compute_partial_checksums(spark, files)), itemgetter(0)
    ):
        line_count = crc_sum = weighted_sum = 0
        for (
            _,
            _,
            split_line_count,
            first_line_id,
            split_crc_sum,
            split_weighted_sum,
        ) in partials:
            weighted_sum += (
                split_weighted_sum + (line_count - first_line_id) * split_crc_sum
            )
            line_count = line_count + split_line_count
            crc_sum = crc_sum + split_crc_sum
        checksums[location] = f"-{line_count}-{crc_sum:x}-{weighted_sum % _MODULUS:x}"
    return {
        file.location: f"{file.size}{checksums.get(file.location, '')}"
        for file in files
    }


def _compute_partial_checksums(
    spark: SparkSession, files: Sequence[StoredFile]
) -> list[tuple]:
    if len(files) <= _FEW_FILES and sum(file.size for file in files) <= _FEW_BYTES:
        with suppress(ChecksumMismatchError):
            return [
                _compute_file_checksums(StoragePath(spark, file.location))
                for file in files
                if file.size
            ]
    locations = [file.location for file in files]
    return _compute_split_checksums(
        read_raw_lines(spark, locations, **_NO_CHECKSUM_OPTIONS)
    )


def _compute_split_checksums(lines_df: DataFrame) -> list[tuple]:
    """Return (location, offset, line count, first line ID, CRC sum, weighted sum) per split."""
    numbered_df = lines_df.selectExpr(
        "*", "crc32(line) crc", "monotonically_increasing_id() number"
    )
    agg_exprs = (
        "count(*)",
        "min(number)",
        "sum(crc)",
        f"sum(number % {_MODULUS} * crc % {_MODULUS})",
    )
    splits = numbered_df.groupBy("uri", "split").agg(*map(F.expr, agg_exprs)).collect()
    return [(resolve_location(uri), *split_stats) for uri, *split_stats in splits]


def _compute_file_checksums(file: StoragePath) -> tuple:
    content = file.read_bytes().removeprefix("\N{BOM}".encode()).removesuffix(b"\n")
    crcs = list(map(zlib.crc32, content.split(b"\n")))
    return (
        file.uri,
        0,
        len(crcs),
        0,
        sum(crcs),
        sum(n * crc for n, crc in enumerate(crcs)),
    )


def _build_path_aliases(locations: Sequence[str]) -> tuple[list[str], dict[str, str]]:
    """Return a hex-encoded alias for each location, and the ViewFs options that mount them."""
    aliases = {
        location.encode().hex(): quote(location, safe="/:@") for location in locations
    }
    mount_options = {
        f"fs.viewfs.mounttable.dockhand.link./{alias}": uri
        for alias, uri in aliases.items()
    }
    # Give each scan its own mount table, but reuse the cached underlying file systems.
    mount_options |= {
        "fs.viewfs.impl.disable.cache": "true",
        "fs.viewfs.enable.inner.cache": "false",
    }
    return [_ALIAS_ROOT_URI + alias for alias in aliases], mount_options
