"""Streaming ingestion of vendor extract files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.exchange.vendor_extracts import FIELDS, VENDORS
from dockhand.functions.columns import total
from dockhand.functions.times import cast_to_date
from dockhand.operators.joins import anti_join
from dockhand.runtime import materialize, create_small_dataframe
from dockhand.sources.delivered import select_extract_files, read_delivered_files
from dockhand.sources.files import are_on_storage, create_file_listing
from dockhand.sources.strict_csv import ParsedFiles, StrictReader
from dockhand.storage import Location, StoragePath, StoredFile
from dockhand.streaming.job import StreamingJob


class ExtractIngest(StreamingJob):
    """Appends valid vendor extracts to a typed table and tracks load statistics per delivery.

    Parsed files are partitioned by the date of their `stamp`. Already ingested files are skipped,
    so each is loaded exactly once. Large files are split and parsed in parallel. The stream may
    also be a listing of stored files, plain or compressed; no task then holds a whole file in memory.
    """

    input_schema = "file_path string, modified_at timestamp_ntz, content binary"
    _TALLY = (
        "run_id int, stamp timestamp_ntz, files_loaded bigint, files_rejected bigint,"
        " records bigint, vendors bigint, newest_change timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, base_dir: Location):
        super().__init__(spark, base_dir)
        self._parsed = self._bucketed_table(
            "parsed", F.unix_date(cast_to_date("stamp")), ids_per_range=1
        )
        self._tally = self._table("tally")
        empty_df = select_extract_files(
            create_small_dataframe(spark, [], self.input_schema), VENDORS
        )
        self._schema = StrictReader(FIELDS).schema_for(empty_df)
        self._watched: StoragePath | None = None
        self._reported_empty: set[StoredFile] = set()

    def watch_files(self, input_dir: Location) -> DataFrame:
        """Stream files from a directory tree. Files must be fully written before being moved in.

        An empty file triggers a micro-batch but produces no row. Each micro-batch therefore lists
        the directory to find empty files, which are rejected like any other invalid file.
        """
        self._watched = StoragePath(self.spark, input_dir)
        return read_delivered_files(self.spark, input_dir, stream=True)

    def apply(self, batch_df: DataFrame) -> None:
        """Ingest a micro-batch's new files and recompute statistics for the affected deliveries."""
        files_df = select_extract_files(batch_df, VENDORS)
        deliveries_df = materialize(files_df.select("run_id", "stamp").distinct())
        if not (day_buckets := self._parsed.buckets_of(deliveries_df)):
            return
        ingested_df = ParsedFiles(
            self._parsed.read_buckets(day_buckets, self._schema)
        ).verdicts()
        new_files_df = anti_join(
            files_df,
            "file_path",
            materialize(ingested_df.select("file_path")),
            "file_path",
        )
        self._parsed.add(StrictReader(FIELDS).parse(new_files_df).rows)

        stats_df = (
            self._parsed.read_buckets(day_buckets, self._schema)
            .groupBy("run_id", "stamp")
            .agg(
                F.count("records").alias("files_loaded"),
                F.count("reason").alias("files_rejected"),
                total("records").alias("records"),
                F.count_distinct("record.vendor_id").alias("vendors"),
                F.max("record.date_last_modified").alias("newest_change"),
            )
        )
        unchanged_df = self.result().join(
            deliveries_df, deliveries_df.columns, "left_anti"
        )
        self._tally.replace(
            unchanged_df.unionByName(
                stats_df.join(deliveries_df, deliveries_df.columns, "left_semi")
            )
        )

    def result(self) -> DataFrame:
        return self._tally.read(if_missing=self._TALLY)

    def records(self) -> DataFrame:
        """Return all typed records loaded so far, with their source file paths."""
        return ParsedFiles(self._parsed.read(if_missing=self._schema)).records(
            "file_path"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected files with their rejection reasons and contents."""
        return ParsedFiles(self._parsed.read(if_missing=self._schema)).rejected()

    def _needed_columns(self, stream: DataFrame) -> DataFrame:
        return stream if are_on_storage(stream) else super()._needed_columns(stream)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        listed_files = self._watched.files() if self._watched else []
        empty_files = {file for file in listed_files if not file.size}
        if new_empty_files := list(empty_files - self._reported_empty):
            batch_df = batch_df.unionByName(
                create_file_listing(
                    self.spark, new_empty_files, f"{self._watched.qualified()}/"
                )
            )
        super()._on_batch(batch_df, batch_id)
        self._reported_empty = empty_files
