"""Base class for streaming jobs.

Source rows can arrive months late and must still be processed, so there are no watermarks or
expiring state. Instead, each micro-batch is merged into persisted tables. The merges are
idempotent, so resuming from a Spark checkpoint neither loses nor duplicates data.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockhand.functions.columns import ColumnOrName
from dockhand.runtime import to_struct_type
from dockhand.sources.stored import BucketedTable, StoredTable
from dockhand.storage import Location, StoragePath, brief_scratch


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under one base directory."""

    # Schema of the columns that the job reads from the stream.
    input_schema: str
    # Retention period that keeps a table version readable after a later batch supersedes it.
    reader_grace = timedelta(hours=1)

    def __init__(self, spark: SparkSession, base_dir: Location):
        self.spark = spark
        self.folder = StoragePath(spark, base_dir)
        self._tables: list[StoredTable] = []

    def watch(
        self, input_dir: Location, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files from a directory and its subdirectories."""
        reader = self.spark.readStream.schema(self.input_schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(str(input_dir))

    def inputs(self, input_dir: Location) -> list[DataFrame]:
        """Return the job's input streams, all read from the same directory."""
        return [self.watch(input_dir)]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint with trigger interval `every` (e.g. `5 minutes`).

        Without an interval, the query stops once all available data has been processed.
        """
        input_df = self._needed_columns(self._combined(*streams))
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = input_df.writeStream.foreachBatch(self._on_batch).trigger(**trigger)
        return writer.start(checkpointLocation=str(self.folder / "progress"))

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(*streams).awaitTermination()

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch into the persisted tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output table."""

    def _table(self, name: str) -> StoredTable:
        self._tables.append(table := StoredTable(self.folder / name))
        return table

    def _bucketed_table(
        self, name: str, bucket_key: ColumnOrName, ids_per_range: int
    ) -> BucketedTable:
        self._tables.append(
            table := BucketedTable(self.folder / name, bucket_key, ids_per_range)
        )
        return table

    def _combined(self, stream: DataFrame) -> DataFrame:
        """Combine the input streams into one stream with the columns of `input_schema`."""
        return stream

    def _needed_columns(self, stream: DataFrame) -> DataFrame:
        return stream.select(*to_struct_type(self.input_schema).names)

    def _on_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        with brief_scratch(self.spark):
            self.apply(batch_df)
        for table in self._tables:
            table.remove_own_superseded(self.reader_grace)
