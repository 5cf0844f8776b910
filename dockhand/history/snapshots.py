"""Landed vendor batches as a numbered sequence of full snapshots."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhand.exchange.vendor_extracts import parse_vendor_extracts
from dockhand.operators.joins import lookup
from dockhand.operators.ordered import OrderedGroups
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import materialize
from dockhand.sources.strict_csv import ParsedFiles


@dataclass(frozen=True)
class VendorSnapshots:
    """Full vendor snapshots, one per valid batch.

    Batches with a corrupt file are skipped, since their missing vendors would look deleted.
    `batches` holds each valid batch's `stamp` and `batch_no`, numbered from 1 in timestamp order.
    """

    parsed: ParsedFiles
    batches: DataFrame

    @classmethod
    def from_files(cls, files: DataFrame) -> VendorSnapshots:
        return cls.from_parsed(parse_vendor_extracts(files))

    @classmethod
    def from_parsed(cls, parsed: ParsedFiles) -> VendorSnapshots:
        corruption_summary = _summarize_corrupt_files(parsed.verdicts())
        valid_batches = corruption_summary.where(F.col("damaged_files") == 0).select(
            "stamp"
        )
        numbered = OrderedGroups.of(valid_batches, [], ["stamp"]).running_sum(
            "batch_no", F.lit(1)
        )
        return cls(parsed, materialize(numbered.rows))

    def vendors(self, *attributes: str) -> DataFrame:
        """Return one row per snapshot (`stamp`, `batch_no`) and `vendor_id`, with `attributes`."""
        records = self.parsed.records("stamp").select("stamp", "vendor_id", *attributes)
        deduplicated = records.dropna(subset=["vendor_id"]).distinct()
        return lookup(
            deduplicated,
            "stamp",
            self.batches,
            "stamp",
            {"batch_no": "batch_no"},
            required=True,
        )

    def with_stamp(
        self, df: DataFrame, batch_no_column: str, output_column: str, required: bool
    ) -> DataFrame:
        """Add the timestamp of the snapshot referenced by `batch_no_column` as `output_column`."""
        return lookup(
            df,
            batch_no_column,
            self.batches,
            "batch_no",
            {output_column: "stamp"},
            required=required,
        )


def report_skipped_batches(warehouse: Warehouse, validation_results: DataFrame) -> None:
    """Write the `vendor_batches_skipped` table from the validation results of all files."""
    skipped = _summarize_corrupt_files(validation_results).where(
        F.col("damaged_files") > 0
    )
    warehouse.table("vendor_batches_skipped").replace(skipped)


def _summarize_corrupt_files(validation_results: DataFrame) -> DataFrame:
    corrupt_path = F.when(F.col("reason").isNotNull(), F.col("file_path"))
    return validation_results.groupBy("stamp").agg(
        F.max("run_id").alias("run_id"),
        F.count("reason").alias("damaged_files"),
        F.min(corrupt_path).alias("first_damaged_file"),
        F.min_by("reason", corrupt_path).alias("reason"),
    )
