"""Tests for incremental jobs that resume from a persisted table."""

from dockhand.functions.text import newlines_delete
from dockhand.history.reconciliation import incremental_load_reconciliation
from dockhand.history.vendors import (
    merge_snapshot,
    vendor_dimension_merge,
    vendor_history,
)
from dockhand.operators.projection import conform_to_schema
from dockhand.plans.periods import YEARS
from dockhand.plans.promotion import prestage_script_promotion
from dockhand.plans.purchasing import VENDORS
from dockhand.plans.runs import purchase_order_upsert
from dockhand.sources.strict_csv import StrictReader
from tests.awkward import VENDOR_HEADER, format_extract_record
from tests.support import parse_timestamp, to_sorted_rows

FILE_SCHEMA = "file_path string, modified_at timestamp_ntz, content binary"
SNAPSHOT_SCHEMA = "vendor_id bigint, name string, creditlimit double, payment_terms_id bigint, isinactive string"


def test_surrogate_keys_are_stable_across_soft_deletes_and_repeated_merges(
    table, warehouse
):
    dimension = warehouse.table("vendors")

    def merge(day, *vendors):
        snapshot_df = table(
            SNAPSHOT_SCHEMA, *((*vendor, None, None, None) for vendor in vendors)
        )
        merge_snapshot(dimension, snapshot_df, parse_timestamp(f"2024-01-0{day}"))
        return to_sorted_rows(
            dimension.read(), "vendor_key", "vendor_id", "name", "is_deleted"
        )

    merge(1, (30, "c"), (20, "b"))
    second = merge(2, (30, "c"), (10, "a"))
    assert second == [(1, 20, "b", True), (2, 30, "c", False), (3, 10, "a", False)]
    final = merge(3, (20, None))
    assert final == [(1, 20, None, False), (2, 30, "c", True), (3, 10, "a", True)]
    assert merge(3, (20, None)) == merge(2, (30, "c"), (10, "a")) == final


def test_incremental_merge_parses_only_late_files_and_repaired_batches(
    spark, table, warehouse, monkeypatch
):
    archive = {}
    original_parse = StrictReader.parse
    parsed_file_counts = []

    def spy_parse(reader, files):
        parsed_file_counts.append(files.count())
        return original_parse(reader, files)

    def merge(*files):
        for day, part, vendor_id, name in files:
            path = f"0{day}-01-2024/VENDORS-RunID-{day}-0{day}012024000000.{part}.csv"
            content = f"{VENDOR_HEADER}\n{format_extract_record(day, vendor_id, name, *[None] * 6)}"
            archive[path] = (
                path,
                parse_timestamp(f"2024-02-0{len(parsed_file_counts) + 1}"),
                content.encode(),
            )
        files_df = table(FILE_SCHEMA, *archive.values())
        merged_df = vendor_dimension_merge(
            spark, {"landed_files": files_df}, warehouse.folder
        )
        skipped = to_sorted_rows(
            warehouse.table("vendor_batches_skipped").read(), "run_id"
        )
        return (
            to_sorted_rows(merged_df, "vendor_key", "vendor_id", "name", "is_deleted"),
            skipped,
        )

    monkeypatch.setattr(StrictReader, "parse", spy_parse)
    # The second file is intentionally malformed.
    first = merge((1, 0, 30, "old"), (1, 1, "x", None), (2, 0, 30, "new"))
    assert first == merge() == ([(1, 30, "new", False)], [(1,)])
    expected_after_late_file = [(1, 30, "new", False), (2, 20, "late", False)]
    assert merge((2, 1, 20, "late")) == (expected_after_late_file, [(1,)])
    assert merge((1, 1, 10, "repaired")) == (
        [*expected_after_late_file, (3, 10, "repaired", True)],
        [],
    )
    assert parsed_file_counts == [3, 0, 1, 2]


def test_batch_with_malformed_file_is_reported_as_skipped(spark, awkward, warehouse):
    vendor_history(spark, awkward, warehouse.folder)
    skipped_df = warehouse.table("vendor_batches_skipped").read()
    legacy_batch = (1, 3, "broken quoting")
    malformed_batch = (3, 3, "broken quoting")
    assert to_sorted_rows(skipped_df, "run_id", "damaged_files", "reason") == [
        legacy_batch,
        malformed_batch,
    ]


def test_persisted_fact_reconciliation_matches_predicted_discrepancies(
    spark, awkward, warehouse
):
    purchase_order_upsert(spark, awkward, warehouse.folder, YEARS)
    actual = to_sorted_rows(
        incremental_load_reconciliation(spark, awkward, warehouse.folder, YEARS)
    )
    assert {row[1] for row in actual} == {"missing", "stale"}
    assert actual == to_sorted_rows(
        incremental_load_reconciliation(spark, awkward, run_times=YEARS)
    )
