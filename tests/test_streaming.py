"""Tests for streaming jobs: late-arriving rows, replayed batches and restarts."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from dockhand.sources import blocks, strict_csv
from dockhand.storage import scratch_folder
from dockhand.streaming.alerts import ErrorBursts, StalledJobs
from dockhand.streaming.ingest import ExtractIngest
from dockhand.streaming.orders import OrderBillMatch, PurchaseOrderFact, SubsidiarySpend
from tests.awkward import VENDOR_HEADER, format_extract_record
from tests.support import parse_timestamp, to_sorted_rows

ORDER, BILL = "Purchase Order", "Bill"
START = parse_timestamp("2024-12-31 23:40")


def minute(offset: float):
    return START + timedelta(minutes=offset)


def day(offset: int):
    return START + timedelta(days=offset)


@pytest.fixture
def feed(table):
    """Return a function that applies one batch to a job and returns its sorted result rows."""

    def apply_batch(job, *rows):
        job.apply(table(job.input_schema, *rows))
        return to_sorted_rows(job.result())

    return apply_batch


def test_batch_replay_after_post_merge_crash_is_idempotent(spark, table, folder):
    class CrashingJob(PurchaseOrderFact):
        def apply(self, batch):
            super().apply(batch)
            raise RuntimeError("stopped before the progress was saved")

    def run_job(job_class, *versions):
        job = job_class(spark, folder / "job", ids_per_range=2)
        rows = [
            (key, transaction_type, None, status, None, None, None, day(visible_day))
            for key, transaction_type, status, visible_day in versions
        ]
        table(job.input_schema, *rows).write.mode("append").parquet(
            str(folder / "inbox")
        )
        job.catch_up(job.watch(folder / "inbox"))
        return to_sorted_rows(job.result(), "transaction_id", "status")

    with pytest.raises(StreamingQueryException):
        run_job(
            CrashingJob,
            (1, ORDER, None, 5),
            (2, BILL, "retyped", 5),
            (7, ORDER, "kept", 1),
        )
    late_versions = [
        (1, ORDER, "older", 4),
        (2, ORDER, "older", 4),
        (3, ORDER, "new", 1),
    ]
    assert run_job(PurchaseOrderFact, *late_versions) == [
        (1, None),
        (3, "new"),
        (7, "kept"),
    ]


def test_running_job_vacuums_superseded_versions(spark, table, folder):
    job = PurchaseOrderFact(spark, folder / "job")
    job.reader_grace = timedelta(0)
    for key in range(3):
        batch_df = table(job.input_schema, (key, ORDER, *[None] * 5, START))
        batch_df.write.mode("append").parquet(str(folder / "inbox"))
    job.catch_up(job.watch(folder / "inbox", files_per_batch=1))
    assert [version.name for version in folder.glob("job/documents/v*")] == [
        "v0000000003"
    ]
    assert to_sorted_rows(job.result(), "transaction_id") == [(0,), (1,), (2,)]


def test_upsert_rewrites_only_affected_state_and_skips_stale_rows(spark, folder, feed):
    job = PurchaseOrderFact(spark, folder)
    feed(job, *((key, ORDER, *[None] * 5, day(1)) for key in range(50_000)))
    feed(job, (7, ORDER, *[None] * 5, day(2)), (40_000, ORDER, *[None] * 5, day(0)))
    assert len(feed(job, (7, ORDER, *[None] * 5, day(2)))) == 50_000
    _, second_version = folder.glob("documents/v*")
    assert spark.read.parquet(str(second_version)).count() < 5000


def test_joins_order_and_bill_streams_and_cleans_up_scratch_files(spark, table, folder):
    job = OrderBillMatch(spark, folder / "job")
    scratch_root = scratch_folder(spark).parent
    for i in range(3):
        row_by_inbox = {"orders": (2 - i, None, None), "bills": (10 + i, None, i)}
        for inbox, row in row_by_inbox.items():
            table(job.input_schema, (*row, START)).write.mode("append").parquet(
                str(folder / inbox)
            )
    names_before = scratch_root.names()
    job.catch_up(
        *(job.watch(folder / inbox, files_per_batch=1) for inbox in ("orders", "bills"))
    )
    assert to_sorted_rows(job.result(), "bill_id", "order_id") == [
        (10, 0),
        (11, 1),
        (12, 2),
    ]
    assert scratch_root.names() == names_before


def test_spend_is_retracted_when_order_changes(spark, table, folder, feed):
    vendors_df = table("vendor_id bigint, subsidiary bigint", (1, 10), (2, 20))
    job = SubsidiarySpend(spark, folder, vendors_df, ids_per_range=2)

    def make_order(key, vendor_id, amount, visible_day, approval="Approved"):
        return key, ORDER, approval, vendor_id, START, amount, 2.0, day(visible_day)

    month = date(2024, 12, 1)
    first_batch = [
        make_order(1, 1, 5.0, 1),
        make_order(2, 1, 7.0, 1),
        make_order(4, 99, None, 1),
    ]
    assert feed(job, *first_batch) == [(None, month, 1, 0.0), (10, month, 2, 24.0)]
    updates = [make_order(1, 2, 6.0, 2), make_order(2, 1, 7.0, 2, "Rejected")]
    for _ in range(2):
        assert feed(job, *updates) == [(None, month, 1, 0.0), (20, month, 1, 12.0)]


def test_late_versions_create_and_retract_order_bill_matches(spark, folder, feed):
    job = OrderBillMatch(spark, folder, ids_per_range=2)
    bills = [(8, BILL, 1, day(90)), (20, BILL, None, day(1))]
    unmatched = [(8, day(90), None, None), (20, day(1), None, None)]
    assert feed(job, *bills) == unmatched
    assert feed(job, (1, ORDER, None, day(0))) == [
        (8, day(90), 1, day(0)),
        unmatched[1],
    ]
    earlier_versions = [(1, ORDER, None, minute(-1)), (20, BILL, 1, day(-5))]
    assert feed(job, *earlier_versions) == [unmatched[0], (20, day(-5), 1, minute(-1))]


def test_stall_alert_fires_as_event_time_advances_and_clears_on_late_completion(
    spark, folder, feed
):
    job = StalledJobs(spark, folder, ids_per_range=2)

    def make_event(event_id, job_id, name, event_time, *open_fields):
        return event_id, job_id, name, event_time, *(open_fields or [None] * 3)

    assert (
        feed(
            job,
            make_event(2, 1, "loadStart", minute(0)),
            make_event(5, 4, "ERROR", minute(60)),
        )
        == []
    )
    open_event = make_event(1, 1, "open", None, 7, "ITEMS", "Normal")
    other_job_event = make_event(6, 6, "OPEN", minute(60.01))
    assert feed(job, other_job_event) == [(1, None, None, "LOADSTART", minute(0))]
    assert feed(job, open_event) == [(1, 7, "ITEMS", "LOADSTART", minute(0))]
    assert feed(job, open_event, make_event(3, 1, "Completed", None)) == []


def test_late_error_merges_two_bursts_across_periods(spark, folder, feed):
    job = ErrorBursts(spark, folder, days_per_period=1)

    def make_error(run_id, minute_offset, entity="ITEMS"):
        return run_id, "down", entity, "load", "ERROR", minute(minute_offset)

    other_bursts = [
        ("", minute(5), minute(5), 2, 1),
        ("ITEMS", minute(90), minute(90), 1, 1),
    ]
    errors = [
        make_error(1, 0),
        make_error(1, 10),
        make_error(2, 30),
        make_error(2, 40),
        make_error(3, 90),
    ]
    assert feed(job, *errors, make_error(1, 5, None), make_error(1, 5, "")) == [
        other_bursts[0],
        ("ITEMS", minute(0), minute(10), 2, 1),
        ("ITEMS", minute(30), minute(40), 2, 1),
        other_bursts[1],
    ]
    merged_bursts = [
        other_bursts[0],
        ("ITEMS", minute(0), minute(40), 5, 2),
        other_bursts[1],
    ]
    assert feed(job, make_error(1, 20)) == merged_bursts
    assert feed(job, make_error(2, 40)) == merged_bursts


def test_each_landed_file_is_ingested_once_across_restarts(spark, table, folder):
    def make_file(part_number, *vendor_ids, corrupt_suffix=""):
        records = (
            format_extract_record(3, vendor_id, *[None] * 7) for vendor_id in vendor_ids
        )
        path = f"31-12-2024/VENDORS-RunID-3-31122024234000.{part_number}.csv"
        return (
            path,
            START,
            ("\n".join([VENDOR_HEADER, *records]) + corrupt_suffix).encode(),
        )

    def ingest_files(*files):
        job = ExtractIngest(spark, folder / "job")
        table(job.input_schema, *files).write.mode("append").parquet(
            str(folder / "inbox")
        )
        job.catch_up(job.watch(folder / "inbox"))
        return job

    assert ingest_files(("inbox/OTHER.1.csv", START, b"")).result().count() == 0
    assert to_sorted_rows(
        ingest_files(make_file(0, 1, 1, None), make_file(1)).result()
    ) == [(3, START, 2, 0, 3, 1, None)]
    # The second file is intentionally corrupt.
    job = ingest_files(make_file(2, 1, 2), make_file(3, 9, corrupt_suffix='"'))
    assert to_sorted_rows(job.result()) == [(3, START, 3, 1, 5, 2, None)]
    assert to_sorted_rows(job.records(), "vendor_id") == [
        (None,),
        (1,),
        (1,),
        (1,),
        (2,),
    ]
    assert to_sorted_rows(job.quarantine(), "file_path", "reason") == [
        (make_file(3)[0], "broken quoting")
    ]


def test_large_file_is_parsed_once_in_chunks(
    spark, folder, feed, configure, monkeypatch
):
    original_record_pieces = strict_csv.record_pieces
    chunk_counts = []

    def spy_record_pieces(blocks, dialect):
        chunk_counts.append(original_record_pieces(blocks, dialect).count())
        return original_record_pieces(blocks, dialect)

    monkeypatch.setattr(strict_csv, "record_pieces", spy_record_pieces)
    configure({blocks.FILE_BYTES_SETTING: 10_000})
    records = (
        format_extract_record(3, vendor_id, *[None] * 7) for vendor_id in range(5000)
    )
    content = "\n".join([VENDOR_HEADER, *records]).encode()
    file_row = "31-12-2024/VENDORS-RunID-3-31122024234000.0.csv", START, content
    for _ in range(2):
        assert feed(ExtractIngest(spark, folder), file_row) == [
            (3, START, 1, 0, 5000, 5000, None)
        ]
    assert len(chunk_counts) == 1 and chunk_counts[0] >= 5
