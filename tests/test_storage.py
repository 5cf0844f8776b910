"""Stored tables, logs, the landing area and scratch space."""

from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from dockhand.operators.versions import get_latest_records
from dockhand.runtime import materialize
from dockhand.sources.landing import LandingArea
from dockhand.sources.stored import AppendLog, BucketedTable, StoredTable
from dockhand.storage import CHECKPOINT_SETTING, scratch_folder
from tests.support import parse_timestamp, to_sorted_rows


def test_replace_can_read_from_same_table_and_change_schema(table, folder):
    stored = StoredTable(folder / "t")
    with pytest.raises(FileNotFoundError):
        stored.read()
    assert stored.read(if_missing="a int").columns == ["a"]
    stored.replace(table("a int", (1,), (2,)), run_id=1)
    stored.replace(
        stored.read().select((F.col("a") * 10).cast("string").alias("b")), run_id=2
    )
    assert to_sorted_rows(stored.read()) == [("10",), ("20",)]
    assert (stored.current().rows_written, stored.current().notes) == (2, {"run_id": 2})
    assert [version.name for version in stored.superseded()] == ["v0000000001"]


def test_append_keeps_existing_files_and_fills_missing_columns(table, folder):
    stored = StoredTable(folder / "t")
    stored.append(table("a int, b string", (1, "x")), "a bigint, b string")
    initial_files = set(stored.read().inputFiles())
    stored.append(table("a int", (1,)), "a bigint, b string")
    assert to_sorted_rows(stored.read()) == [(1, None), (1, "x")]
    assert initial_files < set(stored.read().inputFiles())
    assert stored.superseded() == []


def test_failed_and_uncommitted_writes_are_not_visible(spark, table, folder):
    stored = StoredTable(folder / "t")
    stored.replace(table("id bigint", (1,)))
    failing_df = spark.range(8).select(
        F.when(F.col("id") < 7, 0).otherwise(F.raise_error("stop"))
    )
    with pytest.raises(SparkRuntimeException):
        stored.replace(failing_df.toDF("id"))
    stored.draft(table("id bigint", (2,)))
    assert to_sorted_rows(stored.read()) == [(1,)]
    stored.replace(table("id bigint", (3,)))
    assert to_sorted_rows(stored.read()) == [(3,)]


def test_writer_removes_only_its_own_superseded_versions(table, folder):
    df = table("id bigint", (1,))
    StoredTable(folder / "t").replace(df)
    stored = StoredTable(folder / "t")
    stored.replace(df)
    stored.replace(df)

    def vacuum_and_list_versions(retention):
        stored.remove_own_superseded(retention)
        return [int(version.name[1:]) for version in stored.folder.glob("v*")]

    assert vacuum_and_list_versions(timedelta(hours=1)) == [1, 2, 3]
    assert vacuum_and_list_versions(timedelta(0)) == [1, 3]
    assert to_sorted_rows(stored.read()) == [(1,)]


def test_merge_rewrites_only_changed_buckets(table, folder):
    stored = BucketedTable(folder / "t", "id", ids_per_range=10)

    def merge(*rows):
        updates_df = table("id bigint, age int", *rows)
        return stored.merge(
            updates_df, lambda df: get_latest_records(df, ["id"], "age")
        )

    merge((-1, 1), (1, 1), (11, 1), (12, 1), (25, 1))
    before = stored.current().parts
    assert merge((12, 2), (13, 2), (11, 0)) == ["1"]
    assert merge() == []
    assert sorted(merge((1, 1), (25, 0))) == ["0", "2"]
    after = stored.current()
    assert [
        bucket for bucket in after.parts if after.parts[bucket] != before[bucket]
    ] == ["1"]
    assert after.rows_written == 3
    assert to_sorted_rows(stored.read()) == [
        (-1, 1),
        (1, 1),
        (11, 1),
        (12, 2),
        (13, 2),
        (25, 1),
    ]
    assert stored.superseded() == []


def test_replace_buckets_allows_empty_and_rejects_undeclared_buckets(table, folder):
    stored = BucketedTable(folder / "t", "id", ids_per_range=10)
    stored.replace_buckets(["0", "1"], table("id bigint", (1,), (11,)))
    with pytest.raises(ValueError, match="not being replaced"):
        stored.replace_buckets(["0"], table("id bigint", (12,)))
    stored.replace_buckets(["0"], table("id bigint"))
    assert to_sorted_rows(stored.read()) == [(11,)]
    with pytest.raises(ValueError, match="not stored in ranges of 20"):
        BucketedTable(folder / "t", "id", ids_per_range=20).read_buckets(
            ["0"], "id bigint"
        )


def test_log_appends_dataframes_and_records_without_rewriting_files(table, folder):
    log = AppendLog(folder / "log", "id bigint, time timestamp_ntz")
    assert log.read().count() == 0
    log.append_records([(1, parse_timestamp("2024-03-10 02:30:00.5"))])
    initial_files = set(log.read().inputFiles())
    log.append(table("id int", (2,), (2,)))
    assert to_sorted_rows(log.read()) == [
        (1, parse_timestamp("2024-03-10 02:30:00.5")),
        (2, None),
        (2, None),
    ]
    assert initial_files < set(log.read().inputFiles())


def test_rerun_replaces_only_its_own_landed_batch_regardless_of_date(table, folder):
    landing = LandingArea(folder)

    def land(entity, day, run_id, value):
        return landing.land(
            entity, date(2025, 1, day), run_id, table("value string", (value,))
        )

    replaced_batch = land("VENDORS", 1, 3, "first try")
    land("VENDORS", 2, 5, "later run")
    land("VENDORS", 9, 3, "second try")
    land("VENDORS_HOLD", 9, 3, "other entity")
    landing.draft(
        "VENDORS", date(2025, 1, 9), 5, table("value string", ("unfinished",))
    )

    landed_df = landing.read(landing.batches("VENDORS"))
    assert to_sorted_rows(landed_df) == [(3, "second try"), (5, "later run")]
    assert landing.newest("VENDORS").run_id == 3
    assert landing.newest("ITEMS") is None
    raw_csv_df = folder.spark.read.csv(str(folder / "VENDORS"), header=True)
    assert to_sorted_rows(raw_csv_df, "run", "value") == to_sorted_rows(landed_df)
    (superseded,) = landing.superseded("VENDORS")
    assert superseded.name == f"_replaced-{replaced_batch.attempt}" and superseded.glob(
        "part-*"
    )
    assert "/VENDORS/extract_date=2025-01-01/run=3/" in str(
        landing.folder_of(replaced_batch)
    )


def test_control_file_is_never_overwritten(folder):
    (folder / "note.json").create_json({"é": 1})
    with pytest.raises(FileExistsError):
        (folder / "note.json").create_json({})
    assert (folder / "note.json").read_json() == {"é": 1}


def test_materialize_writes_to_shared_checkpoint_dir(spark, table):
    (file,) = materialize(table("a int", (1,))).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
