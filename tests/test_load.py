"""Tests for successful load runs, failure handling and recovery."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from dockhand.monitoring.outcomes import reprocess_worklist
from dockhand.operators.filters import MIN_TIMESTAMP
from dockhand.operators.projection import ColumnRole
from dockhand.plans.entity import (
    Entity,
    EntityKind,
    Run,
    flat_files,
    make_table_extract,
)
from dockhand.plans.load import LoadError, land_only, next_run_id, reprocess, run_load
from dockhand.plans.runs import list_landed_batches, build_outcome_table
from dockhand.plans.warehouse import Warehouse
from tests.support import parse_timestamp, to_sorted_rows

SALES_SCHEMA = "id bigint, note string, modified timestamp_ntz"
EARLY = parse_timestamp("2025-01-01 08:00:00.25")
LATE = parse_timestamp("2025-02-01 08:00")

COLOURS = Entity("COLOURS", EntityKind.DIMENSION, make_table_extract("colours"))
SIZES = Entity("SIZES", EntityKind.DIMENSION, make_table_extract("sizes"))
FORMS = Entity("FORMS", EntityKind.FLAT_FILE, make_table_extract("forms"))
SALES = Entity(
    "SALES", EntityKind.FACT, make_table_extract("sales"), mark_column="modified"
)


class SimulatedKill(BaseException):
    """Simulate a process kill by bypassing the run's error handling."""


def get_entity_statuses(report) -> dict[str, str]:
    return {outcome.entity.name: outcome.status for outcome in report.outcomes}


def get_logged_errors(warehouse) -> list[tuple]:
    errors_df = warehouse.audit.messages.read().where("message_type = 'error'")
    return to_sorted_rows(errors_df, "target_table", "message_stage", "message_desc")


@pytest.fixture
def load_sales(table, warehouse):
    def load(run_id, *rows, entity=SALES):
        source = {"sales": table(SALES_SCHEMA, *rows)}
        return run_load(warehouse, source, [entity], Run(run_id)).outcomes[0]

    return load


def test_failed_dimension_blocks_facts_until_reprocessed(spark, table, warehouse):
    names_df = table("name string", ("red",))
    source = {
        "sizes": names_df,
        "forms": names_df,
        "sales": table(SALES_SCHEMA, (1, "a", EARLY)),
    }
    report = run_load(warehouse, source, [SALES, FORMS, COLOURS, SIZES], Run(7))

    assert list(get_entity_statuses(report).items()) == [
        ("COLOURS", "Error"),
        ("SIZES", "SUCCESS"),
        ("FORMS", "SUCCESS"),
        ("SALES", "Error"),
    ]
    with pytest.raises(LoadError, match="(?s)Run 7 failed.*COLOURS.*SALES"):
        report.raise_on_failure()
    assert warehouse.staging("SALES").current() is None
    assert warehouse.marks.current("SALES") is None
    assert [error[0] for error in get_logged_errors(warehouse)] == ["COLOURS", "SALES"]
    worklist_df = reprocess_worklist(spark, warehouse.folder / "audit")
    assert to_sorted_rows(worklist_df) == [(7, 2, "COLOURS,SALES")]

    reprocess(
        warehouse, source | {"colours": names_df}, [COLOURS, SALES], Run(7)
    ).raise_on_failure()
    assert warehouse.marks.current("SALES") == EARLY
    reprocessed_jobs = (
        warehouse.audit.job_log().where("run_mode = 'Re-Process'").collect()
    )
    assert sorted(job.entity for job in reprocessed_jobs) == ["COLOURS", "SALES"]
    assert all(list(job[-6:]) == sorted(job[-6:]) for job in reprocessed_jobs)
    assert reprocess_worklist(spark, warehouse.folder / "audit").count() == 0
    assert next_run_id(warehouse) == 8


def test_flat_file_failure_is_non_blocking_and_redacts_credentials(table, warehouse):
    def raise_connection_error(_):
        # The credentials are fake.
        raise ConnectionError(
            "denied: access_key_id=FAKE1;secret_access_key=fake2 password=fake3"
        )

    source = {"sales": table(SALES_SCHEMA, (1, "a", EARLY))}
    report = run_load(
        warehouse,
        source,
        [replace(FORMS, extract=raise_connection_error), SALES],
        Run(1),
    )
    assert get_entity_statuses(report) == {"FORMS": "Error", "SALES": "SUCCESS"}
    masked = (
        "ConnectionError: denied: access_key_id=***;secret_access_key=*** password=***"
    )
    assert get_logged_errors(warehouse) == [("FORMS", "extract", masked)]
    assert report.failures[0].error == masked


def test_failed_extract_preserves_staging_and_empty_extract_clears_it(
    spark, table, warehouse
):
    run_load(warehouse, {"sizes": table("id bigint", (1,))}, [SIZES], Run(1))
    failing_df = spark.range(8).where(F.assert_true(F.col("id") < 7).isNull())
    assert get_entity_statuses(
        run_load(warehouse, {"sizes": failing_df}, [SIZES], Run(2))
    ) == {"SIZES": "Error"}
    assert to_sorted_rows(warehouse.staging("SIZES").read()) == [(1, 1)]
    run_load(warehouse, {"sizes": table("id bigint")}, [SIZES], Run(3))
    assert warehouse.staging("SIZES").read().count() == 0
    assert [batch.run_id for batch in warehouse.landing.batches("SIZES")] == [1, 3]


def test_watermark_keeps_fractional_seconds_and_empty_delta_is_noop(
    load_sales, warehouse
):
    text_entity = replace(
        SALES, layout={"id": ColumnRole.ID, "modified": ColumnRole.TIME}
    )
    first = load_sales(
        1, (1, "only row", EARLY), (2, "undated", None), entity=text_entity
    )
    assert (first.batch.rows, first.mark) == (1, EARLY)

    second = load_sales(
        2, (3, "late row", parse_timestamp("2025-01-01 08:00")), entity=text_entity
    )
    assert (second.status, second.batch.rows, second.mark) == ("SUCCESS", 0, EARLY)
    assert to_sorted_rows(warehouse.staging("SALES").read()) == [
        (1, "1", "2025-01-01 08:00:00")
    ]
    expected_watermarks = [
        ("SALES", 1, MIN_TIMESTAMP, EARLY),
        ("SALES", 2, EARLY, EARLY),
    ]
    assert to_sorted_rows(warehouse.marks.history()) == expected_watermarks


def test_killed_run_restarts_from_persisted_state(spark, load_sales, warehouse):
    def kill(_):
        raise SimulatedKill

    rows = [(1, "a", EARLY), (2, "b", LATE)]
    with pytest.raises(SimulatedKill):
        load_sales(1, *rows, entity=replace(SALES, post_load=kill))
    reopened_warehouse = Warehouse(spark, warehouse.folder)
    assert reopened_warehouse.staging("SALES").current().rows_written == 2
    assert reopened_warehouse.marks.current("SALES") is None

    load_sales(1, *rows)
    landed_df = reopened_warehouse.landing.read(
        reopened_warehouse.landing.batches("SALES")
    )
    assert to_sorted_rows(landed_df) == [(1, *row) for row in rows]
    assert to_sorted_rows(reopened_warehouse.marks.history()) == [
        ("SALES", 1, MIN_TIMESTAMP, LATE)
    ]
    assert to_sorted_rows(reopened_warehouse.audit.job_log(), "job_status") == [
        ("In-Progress",),
        ("SUCCESS",),
    ]


def test_failed_reprocess_preserves_original_batch(table, warehouse):
    run_load(warehouse, {"sizes": table("id bigint", (1,))}, [SIZES], Run(1, EARLY))
    assert reprocess(warehouse, {}, [SIZES], Run(1, LATE)).failures
    batches_df = list_landed_batches(warehouse, [SIZES])
    assert to_sorted_rows(batches_df) == [("SIZES", 1, "Normal", EARLY.date(), 1, True)]


def test_reprocess_requires_existing_run(warehouse):
    with pytest.raises(LoadError, match="no run 3"):
        reprocess(warehouse, {}, [COLOURS], Run(3))


def test_entity_names_must_be_valid_and_unique(warehouse):
    with pytest.raises(ValueError, match="cannot name"):
        replace(COLOURS, name="../COLOURS")
    with pytest.raises(ValueError, match="only once"):
        run_load(warehouse, {}, [COLOURS, replace(COLOURS, name="colours")], Run(1))


def test_empty_delta_is_not_reported_as_staged(spark, table, warehouse):
    report = run_load(warehouse, {"sales": table(SALES_SCHEMA)}, [SALES], Run(1))
    assert to_sorted_rows(
        build_outcome_table(spark, [report]), "status", "staged_run_id"
    ) == [("SUCCESS", None)]


@pytest.mark.parametrize("header", [None, ["Id", "Name, long"]])
@pytest.mark.parametrize("by_path", [True, False])
def test_invalid_or_missing_delivery_does_not_overwrite_staging(
    table, warehouse, header, by_path
):
    def load_delivery(run_id, *contents):
        folder = warehouse.folder / f"deliveries/{run_id}"
        files = [
            (f"inbox/SITES.{n}.csv", content) for n, content in enumerate(contents)
        ]
        for path, content in files:
            (folder / path).create(content)
        sites = Entity(
            "SITES",
            EntityKind.FLAT_FILE,
            flat_files(header, folder if by_path else None),
        )
        source = {"landed_files": table("file_path string, content binary", *files)}
        (outcome,) = run_load(warehouse, source, [sites], Run(run_id)).outcomes
        return outcome.status, outcome.staged.rows_written

    assert load_delivery(1, b'Id,"Name, long"\n1,a') == ("SUCCESS", 1)
    # These deliveries are intentionally invalid.
    for run_id, invalid_contents in enumerate(
        [[b"<html>Sign in</html>"], [b"Id,Other\n2,b\n3,c"], []], 2
    ):
        assert load_delivery(run_id, *invalid_contents) == ("Error", 1)
    assert load_delivery(5, b'Id,"Name, long"') == ("SUCCESS", 0)
