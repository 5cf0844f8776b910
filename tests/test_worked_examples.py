"""Tests on small source datasets with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from dockhand.hierarchies.bridges import employee_bridge_legacy, subsidiary_bridge
from dockhand.hierarchies.dated import employee_bridge_history
from dockhand.monitoring.messages import step_volume_outliers
from dockhand.monitoring.outcomes import (
    entity_failure_streaks,
    phase_durations,
    run_summary,
)
from dockhand.plans.runs import purchase_order_lookback_load
from dockhand.recipes.rows import location_self_rows
from dockhand.reports.payables import (
    bill_audit_sample,
    duplicate_bills,
    missed_payment_discounts,
    order_cycle_times,
    payables_aging,
)
from dockhand.reports.rates import exchange_rate_fill
from dockhand.reports.spend import (
    purchase_order_star,
    split_orders,
    vendor_spend_concentration,
)
from tests.support import parse_timestamp, to_sorted_rows

ORDER = "Purchase Order"
RECEIPT = "Item Receipt"
BILL = "Bill"
PAYMENT = "Bill Payment"
SETUP_LIST_SCHEMA = "list_name string, list_id int, name string, code string, full_name string, item_id int"
NEW_YEAR = parse_timestamp("2025-01-01")


def day(offset: float):
    return NEW_YEAR + timedelta(days=offset)


@pytest.fixture
def documents(source_with):
    """Return a factory for a source with one version per transaction.

    Each row holds a transaction ID, a transaction type and the given extra columns.
    """

    def build_source(extra_columns, *rows):
        schema = f"visible_at timestamp_ntz, transaction_id int, transaction_type string, {extra_columns}"
        return source_with(
            "transaction_versions", schema, *((NEW_YEAR, *row) for row in rows)
        )

    return build_source


def test_subsidiary_bridge_uses_short_names_for_ancestors(spark, source_with):
    source = source_with(
        "subsidiaries",
        "subsidiary_id int, parent_id int, name string, full_name string",
        *[
            (1, None, "a", "A"),
            (2, 1, "b", "B"),
            (3, 2, "c", "C"),
            (4, 4, "loop", "Loop"),
        ],
    )
    assert to_sorted_rows(subsidiary_bridge(spark, source)) == [
        (1, "A", 1, "A", 0, None),
        *[(2, "B", 1, "a", 1, 0), (2, "B", 2, "B", 0, None)],
        *[(3, "C", 1, "a", 2, 2), (3, "C", 2, "b", 1, 2), (3, "C", 3, "C", 0, None)],
    ]


def test_legacy_bridge_uses_legacy_root_name_and_level_0_rules(spark, source_with):
    source = source_with(
        "employees",
        "employee_id int, supervisor_id int, firstname string, lastname string",
        *[(1, 0, "A", "B"), (2, 1, "C", "D"), (3, 2, None, None), (4, None, None, "E")],
        (5, 9, "An", "orphan"),
    )
    assert to_sorted_rows(employee_bridge_legacy(spark, source)) == [
        (1, "A B", 0, 0, 0),
        *[(2, "CD", 1, 0, 0), (2, "CD", 1, 1, 0)],
        *[(3, "", 1, 2, 2), (3, "", 2, 0, 0), (3, "", 2, 1, 2)],
        (4, "E", 0, 0, 0),
    ]


def test_bridge_interval_spans_unrelated_changes_and_ends_on_cycle_or_deletion(
    spark, source_with
):
    source = source_with(
        "employee_versions",
        "employee_id int, supervisor_id int, visible_at timestamp_ntz, is_deleted boolean",
        *[(1, None, day(0), False), (1, None, day(1), False), (1, None, day(6), True)],
        *[(2, 1, day(0), False), (2, 3, day(2), False), (2, 1, day(3), False)],
        *[(3, 2, day(1), False), (3, 2, day(1), False), (3, None, day(4), False)],
    )
    assert to_sorted_rows(employee_bridge_history(spark, source)) == [
        (1, 1, 0, day(0), day(6)),
        *[(2, 1, 1, day(0), day(2)), (2, 1, 1, day(3), day(6))],
        *[(2, 2, 0, day(0), day(2)), (2, 2, 0, day(3), day(6))],
        *[(3, 1, 2, day(1), day(2)), (3, 1, 2, day(3), day(4))],
        *[(3, 2, 1, day(1), day(2)), (3, 2, 1, day(3), day(4))],
        *[(3, 3, 0, day(1), day(2)), (3, 3, 0, day(3), None)],
    ]


def test_self_rows_have_both_ancestor_and_descendant_attributes(spark, source_with):
    schema = "location_id int, parent_id int, name string, address string"
    source = source_with(
        "locations", schema, *[(1, None, "a", "A")] * 2, (2, 9, "lost", None)
    )
    assert to_sorted_rows(location_self_rows(spark, source)) == [
        (1, "a", "A", 1, "a", "A", 0)
    ]


def test_loads_late_orders_only_within_lookback_window(spark, source_with):
    source = source_with(
        "transaction_versions",
        "transaction_id int, transaction_type string, visible_at timestamp_ntz,"
        " date_last_modified timestamp_ntz",
        *[
            (1, ORDER, day(0), day(0)),
            (2, ORDER, day(2), day(-90)),
            (3, ORDER, day(2), day(-90.1)),
        ],
    )
    fact_df = purchase_order_lookback_load(spark, source, run_times=[day(1), day(3)])
    actual = to_sorted_rows(fact_df, "transaction_id", "last_run_id", "was_late")
    assert actual == [(1, 1, False), (2, 2, True)]


def test_payables_aging_uses_outstanding_balance(spark, documents):
    source = documents(
        "created_from_id int, total_amount double, due_date timestamp_ntz",
        (1, BILL, None, 100.0, parse_timestamp("2025-06-01 23:00")),
        (2, PAYMENT, 1, 30.0, None),
        (3, "Bill Credit", 1, -0.125, None),
        (4, BILL, None, 5.0, parse_timestamp("2025-05-31")),
        (5, BILL, None, 7.0, parse_timestamp("2025-07-01")),
        (6, BILL, None, 9.0, None),
        (7, PAYMENT, 6, 9.0, None),
    )
    assert to_sorted_rows(
        payables_aging(spark, source), "bucket", "bills", "balance"
    ) == [
        ("1_30", 1, Decimal("69.87")),
        ("31_60", 1, 5),
        ("not_due", 1, 7),
    ]


def test_cycle_times_end_at_first_receipt_and_last_payment(spark, documents):
    source = documents(
        "created_from_id int, trandate timestamp_ntz",
        *[(1, ORDER, None, day(0.9)), (2, RECEIPT, 1, day(3)), (3, RECEIPT, 1, day(9))],
        *[(4, BILL, 1, day(10)), (5, PAYMENT, 4, day(20)), (6, PAYMENT, 4, day(40))],
        *[(7, ORDER, None, day(5)), (8, RECEIPT, 7, day(4)), (9, BILL, 7, None)],
    )
    assert to_sorted_rows(order_cycle_times(spark, source)) == [
        (date(2025, 1, 1), "bill", 1, 10.0, 10, 10),
        (date(2025, 1, 1), "payment", 1, 40.0, 40, 40),
        (date(2025, 1, 1), "receipt", 2, 1.0, -1, 3),
    ]


def test_duplicate_bills_match_on_normalized_reference_number(spark, documents):
    source = documents(
        "entity_id int, external_ref_number string, total_amount double, created_from_id int",
        *[(1, BILL, 7, "ab-1", 10.0, None), (2, BILL, 7, " A B1.", 10.004, None)],
        *[(3, BILL, 8, "ab-1", 10.0, None), (4, BILL, 7, "ab-1", 10.01, None)],
        *[(5, BILL, 7, "--", 10.0, None), (6, BILL, 7, "", 10.0, None)],
        (7, PAYMENT, 7, None, 4.0, 2),
    )
    assert to_sorted_rows(duplicate_bills(spark, source)) == [(2, 1, 7, "AB1", 10, 4)]


def test_flags_split_orders_when_only_their_total_exceeds_approval_limit(
    spark, source_with, documents
):
    source_with("employees", "employee_id int, approvallimit double", (1, 100.0))
    amounts = {0: 30.0, 3: 25.0, 6.1: 40.0, 20: 10.0, 21: 50.5}
    source = documents(
        "created_by_id int, entity_id int, create_date timestamp_ntz, total_amount double,"
        " exchange_rate double",
        *(
            (n, ORDER, 1, 7, day(offset), amounts[offset], 2.0)
            for n, offset in enumerate(amounts)
        ),
    )
    assert to_sorted_rows(split_orders(spark, source)) == [
        (1, 7, day(0), day(3), 2, 11_000, 100.0)
    ]


def test_run_summary_reports_counts_and_dependency_gate_violation(spark, source_with):
    source_with(
        "message_log",
        "runid int, message_type string",
        *[(1, "ERROR")] * 2,
        (2, "info"),
    )
    source = source_with(
        "job_events",
        "event_id int, job_id int, event_name string, runid int, entity string, run_mode string",
        *[(1, 1, "open", 1, "VENDORS", "Normal"), (2, 1, "Error", None, None, None)],
        *[
            (3, 2, "OPEN", 1, "PURCHASE_ORDERS", "Normal"),
            (4, 2, "COMPLETED", None, None, None),
        ],
        *[(5, 3, "OPEN", 1, "VENDORS", "Re-Process")] * 2,
        (6, 4, "COMPLETED", None, None, None),
    )
    summary = to_sorted_rows(run_summary(spark, source))
    assert summary == [(1, 3, 1, 1, 1, 1, 2, True), (2, 0, 0, 0, 0, 0, 0, False)]


def test_star_join_keeps_orders_with_missing_dimensions(spark, source_with, documents):
    source_with(
        "vendor_master", "vendor_id int, name string, subsidiary int", (1, "Acme", 2)
    )
    source_with("subsidiaries", "subsidiary_id int, name string", (2, "North"))
    source_with("employees", "employee_id int, name string", (3, "Ada"))
    source = documents(
        "entity_id int, created_by_id int, po_approver_id int, trandate timestamp_ntz,"
        " total_amount int, exchange_rate double",
        (1, ORDER, 1, 3, 4, day(0.9), 10, 1.5),
        (2, ORDER, 9, 9, None, None, 10, None),
        (3, BILL, 1, 3, 3, day(0), 10, 1.0),
    )
    assert to_sorted_rows(purchase_order_star(spark, source)) == [
        (1, date(2025, 1, 1), "Acme", "North", "Ada", *[None] * 4, 15.0, 1),
        (2, *[None] * 9, 2),
    ]


def test_missing_rate_is_forward_filled_with_last_daily_rate(spark, documents):
    source = documents(
        "currency_id int, trandate timestamp_ntz, total_amount int, exchange_rate double",
        (1, BILL, 1, day(0.9), 1, 2.0),
        (2, ORDER, 1, day(0.5), 1, 3.0),
        (3, BILL, 1, day(0.1), 10, None),
        (4, BILL, 1, day(400), None, None),
        (5, BILL, 1, day(-1), 10, None),
        (6, BILL, 2, day(1), 10, None),
    )
    filled = [(3, 1, date(2025, 1, 1), 3.0, 30.0), (4, 1, date(2025, 1, 1), 3.0, None)]
    unfilled = [(5, 1, None, None, None), (6, 2, None, None, None)]
    assert to_sorted_rows(exchange_rate_fill(spark, source)) == filled + unfilled


def test_abc_band_uses_cumulative_share_of_higher_ranked_vendors(spark, documents):
    vendor_amounts = [(9, 50), (9, 30), (9, -7), (4, 5), (3, 5), (8, 10), (None, 99)]
    orders = ((order_id, ORDER, *row, 1) for order_id, row in enumerate(vendor_amounts))
    source = documents("entity_id int, total_amount int, exchange_rate int", *orders)
    assert to_sorted_rows(vendor_spend_concentration(spark, source)) == [
        (3, 500, 3, 0.95, "B"),
        (4, 500, 4, 1.0, "C"),
        (8, 1000, 2, 0.9, "B"),
        (9, 8000, 1, 0.8, "A"),
    ]


def test_discount_period_includes_entire_last_day(spark, source_with, documents):
    terms_schema = "payment_terms_id int, percentage_discount int, discount_days int"
    source_with("payment_terms", terms_schema, (1, 2, 10), (2, 0, 10))
    source = documents(
        "entity_id int, payment_terms_id int, trandate timestamp_ntz, closed timestamp_ntz,"
        " total_amount int, exchange_rate int",
        (1, BILL, 7, 1, day(0), day(10.9), 100, 1),
        (2, BILL, 7, 1, day(0.9), day(11), 100, 3),
        (3, BILL, 7, 1, day(0), None, 100, 1),
        (4, BILL, 8, 2, day(0), day(30), 100, 1),
        (5, BILL, None, 1, day(0), day(1), 50, 1),
    )
    expected = [(None, 1, 1.0, 0, 0.0), (7, 2, 8.0, 1, 6.0)]
    assert to_sorted_rows(missed_payment_discounts(spark, source)) == expected


def test_audit_sample_counts_one_hit_per_interval_boundary_within_bill(
    spark, documents
):
    amounts = enumerate([30_000, 20_000, -5, 1, 120_000, 29_998], 1)
    bills = ((bill_id, BILL, amount, 1) for bill_id, amount in amounts)
    sample_df = bill_audit_sample(
        spark, documents("total_amount int, exchange_rate int", *bills)
    )
    expected = [(2, 5_000_000, 1), (5, 17_000_100, 2)]
    assert (
        to_sorted_rows(sample_df, "transaction_id", "cumulative_cents", "hits")
        == expected
    )


@pytest.fixture
def job_events(source_with):
    """Return a factory for a source of normal-mode jobs for a single entity.

    Each job is given as a list of (event name, event time) pairs.
    """

    def build_source(*jobs):
        rows = [
            (job_id, name, event_time, job_id * 10, "VENDORS", "Normal")
            for job_id, events in enumerate(jobs, 1)
            for name, event_time in [("OPEN", None), *events]
        ]
        schema = "event_id int, job_id int, event_name string, event_time timestamp_ntz, runid int"
        rows_with_ids = ((event_id, *row) for event_id, row in enumerate(rows))
        return source_with(
            "job_events", f"{schema}, entity string, run_mode string", *rows_with_ids
        )

    return build_source


def test_phase_durations_use_whole_seconds_and_require_end_after_start(
    spark, job_events
):
    end_times = [
        NEW_YEAR + timedelta(seconds=seconds) for seconds in (0.9, 2.5, 7, 60, -0.5)
    ]
    jobs = (
        [("LandStart", NEW_YEAR), ("LANDEND", end_time)]
        for end_time in [*end_times, None]
    )
    actual = to_sorted_rows(phase_durations(spark, job_events(*jobs)))
    assert actual == [("VENDORS", "landing", date(2025, 1, 1), 4, 2, 60, 60)]


def test_failure_streak_spans_failed_and_unfinished_jobs_until_success(
    spark, job_events
):
    error = ("error", None)
    completed = ("COMPLETED", NEW_YEAR)
    source = job_events(
        [error], [], [error, completed], [completed], [completed, error]
    )
    expected = [("VENDORS", 1, 10, 20, 2, 30), ("VENDORS", 5, 50, 50, 1, None)]
    assert to_sorted_rows(entity_failure_streaks(spark, source)) == expected


def test_flags_step_volume_beyond_factor_of_three_from_trailing_five_run_median(
    spark, source_with
):
    row_counts = enumerate([10, 900, 10, 12, 11, 33, 37, 3])
    source = source_with(
        "message_log",
        "runid int, message_timestamp timestamp_ntz, target_table string, message_stage string,"
        " message_desc string",
        *(
            (run_id, day(run_id), "VENDORS", "merge", f"{count} row(s) affected.")
            for run_id, count in row_counts
        ),
    )
    actual = to_sorted_rows(
        step_volume_outliers(spark, source), "runid", "baseline", "direction"
    )
    assert actual == [(6, 12, "high"), (7, 12, "low")]
