"""Tests for overlap joins against brute force, and bridge history against point-in-time snapshots."""

import random
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from dockhand.hierarchies.dated import employee_bridge_history
from dockhand.operators import intervals
from dockhand.operators.intervals import overlap_join
from dockhand.operators.ordered import GROUP_ROWS_SETTING
from dockhand.reports.rollups import spend_by_manager_as_of
from tests.support import parse_timestamp, sort_rows, to_sorted_rows

PERIOD_SCHEMA = "id int, key string, since int, until int"
VERSION_SCHEMA = "employee_id bigint, supervisor_id bigint, is_deleted boolean, visible_at timestamp_ntz"


def join_overlapping_periods(df, periods_df):
    return overlap_join(df, "key", periods_df, "key", {"period": "id"}, identity=["id"])


@pytest.mark.parametrize("largest_group", [10, 10_000])
def test_overlap_join_matches_brute_force(table, configure, monkeypatch, largest_group):
    configure({GROUP_ROWS_SETTING: largest_group})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": largest_group > 10})
    monkeypatch.setattr(intervals, "_NUMBERS_AT_ONCE", 3)
    rng, times = random.Random(2), [None, *range(40)]
    keys = rng.choices([None, *"abcz"], k=600)
    rows = [(n, key, *rng.choices(times, k=2)) for n, key in enumerate(keys)]
    periods = [
        (start, key, start, end)
        for key in [None, *"abcd"]
        for start, end in pairwise(sorted(rng.choices(range(3, 37), k=20)))
        if rng.random() < 0.7
    ]
    expected = [
        (n, key, max(start, period_start), min(end, period_end), period_id)
        for n, key, start, end in rows
        for period_id, period_key, period_start, period_end in periods
        if None not in (key, start, end) and key == period_key
        if max(start, period_start) < min(end, period_end)
    ]
    assert to_sorted_rows(
        join_overlapping_periods(
            table(PERIOD_SCHEMA, *rows), table(PERIOD_SCHEMA, *periods)
        )
    ) == sort_rows(expected)


def test_skewed_key_joins_only_overlapping_pairs(spark, monkeypatch):
    original_lookup = intervals.lookup
    pair_counts = []

    def spy_lookup(*args, **kwargs):
        pair_counts.append(original_lookup(*args, **kwargs).count())
        return original_lookup(*args, **kwargs)

    monkeypatch.setattr(intervals, "lookup", spy_lookup)
    for count in (20_000, 80_000):
        periods_df = spark.range(count).selectExpr(
            "id", "0 key", "2 * id since", "2 * id + 2 until"
        )
        join_overlapping_periods(
            periods_df.withColumns(
                {bound: F.col(bound) + 1 for bound in ("since", "until")}
            ),
            periods_df,
        )
    assert pair_counts == [39_999, 159_999]


def test_rejects_overlapping_periods_for_same_key(table):
    periods_df = table(PERIOD_SCHEMA, (1, "a", 0, 5), (2, "a", 4, 9))
    with pytest.raises(Exception, match="Periods overlap for the key a"):
        join_overlapping_periods(periods_df, periods_df).collect()


@pytest.mark.parametrize("seed", range(2))
def test_bridge_history_matches_point_in_time_snapshots(spark, table, seed):
    rng = random.Random(seed)
    days = [parse_timestamp("2024-01-01") + timedelta(n) for n in range(60)]
    versions, supervisors, valid_from, expected = [], {}, {}, []
    for day in days:
        for node in {1, *rng.sample(range(12), 12 if day == days[0] else 2)}:
            default_supervisor = node - 1 if node else None
            supervisor = rng.choice(
                [default_supervisor] * 6 + [None, 99, rng.randrange(12)]
            )
            is_deleted = rng.random() < 0.05
            versions += [(node, supervisor, is_deleted, day)] * rng.randint(1, 2)
            supervisors[node] = 99 if is_deleted else supervisor
        active_pairs = set()
        for node in supervisors:
            chain = [node]
            while supervisors.get(chain[-1]) is not None and len(chain) < 20:
                chain.append(supervisors[chain[-1]])
            if supervisors.get(chain[-1], "absent") is None:
                active_pairs |= {
                    (node, ancestor, level) for level, ancestor in enumerate(chain)
                }
        expected += [
            (*pair, valid_from.pop(pair), day)
            for pair in valid_from.keys() - active_pairs
        ]
        valid_from |= dict.fromkeys(active_pairs - valid_from.keys(), day)
    expected += [(*pair, start, None) for pair, start in valid_from.items()]

    history_df = employee_bridge_history(
        spark, {"employee_versions": table(VERSION_SCHEMA, *versions)}
    )
    assert to_sorted_rows(history_df) == sort_rows(expected)
    assert max(level for _, _, level, _, _ in expected) > 4


def test_spend_is_attributed_to_managers_as_of_order_creation(spark, source_with):
    start = parse_timestamp("2024-01-01")
    reassigned_at = parse_timestamp("2024-02-10")
    deleted_at = parse_timestamp("2024-03-01")
    employee_versions = [(1, None, False, start), (2, None, False, start)]
    employee_versions += [
        (3, 1, False, start),
        (3, 2, False, reassigned_at),
        (3, 2, True, deleted_at),
    ]
    source_with("employee_versions", VERSION_SCHEMA, *employee_versions)
    before_reassignment = reassigned_at - timedelta(microseconds=1)
    attributed_orders = [
        (3, start, 1.0),
        (3, before_reassignment, 10.0),
        (3, reassigned_at, 100.0),
        (3, reassigned_at, None),
    ]
    attributed_orders += [(2, reassigned_at, 1000.0)]
    unattributed_orders = [
        (3, deleted_at, 5.0),
        (3, parse_timestamp("2023-12-31"), 5.0),
        (3, None, 5.0),
        (None, reassigned_at, 5.0),
    ]
    source = source_with(
        "transaction_versions",
        "transaction_id bigint, visible_at timestamp_ntz, transaction_type string,"
        " exchange_rate double, created_by_id bigint, create_date timestamp_ntz,"
        " total_amount double",
        *(
            (n, deleted_at, "Purchase Order", 2.0, *row)
            for n, row in enumerate(attributed_orders + unattributed_orders)
        ),
    )
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert to_sorted_rows(spend_by_manager_as_of(spark, source)) == [
        (1, january, 0, 1, 2.0),
        (1, february, 0, 1, 20.0),
        (2, february, 1, 3, 2200.0),
        (3, january, 1, 1, 2.0),
        (3, february, 3, 3, 220.0),
    ]
