"""Ordered-group operators checked against brute-force results, with and without group slicing."""

import math
import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from dockhand.operators.ordered import (
    GROUP_ROWS_SETTING,
    OrderedGroups,
    as_of_join,
    consecutive_series,
)
from dockhand.operators.quantiles import summarize_distribution
from dockhand.operators.sessions import sessionize_slots
from tests.support import parse_timestamp, sort_rows, to_sorted_rows

SCHEMA = "key string, position int, value int"


@pytest.fixture(params=["whole", "sliced"])
def either_way(request, configure):
    if request.param == "sliced":
        configure(
            {
                GROUP_ROWS_SETTING: 3,
                "spark.sql.shuffle.partitions": 16,
                "spark.sql.adaptive.coalescePartitions.enabled": False,
            }
        )


def make_skewed_rows(values: list, num_rows: int = 64) -> list[tuple]:
    """Generate rows skewed toward the key `hot`, including some with a null key."""
    rng = random.Random(11)
    keys = ["hot"] * 8 + [None, None, "a", "z"]
    return [
        (rng.choice(keys), position, rng.choice(values)) for position in range(num_rows)
    ]


def group_rows_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [
        list(group) for _, group in groupby(sort_rows(rows), key=lambda row: row[0])
    ]


def test_running_sum_and_forward_fill(table, either_way):
    rows = make_skewed_rows([None] * 8 + [1, -5])
    expected = []
    for group in group_rows_by_key(rows):
        for i, row in enumerate(group):
            non_null = [value for _, _, value in group[: i + 1] if value is not None]
            expected.append(
                (
                    *row,
                    sum(non_null) if non_null else None,
                    non_null[-1] if non_null else None,
                )
            )
    groups = OrderedGroups.of(table(SCHEMA, *rows), ["key"], ["position"])
    assert (
        to_sorted_rows(
            groups.running_sum("sum", "value").last_known("last", "value").rows
        )
        == expected
    )


def test_preceding_values_span_multiple_slices(table, either_way):
    rows = make_skewed_rows(list(range(100)))
    expected = []
    for group in group_rows_by_key(rows):
        for i, row in enumerate(group):
            expected.append((*row, [value for _, _, value in group[:i]][-9:]))
    groups = OrderedGroups.of(table(SCHEMA, *rows), ["key"], ["position"])
    assert to_sorted_rows(groups.preceding("recent", "value", 9).rows) == expected


def test_global_row_numbers_have_no_gaps(table, either_way):
    groups = OrderedGroups.of(
        table(SCHEMA, *reversed(make_skewed_rows([0]))), [], ["position"]
    )
    numbered_df = groups.running_sum("number", F.lit(1)).rows
    assert to_sorted_rows(numbered_df, "position", "number") == [
        (n, n + 1) for n in range(64)
    ]


def test_consecutive_series(table, either_way):
    rows = make_skewed_rows([1] * 7 + [None, None, 2])
    expected = []
    for group in group_rows_by_key(rows):
        series = [
            list(members) for _, members in groupby(group, key=lambda row: row[2])
        ]
        for series_no, members in enumerate(series, 1):
            next_start = series[series_no][0][1] if series_no < len(series) else None
            first, last = members[0][1], members[-1][1]
            expected.append(
                (group[0][0], series_no, len(members), first, last, next_start)
            )
    actual = consecutive_series(
        table(SCHEMA, *rows, *rows[:9]), ["key"], ["position"], "value"
    )
    boundaries = (
        F.col(name)["position"].alias(name) for name in ("first", "last", "next")
    )
    assert (
        to_sorted_rows(actual.select("key", "series_no", "length", *boundaries))
        == expected
    )


def test_as_of_join(table, either_way):
    rows = make_skewed_rows([None, 0, 10, 10, 10, 15, 20, 99])
    history = [
        ("hot", 10, "x"),
        ("hot", 20, None),
        ("hot", None, ""),
        (None, 0, ""),
        ("z", 1, "y"),
    ]
    expected = []
    for key, position, time in rows:
        candidates = [
            (since, label)
            for history_key, since, label in history
            if None not in (key, time, since) and history_key == key and since <= time
        ]
        expected.append((key, position, time, *max(candidates, default=(None, None))))
    joined_df = as_of_join(
        table(SCHEMA, *rows),
        table("known string, since int, label string", *history),
        on={"key": "known"},
        time="value",
        since="since",
        take=["since", "label"],
    )
    assert to_sorted_rows(joined_df) == sort_rows(expected)


def test_inactivity_equal_to_gap_does_not_end_session(table):
    gap = timedelta(minutes=10)
    epsilon = timedelta(microseconds=1)
    rng, timestamp = random.Random(2), parse_timestamp("1969-12-31 21:00:00.5")
    sessions = [[timestamp]]
    for interval in rng.choices(
        [0 * epsilon, epsilon, gap / 3, gap, gap + epsilon, 5 * gap], k=120
    ):
        timestamp += interval
        if interval > gap:
            sessions.append([])
        sessions[-1].append(timestamp)
    rows = [(1, timestamp) for session in sessions for timestamp in session]
    events_df = table("key int, time timestamp_ntz", *rows)
    slots_df = sessionize_slots(events_df, ["key"], "time", gap, events=F.count("*"))
    actual = slots_df.groupBy("session_start").agg(F.max("slot_end"), F.sum("events"))
    assert to_sorted_rows(actual) == [
        (session[0], session[-1], len(session)) for session in sessions
    ]


def test_quantiles_use_nearest_rank(table):
    rows = make_skewed_rows([-3, 0, 0, 1, 7, 30])
    expected = []
    for group in group_rows_by_key(rows):
        values = sorted(value for _, _, value in group)
        quantiles = (
            values[math.ceil(len(values) * percent / 100) - 1] for percent in (50, 90)
        )
        expected.append(
            (
                group[0][0],
                len(values),
                sum(values) / len(values),
                values[-1],
                *quantiles,
            )
        )
    df = table(SCHEMA, *rows, ("unmeasured", 0, None))
    assert (
        to_sorted_rows(
            summarize_distribution(df, ["key"], "value", {"p50": 50, "p90": 90})
        )
        == expected
    )
