"""Test that scripts and merges atomically change only the targeted rows, with minimal reads."""

import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from dockhand.plans.changes import IdRangePartitioning
from dockhand.plans.entity import Entity, EntityKind, Run, make_table_extract
from dockhand.plans.load import next_run_id, run_load
from dockhand.plans.steps import Delete, Merge, Step, Update, parse_step_file
from dockhand.plans.surrogates import SurrogateKeyMerge
from tests.support import parse_timestamp, to_sorted_rows

DAY = parse_timestamp("2025-01-01")
STOCK_SCHEMA = "id bigint, colour string, size int"


@pytest.fixture
def load(table, warehouse):
    """Return a function that loads fact rows in a new run, dated one day after the previous run."""

    def load_batch(post_load, schema: str, *rows, dimensions=()):
        run_id = next_run_id(warehouse)
        dated_rows = ((*row, DAY + timedelta(run_id)) for row in rows)
        source = dict(dimensions) | {
            "news": table(f"{schema}, modified timestamp_ntz", *dated_rows)
        }
        fact = Entity(
            "NEWS",
            EntityKind.FACT,
            make_table_extract("news"),
            None,
            "modified",
            post_load=post_load,
        )
        dim_entities = [
            Entity(name, EntityKind.DIMENSION, make_table_extract(name))
            for name in dict(dimensions)
        ]
        return run_load(warehouse, source, [*dim_entities, fact], Run(run_id)).outcomes[
            -1
        ]

    return load_batch


def get_table_files(warehouse, table_name: str) -> set[Path]:
    return {
        Path(urlparse(uri).path)
        for uri in warehouse.table(table_name).read().inputFiles()
    }


def test_late_arriving_dimension_updates_placeholder_without_rewriting_fact(
    table, warehouse, load
):
    merge = SurrogateKeyMerge(
        "sales", "id", "firm", "firms", "members", "firm_id", "firm_key"
    )

    def load_and_read_members(firms, *sales):
        snapshot = {"firms": table("firm_id bigint, name string", *firms)}
        assert (
            load(merge, "id int, firm int", *sales, dimensions=snapshot).error is None
        )
        columns = "firm_key", "firm_id", "name", "key_run", "arrived_run"
        return to_sorted_rows(warehouse.table("members").read(), *columns)

    unknown_member = (0, None, None, None, None)
    first = load_and_read_members([(30, "Old")], (1, 20), (2, 30), (3, None), (4, 20))
    assert first == [unknown_member, (1, 20, None, 1, None), (2, 30, "Old", 1, 1)]
    fact_version = warehouse.table("sales").current()
    second = load_and_read_members([(20, "Late"), (10, None)])
    assert second == [
        unknown_member,
        (1, 20, "Late", 1, 2),
        (2, 30, "Old", 1, 1),
        (3, 10, None, 2, 2),
    ]
    assert warehouse.table("sales").current() == fact_version
    keys = to_sorted_rows(warehouse.table("sales").read(), "id", "firm_key")
    assert keys == [(1, 1), (2, 2), (3, 0), (4, 1)]


def test_parse_step_file_reads_options_from_sql_comments():
    def parse_options(sql: str) -> Step:
        return replace(parse_step_file("t", sql), sql="")

    merge_sql = "-- merge by: a, b\n-- delete when: n = 0\n-- ids per range: 9\n-- ranges of u: v.id\nx"
    options = {
        "delete_when": "n = 0",
        "layout": IdRangePartitioning("a", 9),
        "ranges": {"u": "v.id"},
    }
    assert parse_options(merge_sql) == Merge("t", "", "t", keys=["a", "b"], **options)
    update_sql = "-- fix: it\n-- action: update\n-- where: a < :run_id\n1 AS a"
    assert parse_options(update_sql) == Update("fix: it", "", "t", where="a < :run_id")
    assert parse_options("-- action: delete\na > 1;") == Delete("t", "", "t")
    for invalid_sql in ("-- action: drop", "-- where: true", "-- ids per range: 5"):
        with pytest.raises(ValueError, match="do not fit"):
            parse_options(invalid_sql)
