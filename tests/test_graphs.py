"""Tests for traversal, cycles, transitive closures and components against brute force on random graphs."""

import random

import pytest

from dockhand.hierarchies.bridges import EMPLOYEES, build_bridge
from dockhand.hierarchies.health import find_unreachable_nodes
from dockhand.hierarchies.refresh import refresh_closure, store_closure
from dockhand.operators.chains import (
    build_initial_segments,
    follow_links,
    follow_to_roots,
)
from dockhand.operators.components import connected_components
from dockhand.sources.stored import BucketedTable
from tests.support import sort_rows, to_sorted_rows

EDGE_SCHEMA = "node bigint, parent bigint"
EMPLOYEE_SCHEMA = (
    "employee_id bigint, supervisor_id bigint, full_name string, jobtitle string"
)


def random_parents(seed: int, size: int = 150) -> dict[int, int | None]:
    rng = random.Random(seed)
    choices = [None, 1000, *[0] * 3, *range(size)]
    return {
        node: rng.choice([node - 1] * 6 + [None, rng.choice(choices), node + 2])
        for node in range(size)
    }


def trace_ancestors(parents: dict, node: int) -> tuple[list[int], str]:
    lineage = [node]
    while (parent := parents[lineage[-1]]) in parents and parent not in lineage:
        lineage.append(parent)
    return lineage, (
        "root" if parent is None else "cycle" if parent in parents else "orphan"
    )


def reference_transitive_closure(parents: dict) -> dict[tuple[int, int], int]:
    traversals = (trace_ancestors(parents, node) for node in parents)
    rooted_paths = (lineage for lineage, end_state in traversals if end_state == "root")
    return {
        (path[0], ancestor): distance
        for path in rooted_paths
        for distance, ancestor in enumerate(path)
    }


def test_chains_match_reference_traversal(table):
    parents = random_parents(seed=3)
    expected = []
    for node in parents:
        lineage, end_state = trace_ancestors(parents, node)
        if end_state == "cycle":
            expected.append((node, end_state, None, None, None))
        else:
            expected.append((node, end_state, lineage[-1], len(lineage) - 1, lineage))
    assert {row[1] for row in expected} == {"root", "orphan", "cycle"}
    edges_df = table(EDGE_SCHEMA, *parents.items())
    assert to_sorted_rows(follow_links(edges_df, with_lineage=True)) == expected

    segments_df, unresolved_count = build_initial_segments(
        edges_df, through_cycles=True
    )
    expected_segments = [(node, *trace_ancestors(parents, node)) for node in parents]
    assert (
        to_sorted_rows(segments_df, "node", "lineage", "ending"),
        unresolved_count,
    ) == (expected_segments, 0)


@pytest.mark.parametrize(
    "length, above_top", [(5, -1), (6, None), (25, -1), (26, None), (900, -1)]
)
def test_chain_just_over_hop_limit_is_not_flagged_as_cycle(table, length, above_top):
    chain = [(0, above_top), *((node, node - 1) for node in range(1, length))]
    chains_df = follow_links(table(EDGE_SCHEMA, *chain, (5000, 5000)))
    expected = [(node, 0, node) for node in range(length)] + [(5000, None, None)]
    assert to_sorted_rows(chains_df, "node", "top", "depth") == expected


@pytest.mark.parametrize("orphans", [20, 3000])
def test_only_rooted_chains_have_lineage(table, orphans):
    parents = random_parents(seed=3) | {
        node: node - 1 for node in range(2000, 2000 + orphans)
    }
    expected = [(node, "orphan", None) for node in range(2000, 2000 + orphans)]
    for node in random_parents(seed=3):
        lineage, end_state = trace_ancestors(parents, node)
        expected.append((node, end_state, lineage if end_state == "root" else None))
    chains_df = follow_to_roots(table(EDGE_SCHEMA, *parents.items()))
    assert to_sorted_rows(chains_df, "node", "ending", "lineage") == sort_rows(expected)


def test_empty_graph_returns_no_chains(table):
    assert follow_links(table(EDGE_SCHEMA), with_lineage=True).count() == 0


def test_reports_cause_of_unreachable_nodes_with_long_cycles(table):
    parents = random_parents(seed=4)
    parents |= {node: 2000 + (node + 1) % 200 for node in range(2000, 2200)}
    parents |= {node: node + 1 for node in range(1850, 2000)}
    expected = []
    for node in parents:
        lineage, end_state = trace_ancestors(parents, node)
        if end_state != "root":
            distance = (
                len(lineage) - 1
                if end_state == "orphan"
                else lineage.index(parents[lineage[-1]])
            )
            reason = f"below_{end_state}" if distance else end_state
            expected.append((node, reason, min(lineage[distance:]), distance))
    assert to_sorted_rows(
        find_unreachable_nodes(table(EDGE_SCHEMA, *parents.items()))
    ) == sort_rows(expected)


def test_incremental_closure_refresh_matches_full_rebuild(table, folder):
    old_parents = random_parents(seed=5)
    replacement_parents = random_parents(seed=6, size=160)
    new_parents = replacement_parents | {
        node: parent for node, parent in old_parents.items() if node % 7
    }
    del new_parents[40], new_parents[90]
    closure_table = BucketedTable(folder, "node", ids_per_range=20)
    store_closure(closure_table, table(EDGE_SCHEMA, *old_parents.items()))

    changes_df = refresh_closure(
        closure_table, table(EDGE_SCHEMA, *new_parents.items())
    )

    old_closure = reference_transitive_closure(old_parents)
    new_closure = reference_transitive_closure(new_parents)
    rebuilt = [(*pair, distance) for pair, distance in new_closure.items()]
    assert to_sorted_rows(
        closure_table.read(), "node", "ancestor", "distance"
    ) == sort_rows(rebuilt)
    expected_changes = [
        (*pair, old_closure.get(pair), new_closure.get(pair))
        for pair in old_closure | new_closure
    ]
    expected_changes = sort_rows(row for row in expected_changes if row[2] != row[3])
    assert (
        to_sorted_rows(changes_df, "node", "ancestor", "old_distance", "new_distance")
        == expected_changes
    )


def test_reparenting_node_rewrites_only_its_bucket(table, folder):
    parents = {0: None} | dict.fromkeys(range(1, 100), 0)
    closure_table = BucketedTable(folder, "node", ids_per_range=10)
    store_closure(closure_table, table(EDGE_SCHEMA, *parents.items()))
    refresh_closure(closure_table, table(EDGE_SCHEMA, *(parents | {55: 1}).items()))
    assert (closure_table.current().rows_written, closure_table.read().count()) == (
        21,
        200,
    )


def test_connected_components_match_naive_union_find(table):
    rng = random.Random(7)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (400, 400),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    groups: dict[int, frozenset] = {}
    for src, dst in (edge for edge in edges if edge[0] != edge[1]):
        merged = groups.get(src, frozenset([src])) | groups.get(dst, frozenset([dst]))
        groups |= dict.fromkeys(merged, merged)
    components_df = connected_components(table("a bigint, b bigint", *edges), "a", "b")
    assert to_sorted_rows(components_df) == sort_rows(
        (node, min(group)) for node, group in groups.items()
    )


def test_builds_expected_bridge_and_auxiliary_tables(table, warehouse):
    edges = [(1, None), (2, 1), (3, 2), (4, 3), (5, None), (6, 99), (7, 8), (8, 7)]
    employees_df = table(
        EMPLOYEE_SCHEMA, *((node, parent, f"n{node}", None) for node, parent in edges)
    )
    bridge_df = build_bridge(warehouse, employees_df, EMPLOYEES)
    assert to_sorted_rows(
        bridge_df, "employee_id", "level", "supervisor_name", "q_level"
    ) == [
        *[(1, 0, "n1", None)],
        *[(2, 0, "n2", None), (2, 1, "n1", 0)],
        *[(3, 0, "n3", None), (3, 1, "n2", 2), (3, 2, "n1", 2)],
        *[(4, 0, "n4", None), (4, 1, "n3", 3), (4, 2, "n2", 3), (4, 3, "n1", 3)],
        *[(5, 0, "n5", None)],
    ]
    excluded_df = warehouse.table("employee_left_out").read()
    assert to_sorted_rows(excluded_df) == [(6, "orphan"), (7, "cycle"), (8, "cycle")]
    assert warehouse.table("employee_edges").current().rows_written == 8
    levels_df = warehouse.table("employee_levels").read()
    assert to_sorted_rows(levels_df, "employee_id", "level") == [
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 0),
    ]


@pytest.mark.parametrize("second_id", [1, None])
def test_bridge_rejects_duplicate_and_null_ids(table, warehouse, second_id):
    employees_df = table(
        EMPLOYEE_SCHEMA, (1, None, "a", None), (second_id, 1, "b", None)
    )
    with pytest.raises(ValueError, match="its own employee_id"):
        build_bridge(warehouse, employees_df, EMPLOYEES)
    assert warehouse.catalog() == {}
