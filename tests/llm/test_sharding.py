"""Tests for shard assignment against a reference tree traversal, and for rebalancing guarantees."""

import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product

import pytest
import xxhash
from pyspark.sql import functions as F

from dockhand.llm.queries import document_shards
from dockhand.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from dockhand.operators.ordered import GROUP_ROWS_SETTING
from tests.llm.texts import DOCUMENT_SCHEMA, prose, with_conflicting_columns
from tests.support import sort_rows, to_sorted_rows

NUM_KEYS = 60_000
UNEVEN_SHARDS = [
    Shard(0, "north", "a", 1),
    Shard(1, "north", "a", 3),
    Shard(2, "north", "b", 2),
    Shard(3, "south", "a", 0.5),
    Shard(4, "south", "a", 1),
    Shard(5, "south", "c", 4),
    Shard(9, "west", "d", 1),
]


def collect_shard_assignments(spark, *trees: ShardTree) -> list[tuple]:
    shard_cols = (tree.shard_of("id").alias(f"in_{i}") for i, tree in enumerate(trees))
    return to_sorted_rows(spark.range(NUM_KEYS).select(*shard_cols))


def assert_proportional_to_weights(assignments, tree: ShardTree) -> None:
    active = [shard for shard in tree.shards if not shard.is_vacant]
    counts = Counter(assignments)
    assert counts.keys() == {shard.number for shard in active}
    for shard in active:
        expected = NUM_KEYS * shard.weight / sum(s.weight for s in active)
        assert abs(counts[shard.number] - expected) < 4.5 * math.sqrt(expected)


def assert_contiguous_slots(result) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in to_sorted_rows(result, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def reference_assign_shard(key: int, shards: list[Shard]) -> int:
    def hash_parts(*parts: bytes) -> int:
        value = 42
        for part in parts:
            value = xxhash.xxh64_intdigest(part, value)
        return value

    def rendezvous_score(path: tuple) -> float:
        node_name = str(list(path)).replace("'", '"').encode()
        node_hash = hash_parts(
            hash_parts(bytes(8), str(key).encode()).to_bytes(8, "little"), node_name
        )
        weight = sum(
            weight for leaf, weight in leaves.items() if leaf[: len(path)] == path
        )
        return -math.log(((node_hash >> 12) + 0.5) / 2**52) / weight

    leaves, path = {
        (shard.region, shard.rack, shard.number): shard.weight for shard in shards
    }, ()
    for depth in range(3):
        path = min(
            {leaf[: depth + 1] for leaf in leaves if leaf[:depth] == path},
            key=rendezvous_score,
        )
    return path[-1]


def test_shard_assignment_matches_reference(spark):
    actual = to_sorted_rows(
        spark.range(-500, 500).select("id", ShardTree(UNEVEN_SHARDS).shard_of("id"))
    )
    assert actual == [
        (key, reference_assign_shard(key, UNEVEN_SHARDS)) for key in range(-500, 500)
    ]


def test_distributes_keys_by_weight_regardless_of_shard_order(spark):
    assignments = collect_shard_assignments(
        spark,
        ShardTree(UNEVEN_SHARDS),
        ShardTree(UNEVEN_SHARDS[::-1]),
        ShardTree(UNEVEN_SHARDS, seed=1),
    )
    assert_proportional_to_weights(
        (baseline for baseline, _, _ in assignments), ShardTree(UNEVEN_SHARDS)
    )
    assert all(baseline == reordered for baseline, reordered, _ in assignments)
    assert (
        sum(baseline != reseeded for baseline, _, reseeded in assignments)
        > NUM_KEYS / 2
    )


def test_weight_increase_moves_keys_only_to_subtrees_that_grew(spark):
    reweighted = ShardTree(
        [
            replace(shard, weight=6) if shard.number == 4 else shard
            for shard in UNEVEN_SHARDS
        ]
    )
    assignments = collect_shard_assignments(spark, ShardTree(UNEVEN_SHARDS), reweighted)
    assert_proportional_to_weights((after for _, after in assignments), reweighted)
    moves = {(before, after) for before, after in assignments if before != after}
    cross_region_moves = {
        (before, after) for before in (0, 1, 2, 9) for after in (3, 4, 5)
    }
    assert moves == cross_region_moves | {(5, 3), (5, 4), (3, 4)}


@pytest.mark.parametrize("count", [1, 4, 11, 12, 24, 25, 30])
def test_adding_shard_moves_keys_only_to_new_shard(spark, count):
    expanded = ShardTree.even(count + 1)
    assignments = collect_shard_assignments(spark, ShardTree.even(count), expanded)
    assert {after for before, after in assignments if before != after} == {count}
    assert_proportional_to_weights((after for _, after in assignments), expanded)


def test_redistributes_keys_from_vacant_shards_by_weight(spark):
    drained = ShardTree(
        [replace(shard, is_vacant=shard.number in (1, 5)) for shard in UNEVEN_SHARDS]
    )
    assignments = collect_shard_assignments(spark, ShardTree(UNEVEN_SHARDS), drained)
    assert {before for before, after in assignments if before != after} == {1, 5}
    assert_proportional_to_weights((after for _, after in assignments), drained)


def test_hot_key_slot_assignment_is_spread_across_tasks(spark, configure):
    configure(
        {
            GROUP_ROWS_SETTING: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    skewed_df = spark.range(NUM_KEYS).withColumn(
        "doc_id", F.when(F.col("id") % 2 == 1, F.col("id"))
    )
    assigned_df = assign_shards(skewed_df, ShardTree.even(3)).withColumn(
        "task", F.spark_partition_id()
    )
    result = assigned_df.toArrow()
    assert_contiguous_slots(result)
    assert to_sorted_rows(result, "id") == list(zip(range(NUM_KEYS)))
    assert max(Counter(to_sorted_rows(result, "task")).values()) < NUM_KEYS / 4


def test_query_assigns_edge_case_rows_without_python_udfs(spark, table, capsys):
    texts = [None, "", "é😀", prose(1) * 3000]
    rows = [*product([None, 1, 1, -5], texts), *enumerate("a" * 99)]
    result = document_shards(
        spark, {"documents": with_conflicting_columns(table(DOCUMENT_SCHEMA, *rows))}
    )
    encoded = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    expected = (
        (doc_id, len(text) + 8, zlib.crc32(text), "key") for doc_id, text in encoded
    )
    assert to_sorted_rows(result, "doc_id", "size", "text_crc32", "law") == sort_rows(
        expected
    )
    assert_contiguous_slots(result)
    for doc_id, shard, grown_shard in to_sorted_rows(
        result.dropna(), "doc_id", "shard", "grown_shard"
    ):
        assert shard == reference_assign_shard(
            doc_id, ShardTree.even(24).shards
        ) and grown_shard in (shard, 24)
    result.explain()
    assert "Python" not in capsys.readouterr().out
    assert document_shards(spark, {"documents": table(DOCUMENT_SCHEMA)}).collect() == []


def test_colocates_identical_texts_and_preserves_other_columns(table):
    df = with_conflicting_columns(
        table(DOCUMENT_SCHEMA, *((n, prose(n % 7, 1)) for n in range(70)))
    )
    df = df.withColumns({"slot": F.lit("x"), "order": F.lit(1), "_slice": F.lit(2)})
    result = assign_shards(df, ShardTree.even(5), key="text")
    assert result.drop("shard", "slot").dtypes == df.drop("shard", "slot").dtypes
    assert result.select("text", "shard").distinct().count() == 7
    assert_contiguous_slots(result)


def test_writes_shards_as_partitions_in_slot_order(spark, tmp_path):
    assigned_df = assign_shards(spark.range(100), ShardTree.even(2), key="id")
    write_shards(assigned_df, tmp_path / "shards", rows_per_part=20)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_rows(written_df, "id", "shard", "slot") == to_sorted_rows(
        assigned_df
    )
    second_part_df = spark.read.parquet(str(tmp_path / "shards/shard=1/part=1"))
    assert [row.slot for row in second_part_df.collect()] == list(range(20, 40))


@pytest.mark.parametrize(
    "shards",
    [
        [],
        UNEVEN_SHARDS * 2,
        [Shard(0, 0, 0, weight=0)],
        [Shard(0, 0, 0, is_vacant=True)],
    ],
)
def test_rejects_invalid_shard_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
