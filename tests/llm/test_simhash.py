"""Test SimHash fingerprints, threshold allocation and grouping against brute-force references."""

import itertools
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dockhand.llm import hamming
from dockhand.llm.queries import simhash_groups
from dockhand.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from dockhand.runtime import materialize
from tests.llm.texts import DOCUMENT_SCHEMA, prose, with_conflicting_columns
from tests.support import sort_rows, to_sorted_rows


def fingerprint_by_hand(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = parents[src] = parents[dst] = low
    return {node: find_root(node) for node in nodes}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints() -> list[int]:
    """Generate random bit-flip chains and a dense cluster that varies in only 30 bit positions."""
    rng = random.Random(5)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(120):
        value = rng.getrandbits(64)
        for _ in range(5):
            values.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 30)
    for num_flips in rng.choices([1, 2, 3, 4, 5], k=1500):
        values.add(
            centre ^ sum(1 << bit for bit in rng.sample(variable_bits, num_flips))
        )
    return [value - 2**63 for value in values]


def test_simhash_matches_reference(evaluate):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "two WORDS",
        "a b c d",
        "É é\xa0x\x1cy\vz\fq",
        "a a a a a b",
    ]
    texts.append(prose(1, 7000))
    actual = [value % 2**64 for value in evaluate(simhash("text"), texts)]
    assert actual == list(map(fingerprint_by_hand, texts))


@pytest.mark.parametrize("partitions, max_distance", [(1, 2), (2, 2), (3, 2), (3, 4)])
def test_allocate_thresholds_minimizes_cost(partitions, max_distance):
    costs = (
        np.random.default_rng(1)
        .random((partitions, max_distance + 1, 50))
        .cumsum(axis=1)
    )
    allocations = itertools.product(range(-1, max_distance + 1), repeat=partitions)
    feasible = [
        alloc for alloc in allocations if sum(alloc) == max_distance - partitions + 1
    ]
    for query_costs, chosen in zip(
        costs.transpose(2, 0, 1), hamming.allocate_thresholds(costs).T
    ):
        totals = [
            sum(row[t] for row, t in zip(query_costs, alloc) if t >= 0)
            for alloc in feasible
        ]
        assert tuple(chosen) == feasible[np.argmin(totals)]


def test_correlated_bits_share_a_partition(table):
    rng = random.Random(2)
    correlated_bits = set(rng.sample(range(64), 22))
    mask = sum(1 << bit for bit in correlated_bits)
    values = (rng.getrandbits(64) & ~mask | mask * (i % 2) for i in range(2000))
    fingerprints_df = table(
        "fingerprint bigint", *((value - 2**63,) for value in values)
    )
    plan = hamming.ProbePlan.fit(fingerprints_df.coalesce(2), 2)
    assert set(plan.partitions[0]) == correlated_bits
    # Partition 0 has only two buckets, so its threshold is reallocated to the other partitions.
    probes = plan.probes(fingerprints_df.toArrow()["fingerprint"].to_numpy())
    assert {part for batch in probes for part in batch["part"].to_pylist()} == {1, 2}


def test_large_corpus_uses_fewer_bit_partitions():
    assert [
        hamming.choose_partition_count(total, 2) for total in (0, 10**6, 10**10)
    ] == [3, 3, 2]


@pytest.mark.parametrize(
    "max_distance, probe_cost", [(0, 4), (1, 4), (2, 4), (2, 0.1), (3, 0.05)]
)
def test_hamming_components_match_brute_force(
    table, monkeypatch, max_distance, probe_cost
):
    monkeypatch.setattr(hamming, "PROBE_COST", probe_cost)
    values = make_clustered_fingerprints()
    fingerprints_df = table("fingerprint bigint", *zip(values)).coalesce(2)
    edges = to_sorted_rows(
        hamming.find_hamming_links(fingerprints_df, max_distance).distinct()
    )
    assert all(0 < hamming_distance(*edge) <= max_distance for edge in edges)
    close_pairs = (
        pair
        for pair in itertools.combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    )
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, close_pairs)


def test_dense_cluster_is_connected_without_enumerating_all_pairs(table):
    flips = (
        bits for size in range(3) for bits in itertools.combinations(range(63), size)
    )
    values = [sum(1 << bit for bit in bits) for bits in flips]
    edges = to_sorted_rows(
        hamming.find_hamming_links(
            table("fingerprint bigint", *zip(values)), 2
        ).distinct()
    )
    assert set(reference_connected_components(values, edges).values()) == {0}
    assert len(edges) < 130 * len(values)


@pytest.fixture
def nothing_is_small(configure):
    """Disable auto-broadcast and AQE skew-join splitting, which may not apply to a large corpus."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": 1})


def test_salting_skewed_buckets_preserves_components(table, nothing_is_small):
    # Each value has only three bits set, so many fall in the all-zero bucket of each bit partition.
    rng = random.Random(7)
    values = {sum(1 << bit for bit in rng.sample(range(63), 3)) for _ in range(5000)}
    values |= {-1, -2, -16}
    fingerprints_df = materialize(table("fingerprint bigint", *zip(values)))
    edges = to_sorted_rows(hamming.find_hamming_links(fingerprints_df, 2).distinct())
    nodes = np.array(sorted(values))
    pair_indices = np.argwhere(
        np.bitwise_count((nodes[:, None] ^ nodes).view(np.uint64)) <= 2
    )
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, nodes[pair_indices].tolist())


def test_large_duplicate_group_is_salted(table, nothing_is_small, capsys):
    texts = [f"text {n * (n % 3)}" for n in range(4500)]
    groups_df = near_duplicate_groups(table(DOCUMENT_SCHEMA, *enumerate(texts)))
    groups_df.explain()
    assert "_salt" in capsys.readouterr().out
    min_id_by_text = {text: n for n, text in reversed(list(enumerate(texts)))}
    assert to_sorted_rows(groups_df, "doc_id", "component_id") == list(
        enumerate(map(min_id_by_text.get, texts))
    )


def test_simhash_groups_match_reference_components(spark, table):
    originals = [prose(seed, 60) for seed in range(6)]
    texts = [
        f"{text} {'more ' * (n % 3)}end{n}" for text in originals for n in range(25)
    ]
    texts += [None, "", " ", *originals[:1] * 80]
    fingerprints = list(map(fingerprint_by_hand, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    close_pairs = (
        (i, j)
        for i, j in pairs
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 2
    )
    components = reference_connected_components(range(len(texts)), close_pairs)
    assert 7 <= len(set(components.values())) < len(set(fingerprints))

    documents_df = with_conflicting_columns(table(DOCUMENT_SCHEMA, *enumerate(texts)))
    expected = [
        (n, f"{value:016x}", components[n]) for n, value in enumerate(fingerprints)
    ]
    assert (
        to_sorted_rows(simhash_groups(spark, {"documents": documents_df})) == expected
    )


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(table):
    a, b, c, d = map(prose, range(4))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (9, a.upper()),
        (5, b),
        (None, c),
        (None, c),
        (9, d),
    ]
    documents_df = with_conflicting_columns(
        table(DOCUMENT_SCHEMA, *rows, (3, None), (4, ""))
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = [(5, a), (5, b), (None, c), (9, d), (3, None)]
    assert to_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)
    assert to_sorted_rows(
        near_duplicate_groups(documents_df), "doc_id", "component_id"
    ) == [
        *[(None, None), (None, None), (None, 5), (3, 3), (4, 3)],
        *[(5, 5), (5, 5), (5, 5), (9, 5), (9, 9)],
    ]


def test_empty_input_returns_no_groups(table):
    assert near_duplicate_groups(table(DOCUMENT_SCHEMA)).collect() == []
