"""Hamming distance similarity join on 64-bit fingerprints, by the generalised pigeonhole principle.

Split the bits into m partitions and assign thresholds of at least -1 that sum to d - m + 1. Any two
fingerprints within distance d are then within the threshold in at least one partition. For each
fingerprint, choose the thresholds with the fewest estimated candidates, probe the buckets within
them, and verify the candidates. Correlated bits share a partition, so partitions differ in
selectivity and the least selective can be skipped. See Qin et al., "GPH: Similarity Search in
Hamming Space", ICDE 2018.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhand.llm.batches import aggregate_counts
from dockhand.operators.joins import anti_join
from dockhand.operators.skew import skew_aware_join
from dockhand.runtime import materialize, materialize_with_metrics

BITS = 64
MAX_DISTANCE = 6
# Each probe shuffles one row, which costs about as much as verifying this many candidates.
PROBE_COST = 4
# Candidate counts are estimated from exact histograms over blocks of at most this many bits.
_BLOCK_BITS = 16
_PROBES_PER_BATCH = 1 << 20


def find_hamming_links(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return `(one, other)` edges between fingerprints within `max_distance`.

    Every pair within the distance is connected, either directly or transitively.
    `fingerprints_df` must have one column of distinct `fingerprint` values and is scanned several
    times.

    A bucket is skipped if scanning it would cost more than enumerating a fingerprint's Hamming
    ball. If that drops a pair, both fingerprints probed an oversized bucket and are linked through
    a shared midpoint instead. This preserves connectivity and bounds the work per fingerprint. Hot
    probe keys only occur near oversized buckets, and are spread across tasks.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE}")
    plan = ProbePlan.fit(fingerprints_df, max_distance)
    broadcast_plan = fingerprints_df.sparkSession.sparkContext.broadcast(plan)
    probes_df = fingerprints_df.mapInArrow(
        lambda batches: (
            probes
            for batch in batches
            for probes in broadcast_plan.value.probes(_values(batch))
        ),
        "part int, bucket bigint, one bigint",
    ).select(F.struct("part", "bucket").alias("probed"), "one")

    buckets = (
        F.col("fingerprint").bitwiseAND(_signed_bitmask(bits))
        for bits in plan.partitions
    )
    index_df = fingerprints_df.select(
        F.posexplode(F.array(*buckets)).alias("part", "bucket"),
        F.col("fingerprint").alias("other"),
    ).select(F.struct("part", "bucket").alias("home"), "other")
    midpoint_masks = _flip_masks(range(BITS), math.ceil(max_distance / 2))
    oversized_counts_df = (
        index_df.groupBy("home")
        .count()
        .where(F.col("count") > PROBE_COST * len(midpoint_masks))
    )
    oversized_df, metrics = materialize_with_metrics(
        oversized_counts_df.select("home"), buckets=F.count("*")
    )

    is_match = F.bit_count(F.col("one").bitwiseXOR(F.col("other"))).between(
        1, max_distance
    )
    if not metrics["buckets"]:
        candidates_df = probes_df.join(index_df, F.col("probed") == F.col("home"))
        return candidates_df.where(is_match).select("one", "other")

    # Replace each oversized bucket with a single sentinel row whose fingerprint is null.
    pruned_index_df = anti_join(index_df, "home", oversized_df, "home").unionByName(
        oversized_df, True
    )
    candidates_df = skew_aware_join(
        probes_df, "probed", pruned_index_df, "home", "inner"
    )
    matches_df = materialize(
        candidates_df.where(F.isnull("other") | is_match).select("one", "other")
    )
    fallback_df = matches_df.where(F.isnull("other")).select("one").distinct()
    return matches_df.dropna().union(
        _link_via_midpoints(fallback_df, midpoint_masks, max_distance // 2)
    )


def _link_via_midpoints(
    df: DataFrame, flip_masks: np.ndarray, anchor_radius: int
) -> DataFrame:
    """Link fingerprints that share a midpoint to the smallest one within `anchor_radius` of it.

    This avoids emitting all pairs. Group size is bounded by the number of flip masks.
    """
    anchor = F.min(F.when(F.bit_count("flip") <= anchor_radius, F.col("one")))
    return (
        df.select("one", F.explode(F.lit(flip_masks)).alias("flip"))
        .groupBy(F.col("one").bitwiseXOR(F.col("flip")))
        .agg(F.collect_list("one").alias("all"), anchor.alias("other"))
        .where(F.size("all") > 1)
        .select(F.explode("all").alias("one"), "other")
        .where(F.col("one") != F.col("other"))
    )


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and the fixed-size statistics used to choose their thresholds."""

    max_distance: int
    total: int
    partitions: list[tuple[int, ...]]
    # For each bit block, the fraction of all fingerprints at each distance from each block value.
    shares: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(cls, fingerprints_df: DataFrame, max_distance: int) -> ProbePlan:
        """Build a plan in two full passes: one for bit correlations and one for histograms."""
        products = aggregate_counts(
            fingerprints_df, (BITS + 1, BITS + 1), _count_bit_pairs
        )
        total = int(products[BITS, BITS])
        partitions = partition_bits_by_correlation(
            products, choose_partition_count(total, max_distance)
        )
        blocks = [block for bits in partitions for block in _blocks(bits)]

        def update_histograms(batch: pa.RecordBatch, histograms: np.ndarray) -> None:
            for block, histogram in zip(blocks, histograms):
                np.add.at(histogram, _gather_bits(_values(batch), block), 1)

        histograms = aggregate_counts(
            fingerprints_df, (len(blocks), 1 << _BLOCK_BITS), update_histograms
        )
        fractions = (
            _tabulate_by_distance(counts / max(total, 1), max_distance)
            for counts in histograms
        )
        return cls(max_distance, total, partitions, dict(zip(blocks, fractions)))

    def probes(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield probes for all buckets within each fingerprint's per-partition threshold."""
        costs = np.stack([self._costs(values, bits) for bits in self.partitions])
        for part_id, (bits, thresholds) in enumerate(
            zip(self.partitions, allocate_thresholds(costs))
        ):
            for threshold in np.unique(thresholds[thresholds >= 0]):
                masks = _flip_masks(bits, threshold)
                selected = values[thresholds == threshold]
                num_batches = 1 + selected.size * masks.size // _PROBES_PER_BATCH
                for batch in np.array_split(selected, num_batches):
                    buckets = ((batch[:, None] & _signed_bitmask(bits)) ^ masks).ravel()
                    part_ids = np.full(len(buckets), part_id, np.int32)
                    queries = batch.repeat(len(masks))
                    yield pa.record_batch(
                        {"part": part_ids, "bucket": buckets, "one": queries}
                    )

    def _costs(self, values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
        """Estimate probe and candidate cost by threshold and fingerprint.

        Assumes that bit blocks are independent.
        """
        distances = range(self.max_distance + 1)
        pmf, *block_pmfs = (
            self.shares[block][:, _gather_bits(values, block)]
            for block in _blocks(bits)
        )
        for block_pmf in block_pmfs:
            pmf = np.stack(
                [(pmf[: d + 1] * block_pmf[d::-1]).sum(axis=0) for d in distances]
            )
        probe_counts = np.array(
            [_hamming_ball_size(len(bits), distance) for distance in distances]
        )
        return PROBE_COST * probe_counts[:, None] + self.total * pmf.cumsum(axis=0)


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per partition and fingerprint by dynamic programming.

    `costs` is indexed by partition, threshold (0 to d) and fingerprint. Threshold t uses t + 1
    units of a budget of d + 1, which must be fully allocated. -1 skips a partition at no cost.
    """
    total_budget = costs.shape[1]
    indices = np.arange(costs.shape[2])
    costs = np.pad(costs, ((0, 0), (1, 0), (0, 0)))
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        options = [
            part_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(total_budget + 1)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])

    remaining = np.full(len(indices), total_budget)
    allocations = []
    for choice in reversed(choices):
        allocations.insert(0, choice[remaining, indices])
        remaining = remaining - allocations[0]
    return np.stack([remaining, *allocations]) - 1


def choose_partition_count(total: int, max_distance: int) -> int:
    """Return the bit partition count that minimizes cost for random fingerprints.

    Larger corpora get wider partitions.
    """

    def estimate_cost(count: int) -> float:
        budgets = map(len, np.array_split(range(max_distance + 1), count))
        num_probes = sum(
            _hamming_ball_size(BITS // count, budget - 1) for budget in budgets
        )
        return num_probes * (PROBE_COST + total / 2 ** (BITS / count))

    return min(range(1, max_distance + 2), key=estimate_cost)


def partition_bits_by_correlation(
    products: np.ndarray, count: int
) -> list[tuple[int, ...]]:
    """Build equal-width partitions by greedily adding the most correlated unassigned bit."""
    means = products / max(products[BITS, BITS], 1)
    covariance = means[:BITS, :BITS] - np.outer(means[BITS, :BITS], means[BITS, :BITS])
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)

    unassigned, partitions = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, count)):
        bits = []
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(tuple(bits))
    return partitions


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _count_bit_pairs(batch: pa.RecordBatch, products: np.ndarray) -> None:
    """Accumulate bit co-occurrence counts. An extra, always-set bit gives per-bit and row totals."""
    bits = np.pad(
        to_bit_matrix(_values(batch)), ((0, 0), (0, 1)), constant_values=1
    ).astype(float)
    products += (bits.T @ bits).astype(np.int64)


def _tabulate_by_distance(fractions: np.ndarray, max_distance: int) -> np.ndarray:
    table = np.zeros((max_distance + 1, len(fractions)), np.float32)
    table[0] = fractions
    for bit in range(_BLOCK_BITS):
        table[1:] += table[:-1, np.arange(len(fractions)) ^ (1 << bit)]
    return table


def _blocks(bits: Sequence[int]) -> list[tuple[int, ...]]:
    return [
        tuple(bits[start : start + _BLOCK_BITS])
        for start in range(0, len(bits), _BLOCK_BITS)
    ]


def _gather_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _flip_masks(bits: Sequence[int], most: int) -> np.ndarray:
    subsets = (
        subset for size in range(most + 1) for subset in combinations(bits, size)
    )
    return np.array([_signed_bitmask(subset) for subset in subsets])


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _signed_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy()
