"""Dealing rows into shards by a weighted hash tree of regions, racks and shards.

At every level, a key draws an exponential waiting time for each child from a hash of the key and
the child's name, divided by the child's weight, and follows the shortest. So shards get keys in
proportion to their weights, and a row costs a few draws per level however many shards there are.
A draw depends on nothing outside its own subtree, so a change of weight moves keys only into, out
of or within the subtrees whose weights changed. See Weil et al., "CRUSH: controlled, scalable,
decentralized placement of replicated data", 2006.

A heavier rack wins keys for all its shards. To let a tree grow without that, it can hold vacant
shards. They count in the weights, and the race simply goes on until a real shard's time comes.
Filling a vacancy thus moves keys only into that shard, and vacating one moves only its own.

Only built-in functions run. Rows with equal keys, null included, share a shard, so with the text
as the key, equal texts stay together. An empty table stays empty.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhand.functions.columns import ColumnOrName, column
from dockhand.operators.ordered import OrderedGroups
from dockhand.runtime import materialize
from dockhand.storage import Location

# A node is named by the path to it: (), (region,), (region, rack) or (region, rack, shard).
Node = tuple[str | int, ...]

_LEVELS = 3
_SIBLING_GROUPS_TYPE = "array<array<struct<name: string, weight: double, number: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A vacant one keeps its place and its weight there, but gets no rows."""

    number: int
    region: str | int
    rack: str | int
    weight: float = 1.0
    is_vacant: bool = False


@dataclass(frozen=True)
class ShardTree:
    """Shards with their racks and regions. A rack or region weighs as much as its shards."""

    shards: Sequence[Shard]
    seed: int = 0

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Every shard needs a number of its own")
        if not all(0 < shard.weight < math.inf for shard in self.shards):
            raise ValueError("Weights must be positive")
        if all(shard.is_vacant for shard in self.shards):
            raise ValueError("There must be a shard that is not vacant")

    @classmethod
    def even(
        cls,
        count: int,
        racks_per_region: int = 3,
        shards_per_rack: int = 4,
        seed: int = 0,
    ) -> ShardTree:
        """Equal shards 0 to `count` - 1. The rest of the last region is vacant.

        With one more shard, whatever the count, keys move into that shard and nowhere else.
        """
        per_region = racks_per_region * shards_per_rack
        shards = [
            Shard(
                number,
                number // per_region,
                number // shards_per_rack,
                1.0,
                number >= count,
            )
            for number in range(math.ceil(count / per_region) * per_region)
        ]
        return cls(shards, seed)

    def shard_of(self, key: ColumnOrName) -> Column:
        """The number of a key's shard. Keys are compared as text, so their type may widen."""

        def descend(hashed: Column) -> Column:
            chosen = F.lit(0)
            for depth in range(_LEVELS):
                chosen = self._winner(hashed, depth, chosen)
            return chosen

        # As the argument of a lambda, the key is hashed once.
        hashed = F.xxhash64(F.lit(self.seed).cast("bigint"), column(key).cast("string"))
        return F.transform(F.array(hashed), descend)[0]

    def _winner(self, hashed: Column, depth: int, parent: Column) -> Column:
        """The number of the child with the shortest time, below the node `parent` of a level."""
        nodes = [node for node in self._children if len(node) == depth]
        below = [child for node in nodes for child in self._children[node]]

        def entry(child: Column) -> Column:
            return F.struct(
                self._time(hashed, child, below), child["number"].alias("number")
            )

        return F.array_min(F.transform(self._families(nodes)[parent], entry))["number"]

    def _time(
        self, hashed: Column, child: Column, candidates: Sequence[Node]
    ) -> Column:
        """When the first real shard comes in a child, which is one of the candidates."""
        delays = [
            F.when(child["number"] == self._numbers[node], self._delay(hashed, node))
            for node in candidates
            if any(shard.is_vacant for shard in self._shards_in[node])
        ]
        return _exponential_draw(hashed, child) + F.coalesce(*delays, F.lit(0.0))

    def _delay(self, hashed: Column, node: Node) -> Column:
        """How long after a node's first shard its first real one comes.

        Exponential times have no memory, so the children's own draws can supply that gap.
        """
        if all(shard.is_vacant for shard in self._shards_in[node]):
            return F.lit(math.inf)
        family = self._families([node])[0]
        children = self._children[node]
        first_real = F.array_min(
            F.transform(family, lambda at: self._time(hashed, at, children))
        )
        return first_real - F.array_min(
            F.transform(family, lambda at: _exponential_draw(hashed, at))
        )

    def _families(self, nodes: Sequence[Node]) -> Column:
        """A constant that lists the children of each node. As data, it adds no generated code."""

        def described(node: Node) -> dict[str, object]:
            weight = math.fsum(shard.weight for shard in self._shards_in[node])
            return {
                "name": json.dumps(node),
                "weight": weight,
                "number": self._numbers[node],
            }

        families = [
            [described(child) for child in self._children[node]] for node in nodes
        ]
        return F.from_json(F.lit(json.dumps(families)), _SIBLING_GROUPS_TYPE)

    @cached_property
    def _shards_in(self) -> dict[Node, list[Shard]]:
        found = defaultdict(list)
        for shard in self.shards:
            for depth in range(_LEVELS + 1):
                found[(shard.region, shard.rack, shard.number)[:depth]].append(shard)
        return dict(found)

    @cached_property
    def _children(self) -> dict[Node, list[Node]]:
        found = defaultdict(list)
        for node in filter(None, self._shards_in):
            found[node[:-1]].append(node)
        return dict(found)

    @cached_property
    def _numbers(self) -> dict[Node, int]:
        """A shard's own number, and for any other node its place within its level."""
        numbers = {node: node[-1] for node in self._shards_in if len(node) == _LEVELS}
        for depth in range(_LEVELS):
            level = (node for node in self._children if len(node) == depth)
            numbers |= {node: place for place, node in enumerate(level)}
        return numbers


def assign_shards(
    rows: DataFrame,
    tree: ShardTree,
    *,
    key: ColumnOrName = "doc_id",
    shard_column: str = "shard",
    slot_column: str = "slot",
) -> DataFrame:
    """Add each row's shard, and its slot there: 0, 1, 2 and so on, in an order shuffled by key.

    Columns of those two names are replaced, and all others stay. Rows with equal keys, repeated
    ones too, get neighbouring slots. A large shard is numbered in slices, by many tasks, even if
    one key fills it. Whole rows are stored and shuffled, so leave out columns that are not needed.
    """
    placed = rows.select(
        tree.shard_of(key).alias("shard"),
        F.xxhash64(column(key).cast("string"), F.lit(tree.seed).cast("bigint")).alias(
            "order"
        ),
        F.monotonically_increasing_id().alias("tie_break"),
        F.struct("*").alias("row"),
    )
    # Stored first, since a task that ran again might break ties differently.
    shards = OrderedGroups.of(materialize(placed), ["shard"], ["order", "tie_break"])
    replaced = {shard_column.lower(), slot_column.lower()}
    kept = (
        F.col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in replaced
    )
    return shards.running_sum("count", F.lit(1)).rows.select(
        *kept,
        F.col("shard").alias(shard_column),
        (F.col("count") - 1).alias(slot_column),
    )


def write_shards(
    assigned: DataFrame, folder: Location, rows_per_part: int = 100_000
) -> None:
    """Write rows with a `shard` and a `slot` as `shard=3/part=0/…parquet`, each part in order."""
    if "part" in map(str.lower, assigned.columns):
        raise ValueError("The rows cannot have a column named part")
    parts = assigned.withColumn("part", F.floor(F.col("slot") / rows_per_part))
    in_order = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    in_order.write.partitionBy("shard", "part").parquet(str(folder))


def _exponential_draw(hashed: Column, child: Column) -> Column:
    """A waiting time that is exponential, at the rate of the child's weight."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(hashed, child["name"]), 12) + 0.5
    ) / float(1 << 52)
    return -F.log(uniform) / child["weight"]
