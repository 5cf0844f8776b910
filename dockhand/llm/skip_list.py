"""An indexable skip list over a sequence of text units, stored in flat arrays.

There is a node at every unit boundary. Each link stores its width in both units and code points, so
a search by rank also accumulates that rank's code point offset in the text. See Pugh, "A skip list
cookbook", 1990.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A node is promoted to the next level with probability 1 / FAN_OUT.
FAN_OUT = 8


@dataclass(frozen=True)
class Lane:
    """One level of the skip list. Link i connects node i to node i + 1, or to the end of the list.

    `down` maps each node, then the list end, to its index one level down. It is None at level 0.
    """

    units: np.ndarray
    code_points: np.ndarray
    down: np.ndarray | None = None


@dataclass(frozen=True)
class SkipList:
    """A skip list with levels ordered from bottom (one link per unit) to top (a single link)."""

    lanes: list[Lane]

    @classmethod
    def build(cls, unit_lengths: np.ndarray, seed: int = 0) -> SkipList:
        """Build from unit lengths in code points. The seed affects structure but not results."""
        rng = np.random.default_rng(seed)
        lanes = [
            Lane(np.ones(len(unit_lengths), np.int64), unit_lengths.astype(np.int64))
        ]
        while (count := len(lanes[-1].units)) > 1:
            is_promoted = rng.integers(FAN_OUT, size=count, dtype=np.uint8) == 0
            is_promoted[0] = True
            promoted, lower_lane = np.flatnonzero(is_promoted), lanes[-1]
            widths = (
                np.add.reduceat(arr, promoted)
                for arr in (lower_lane.units, lower_lane.code_points)
            )
            lanes.append(Lane(*widths, down=np.append(promoted, count)))
        return cls(lanes)

    def code_points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the total length of the units before each rank, using one vectorized search."""
        nodes = np.zeros(len(ranks), np.int64)
        offsets = np.zeros(len(ranks), np.int64)
        remaining = ranks.astype(np.int64)
        for lane in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(active):
                active = active[nodes[active] < len(lane.units)]
                active = active[lane.units[nodes[active]] <= remaining[active]]
                remaining[active] -= lane.units[nodes[active]]
                offsets[active] += lane.code_points[nodes[active]]
                nodes[active] += 1
            if lane.down is not None:
                nodes = lane.down[nodes]
        if remaining.any():
            raise IndexError(
                f"A rank lies outside the {len(self.lanes[0].units)} units"
            )
        return offsets
