"""Plan shard rebalancing as a minimum-cost flow from old shard sizes to new shard capacities."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Transfer(NamedTuple):
    old: int
    new: int
    n_bytes: int


def plan_min_cost_transfers(
    sizes: Sequence[int],
    capacities: Sequence[int],
    costs: Sequence[Sequence[int]] | None = None,
) -> list[Transfer]:
    """Return the minimum-cost transfers from old shards to new shards, including bytes that stay in place.

    Bytes that stay in place cost nothing. ``costs[old][new]`` is the integer cost of moving one byte, which may be
    higher across data centres than within one, for example. Costs are uniform by default, which minimizes bytes moved.
    """
    if sum(capacities) < sum(sizes) or min(capacities, default=0) < 0:
        raise ValueError(
            f"the capacities must not be negative, and must add up to at least {sum(sizes)} bytes"
        )
    if costs is not None and np.min(costs, initial=0) < 0:
        raise ValueError("costs must not be negative")
    flow = _MinCostFlow(capacities, costs)
    surplus = [size - flow.keep_in_place(old, size) for old, size in enumerate(sizes)]
    for old, remaining in enumerate(surplus):
        while remaining:
            remaining -= flow.augment(old, remaining)
    return sorted(
        Transfer(old, new, n_bytes)
        for new, senders in enumerate(flow.senders)
        for old, n_bytes in senders.items()
    )


class _MinCostFlow:
    """Successive shortest path solver. Node potentials (prices) on full shards keep reduced costs non-negative."""

    def __init__(
        self, capacities: Sequence[int], costs: Sequence[Sequence[int]] | None
    ):
        self.senders = [Counter() for _ in capacities]
        self._room = np.array(capacities, np.int64)
        self._prices = np.zeros(len(capacities), np.int64)
        self._costs = costs

    def keep_in_place(self, shard: int, size: int) -> int:
        retained_bytes = (
            min(size, int(self._room[shard])) if shard < len(self._room) else 0
        )
        if retained_bytes:
            self.senders[shard][shard] = retained_bytes
            self._room[shard] -= retained_bytes
        return retained_bytes

    def augment(self, source: int, limit: int) -> int:
        """Send up to ``limit`` bytes along the cheapest augmenting path, which may reroute earlier transfers."""
        path = self._cheapest_path(source)
        sink = path[0][2]
        amount = min(
            limit,
            int(self._room[sink]),
            *(self.senders[from_shard][old] for old, from_shard, _ in path[:-1]),
        )
        self._room[sink] -= amount
        for old, _, to_shard in path:
            self.senders[to_shard][old] += amount
        for old, from_shard, _ in path[:-1]:
            self.senders[from_shard] -= Counter({old: amount})
        return amount

    def _cheapest_path(self, source: int) -> list[tuple[int, int, int]]:
        """Find the cheapest path to a shard with spare capacity using Dijkstra's algorithm.

        Returns ``(old, from_shard, to_shard)`` steps in reverse order, where ``old`` is the bytes' original shard.
        """
        distance = self._priced(source)
        origin = np.full_like(distance, source)
        predecessor = np.full_like(distance, -1)
        visited = np.zeros(len(distance), bool)
        while not self._room[
            shard := int(
                np.where(visited, np.inf, distance + (self._room == 0) / 2).argmin()
            )
        ]:
            visited[shard] = True
            for old in self.senders[shard]:
                adjusted_costs = self._priced(old)
                new_distance = distance[shard] + adjusted_costs - adjusted_costs[shard]
                is_shorter = new_distance < distance
                distance[is_shorter], origin[is_shorter], predecessor[is_shorter] = (
                    new_distance[is_shorter],
                    old,
                    shard,
                )
        self._prices[visited] += distance[shard] - distance[visited]

        path = []
        while shard >= 0:
            path.append((int(origin[shard]), int(predecessor[shard]), shard))
            shard = int(predecessor[shard])
        return path

    def _priced(self, old: int) -> np.ndarray:
        costs = (
            np.ones_like(self._prices)
            if self._costs is None
            else np.array(self._costs[old], np.int64)
        )
        costs[old : old + 1] = 0
        return costs + self._prices
