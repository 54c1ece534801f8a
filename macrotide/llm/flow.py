"""Minimum-cost flow solvers for moving bytes between shards, on a network with one node per shard."""

from typing import NamedTuple

import numpy as np


class FlowEdges(NamedTuple):
    """A flow in sparse form, listing only the edges that carry bytes."""

    sources: np.ndarray
    sinks: np.ndarray
    amounts: np.ndarray


def min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the bytes to move from each old shard to each new shard, given non-negative integer ``costs`` per byte.

    Uses successive shortest paths: saturate zero-cost edges first, then repeatedly augment along the cheapest path
    from an old shard with remaining supply to a new shard with spare capacity. A path may cancel earlier flow.
    """
    remaining_supply = np.array(supplies, np.int64)
    spare_capacity = np.array(capacities, np.int64)
    _check_capacity(remaining_supply, spare_capacity)
    flow = np.zeros(costs.shape, np.int64)

    def augment(
        forward_edges: list[tuple[int, int]], backward_edges: list[tuple[int, int]]
    ) -> None:
        source = forward_edges[-1][0]
        sink = forward_edges[0][1]
        amount = min(
            remaining_supply[source],
            spare_capacity[sink],
            *(flow[edge] for edge in backward_edges),
        )
        remaining_supply[source] -= amount
        spare_capacity[sink] -= amount
        for edges, delta in ((forward_edges, amount), (backward_edges, -amount)):
            for edge in edges:
                flow[edge] += delta

    for old_shard, new_shard in np.argwhere(costs == 0):
        augment([(old_shard, new_shard)], [])
    while remaining_supply.any():
        augment(
            *_find_augmenting_path(
                remaining_supply > 0, spare_capacity > 0, flow > 0, costs
            )
        )
    return flow


def pooled_min_cost_flow(
    supplies: np.ndarray,
    capacities: np.ndarray,
    home_shards: np.ndarray,
    savings: np.ndarray,
) -> FlowEdges:
    """Solve min-cost flow where a source's edges all cost the same, except for a ``savings`` discount to its home shard.

    All other edges can then be routed through a shared pool, leaving two edges per source and no need for a path search.
    Each home shard retains the bytes with the highest savings, and the pool is split across the spare capacity.
    A home shard may no longer exist.
    """
    _check_capacity(supplies, capacities)
    retained, spare_capacity = compute_retained_bytes(
        supplies, capacities, home_shards, savings
    )
    supply_ends = np.cumsum(supplies - retained)
    capacity_ends = np.cumsum(spare_capacity)
    boundaries = np.unique(
        np.concatenate(
            (
                [0],
                supply_ends,
                capacity_ends[capacity_ends < supply_ends.max(initial=0)],
            )
        )
    )
    sources, sinks = (
        np.searchsorted(ends, boundaries[:-1], "right")
        for ends in (supply_ends, capacity_ends)
    )
    retained_idx = np.flatnonzero(retained)
    return FlowEdges(
        np.append(retained_idx, sources),
        np.append(home_shards[retained_idx], sinks),
        np.append(retained[retained_idx], np.diff(boundaries)),
    )


def compute_retained_bytes(
    supplies: np.ndarray,
    capacities: np.ndarray,
    home_shards: np.ndarray,
    savings: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes each source retains on its home shard in the pooled flow, and each shard's spare capacity."""
    spare_capacity = np.append(capacities, 0)
    home_shards = np.minimum(home_shards, len(capacities))
    retained = np.clip(
        spare_capacity[home_shards]
        - queue_byte_offsets(supplies, home_shards, -savings),
        0,
        supplies,
    )
    np.subtract.at(spare_capacity, home_shards, retained)
    return retained, spare_capacity[:-1]


def queue_byte_offsets(
    sizes: np.ndarray, queues: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the exclusive prefix sum of ``sizes`` within each queue, ordered by ascending rank."""
    order = np.lexsort((ranks, queues))
    starts = np.cumsum(sizes[order]) - sizes[order]
    offsets = np.empty_like(starts)
    offsets[order] = starts - starts[np.searchsorted(queues[order], queues[order])]
    return offsets


def _check_capacity(supplies: np.ndarray, capacities: np.ndarray) -> None:
    if supplies.sum() > capacities.sum():
        raise ValueError(
            f"{supplies.sum()} bytes do not fit into a capacity of {capacities.sum()}"
        )


def _find_augmenting_path(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    has_flow: np.ndarray,
    costs: np.ndarray,
) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Run Bellman-Ford on the residual network and return the path's forward and backward edges, from sink to source."""
    source_dist = np.where(has_supply, 0.0, np.inf)
    sink_dist = np.full(len(has_capacity), np.inf)
    source_pred = np.full(len(has_supply), -1)
    sink_pred = np.full(len(has_capacity), -1)
    backward_costs = np.where(has_flow, -costs, np.inf).T

    def relax(
        distances: np.ndarray, predecessors: np.ndarray, candidates: np.ndarray
    ) -> bool:
        improved = candidates.min(axis=0) < distances
        distances[improved], predecessors[improved] = (
            candidates.min(axis=0)[improved],
            candidates.argmin(axis=0)[improved],
        )
        return improved.any()

    while relax(sink_dist, sink_pred, source_dist[:, None] + costs):
        relax(source_dist, source_pred, sink_dist[:, None] + backward_costs)

    sink = int(np.where(has_capacity, sink_dist, np.inf).argmin())
    forward_edges = [(sink_pred[sink], sink)]
    backward_edges = []
    while (sink := source_pred[forward_edges[-1][0]]) >= 0:
        backward_edges.append((forward_edges[-1][0], sink))
        forward_edges.append((sink_pred[sink], sink))
    return forward_edges, backward_edges
