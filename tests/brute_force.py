"""Reference implementations of the graph algorithms and the approximate percentile error bound."""

import math
from collections.abc import Sequence

import numpy as np


def page_rank(edges: Sequence[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank by power iteration over (source, target, weight) edges."""
    vertices = sorted({vertex for edge in edges for vertex in edge[:2]})
    weights = np.zeros((len(vertices), len(vertices)))
    for source, target, weight in edges:
        weights[vertices.index(source), vertices.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.full(len(vertices), 1 / len(vertices))
    for _ in range(300):
        scores = (1 - damping) / len(vertices) + damping * scores @ transition_matrix
    return dict(zip(vertices, scores, strict=True))


def shortest_paths(edges: Sequence[tuple]) -> list[tuple]:
    """Run Floyd-Warshall on (source, target, length) edges.

    Return sorted (source, target, length, hops) tuples.
    """
    min_costs = {
        (source, target): (length, 1)
        for source, target, length in edges
        if source != target
    }
    for intermediate in {vertex for pair in min_costs for vertex in pair}:
        incoming = [
            (pair[0], cost)
            for pair, cost in min_costs.items()
            if pair[1] == intermediate
        ]
        outgoing = [
            (pair[1], cost)
            for pair, cost in min_costs.items()
            if pair[0] == intermediate
        ]
        for source, in_cost in incoming:
            for target, out_cost in outgoing:
                cost = (in_cost[0] + out_cost[0], in_cost[1] + out_cost[1])
                if source != target:
                    min_costs[source, target] = min(
                        cost, min_costs.get((source, target), cost)
                    )
    return sorted((*pair, *cost) for pair, cost in min_costs.items())


def is_near_percentile(
    estimate: float, values: Sequence[float], quantile: float
) -> bool:
    """Return whether an estimate is within 1% rank error of the exact percentile."""
    sorted_values, count = sorted(values), len(values)
    min_rank = max(math.floor((quantile - 0.01) * count), 1)
    max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
