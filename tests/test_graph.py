import random

import pytest

from tests import brute_force
from tests.builders import table, collect_sorted
from tripmart.operators import graph, joins


def random_edges(max_edges: int, num_vertices: int) -> list[tuple]:
    rng = random.Random(max_edges)
    pairs = {
        (rng.randrange(num_vertices), rng.randrange(num_vertices))
        for _ in range(max_edges)
    }
    return [(*pair, rng.randint(1, 6)) for pair in sorted(pairs)]


def test_page_rank_matches_brute_force_without_python_udfs(spark, monkeypatch):
    checkpointed_dfs = []
    original_checkpoint = graph.checkpoint
    monkeypatch.setattr(
        graph,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    sink_edges = [(3, 100, 2), (7, 102, 9)]
    source_edge = (101, 3, 1)
    edges = [*random_edges(60, 20), *sink_edges, source_edge]
    edges_df = table(spark, "source bigint, target bigint, weight bigint", *edges)
    scores = dict(collect_sorted(graph.page_rank(edges_df, 0.85, 1e-7)))
    assert scores == pytest.approx(brute_force.page_rank(edges, 0.85), abs=1e-7)
    plans = " ".join(
        df._jdf.queryExecution().executedPlan().toString() for df in checkpointed_dfs
    )
    assert not any(
        operator in plans for operator in ("Python", "Pandas", "Arrow", "NestedLoop")
    )


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_ROWS, 0])
def test_shortest_paths_match_floyd_warshall(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    long_chain = [(vertex, vertex + 1, 1) for vertex in range(100, 111)]
    edges = [*random_edges(50, 15), *long_chain, (100, 102, 2)]
    paths_df = graph.shortest_paths(
        table(spark, "source int, target int, length int", *edges)
    )
    assert collect_sorted(paths_df) == brute_force.shortest_paths(edges)


def test_components_follow_long_chains_into_cycles(spark):
    chain_into_cycle = [(vertex, vertex + 1) for vertex in range(1, 40)] + [(40, 25)]
    edges = [*chain_into_cycle, (50, 50), (61, 62), (62, 61), (60, 62)]
    components_df = graph.successor_components(
        table(spark, "source int, target int", *edges)
    )
    expected = {
        **dict.fromkeys(range(1, 41), 1),
        50: 50,
        **dict.fromkeys((60, 61, 62), 60),
    }
    assert dict(collect_sorted(components_df)) == expected


@pytest.mark.parametrize(
    "algorithm", [graph.page_rank, graph.shortest_paths, graph.successor_components]
)
def test_empty_graph_returns_no_rows(spark, algorithm):
    assert (
        collect_sorted(
            algorithm(table(spark, "source int, target int, weight int, length int"))
        )
        == []
    )
