"""Graph algorithms on an edge list with ``source`` and ``target`` columns.

The iterative algorithms repeat a join and an aggregation until convergence. State is checkpointed
periodically to truncate lineage and limit recomputation after an executor failure. The edges are
read repeatedly and should be materialized.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tripmart.operators.joins import broadcast_if_small
from tripmart.storage.scratch import checkpoint

STEPS_PER_CHECKPOINT = 8
HOPS_PER_CHECKPOINT = 3


def vertices(edges: DataFrame) -> DataFrame:
    """Return each distinct ``vertex`` that appears as a source or target."""
    return edges.selectExpr("explode(array(source, target)) AS vertex").distinct()


def weighted_degrees(edges: DataFrame) -> DataFrame:
    """Return the total ``weight`` of the outgoing and incoming edges of each ``vertex``."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (vertex, outgoing, incoming)"
    )
    return (
        endpoints.groupBy("vertex").sum("outgoing", "incoming").toDF(*endpoints.columns)
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``vertex``, normalized to sum to 1.

    Each edge must have a positive ``weight``. A vertex distributes its score in proportion to its
    outgoing weights, or uniformly if it has no outgoing edges. Each power iteration is one join and
    one sum. Iteration stops when the L1 distance to the fixed point is within ``tolerance``.
    Raises ``RuntimeError`` if the scores do not converge.
    """
    vertex_df = checkpoint(vertices(edges))
    num_vertices = vertex_df.count()
    scores = vertex_df.selectExpr(
        "vertex AS source", f"1D / {max(1, num_vertices)} AS score"
    )
    transitions = checkpoint(
        _build_pagerank_transitions(edges, vertex_df, num_vertices, damping)
    )
    transitions = broadcast_if_small(transitions, transitions.count())

    # The distance to the fixed point contracts by at least this factor between checkpoints.
    contraction = max(damping, 0.5) ** STEPS_PER_CHECKPOINT
    for _ in range(
        2 * math.ceil(math.log(tolerance * (1 - contraction), contraction)) + 2
    ):
        previous = scores.toDF("source", "previous")
        for _ in range(STEPS_PER_CHECKPOINT):
            contributions = scores.join(transitions, expr("origin <=> source")).groupBy(
                "target"
            )
            scores = contributions.agg(expr("sum(score * share)")).toDF(
                "source", "score"
            )
        scores = checkpoint(scores)
        combined = scores.unionByName(previous, allowMissingColumns=True).fillna(
            0, ["score", "previous"]
        )
        deltas = combined.groupBy("source").agg(
            F.sum("score"), expr("abs(sum(score - previous))")
        )
        total, l1_delta = (
            deltas.toDF("source", "score", "change")
            .selectExpr("sum(if(source IS NULL, 0, score))", "sum(change)")
            .first()
        )
        if (
            not num_vertices
            or 2 * l1_delta * contraction / (1 - contraction) <= tolerance * total
        ):
            vertex_scores = scores.filter("source IS NOT NULL")
            return vertex_scores.select("source", col("score") / total).toDF(
                "vertex", "score"
            )
    raise RuntimeError(f"the scores did not come within {tolerance} of a fixed point")


def _build_pagerank_transitions(
    edges: DataFrame, vertex_df: DataFrame, size: int, damping: float
) -> DataFrame:
    """Return the transition probability (``share``) from each ``origin`` to each ``target``.

    Teleportation and dangling-vertex scores are routed through a virtual hub (the null vertex), so
    an iteration needs no global sum. A self-loop retains half the hub's score to avoid oscillation.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    probability = col("weight") / col("total") * damping
    direct = edges.join(out_weights, "source").select("source", "target", probability)
    vertex_weights = vertex_df.join(out_weights, expr("vertex = source"), "left")
    to_hub = vertex_weights.selectExpr(
        "vertex", "NULL", f"if(total IS NULL, 1, 1 - {damping}D)"
    )
    from_hub = vertex_df.selectExpr("NULL", "vertex", f"0.5D / {max(1, size)}")
    hub_loop = vertex_df.limit(1).selectExpr("NULL AS origin", "NULL AS target", "0.5D")
    return (
        direct.union(to_hub)
        .union(from_hub)
        .union(hub_loop)
        .toDF("origin", "target", "share")
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` for all reachable pairs, breaking ties by ``hops``.

    Each edge must have a positive integer ``length``. Only paths that improved in the previous
    iteration are extended.
    """
    edges = edges.filter("source <> target")
    num_edges = edges.count()
    # A shortest path has at most num_edges hops, so a single cost can encode (length, hops).
    costs = edges.selectExpr(
        "source", "target", f"bigint(length) * {num_edges + 1} + 1 AS cost"
    )
    self_loops = vertices(edges).selectExpr(
        "vertex AS source", "vertex AS target", "0L AS cost"
    )
    transitions = broadcast_if_small(
        costs.unionByName(self_loops).toDF("via", "next", "step"), 3 * num_edges
    )

    paths = costs.withColumn("is_new", lit(True))
    while not paths.filter("is_new").isEmpty():
        # Extending a path preserves its source, so the paths need no further shuffle per hop.
        paths = paths.repartition(
            edges.sparkSession.sparkContext.defaultParallelism, "source"
        )
        for _ in range(HOPS_PER_CHECKPOINT):
            paths = _extend_paths(paths, transitions)
        paths = checkpoint(paths)
    return paths.selectExpr(
        "source",
        "target",
        f"cost DIV {num_edges + 1} AS length",
        f"int(cost % {num_edges + 1}) AS hops",
    )


def _extend_paths(paths: DataFrame, transitions: DataFrame) -> DataFrame:
    """Extend new paths by one edge or self-loop; keep the lowest cost per pair, old or new."""
    return (
        paths.join(transitions, expr("if(is_new, target, NULL) = via"), "left")
        .selectExpr(
            "source",
            "coalesce(next, target) AS target",
            "cost",
            "zeroifnull(step) AS step",
        )
        .filter("source <> target")
        .groupBy("source", "target")
        .agg(
            expr("min(cost + step) AS cost"),
            expr("NOT min(cost + step) <=> min(if(step = 0, cost, NULL)) AS is_new"),
        )
    )


def successor_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` with the minimum vertex of its weakly connected ``component``.

    Each vertex must have exactly one outgoing edge, which may be a self-loop, so every component
    contains exactly one cycle. Pointer jumping doubles the distance covered in each iteration, so
    the iteration count is logarithmic in the number of edges.
    """
    num_edges = edges.count()
    # ``least`` is the minimum vertex on the path from ``source`` to ``target``.
    pointers = edges.selectExpr("source", "target", "source AS least")
    for iteration in range(num_edges.bit_length()):
        successors = broadcast_if_small(
            pointers.toDF("target", "beyond", "least_beyond"), num_edges
        )
        pointers = pointers.join(successors, "target").selectExpr(
            "source", "beyond AS target", "least(least, least_beyond) AS least"
        )
        if iteration % 2:
            pointers = checkpoint(pointers)

    # Every target is now on its component's cycle, and its ``least`` is that cycle's minimum.
    cycles = pointers.selectExpr("source AS target", "least AS cycle")
    vertex_cycles = pointers.join(cycles, "target").selectExpr(
        "source AS vertex", "cycle"
    )
    component_ids = vertex_cycles.groupBy("cycle").agg(
        F.min("vertex").alias("component")
    )
    return vertex_cycles.join(component_ids, "cycle").select("vertex", "component")
