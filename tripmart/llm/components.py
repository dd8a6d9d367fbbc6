"""Connected components of a large graph, by alternating large-star and small-star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from tripmart.llm.frames import store, with_group_aggregates

# In practice, the iteration count grows logarithmically with the graph diameter.
MAX_ITERATIONS = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each vertex (``child``) to the minimum id in its component (``parent``).

    ``edges`` holds undirected edges as two id columns. The minimum id of a component appears only
    as a parent. Every iteration is materialized, and no step collects a vertex's adjacency list.
    """
    id_cols = edges.columns
    edges = edges.select(
        greatest(*id_cols).alias("child"), least(*id_cols).alias("parent")
    )
    for _ in range(MAX_ITERATIONS):
        edges = store(_small_star(edges.filter("child > parent")))
        if _is_star_forest(edges):
            return edges
        edges = store(_large_star(edges))
    raise RuntimeError(f"the components did not settle in {MAX_ITERATIONS} passes")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its other parents to its minimum parent."""
    with_min = with_group_aggregates(
        edges, ["child"], "parent", F.min("parent").alias("least")
    )
    relinked = with_min.selectExpr(
        "if(parent = least, child, parent) AS child", "least AS parent"
    )
    return relinked.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's children to its minimum parent, or to the vertex if it is a root."""
    adjacency = edges.selectExpr(
        "stack(2, child, parent, parent, child) AS (vertex, other)"
    )
    min_id = F.min(least("vertex", "other")).alias("least")
    children = with_group_aggregates(adjacency, ["vertex"], "other", min_id).filter(
        "other > vertex"
    )
    return children.selectExpr("other AS child", "least AS parent")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (vertex, is_child)"
    )
    vertices = endpoints.groupBy("vertex").agg(
        expr("any(is_child) AND count(*) > 1 AS is_open")
    )
    return vertices.filter("is_open").count() == 0
