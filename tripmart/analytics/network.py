"""Graph analytics on the network of trips between zones.

Trips are aggregated to one edge per route before any graph algorithm runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tripmart.models.fact import Star, has_both_zones, has_valid_duration
from tripmart.models.zones import with_unique_zone_labels
from tripmart.operators.graph import (
    page_rank,
    shortest_paths,
    successor_components,
    vertices,
    weighted_degrees,
)
from tripmart.reports.routes import ROUTE_KEY, route_percentiles
from tripmart.storage.scratch import materialize


def rank_zones(star: Star, damping: float = 0.85) -> DataFrame:
    """Return each zone's pickup count, drop-off count and trip-weighted PageRank ``score``."""
    edges = _build_trip_count_edges(star, star.fact.filter(has_both_zones()))
    degrees = weighted_degrees(edges).toDF("vertex", "pickups", "dropoffs")
    return degrees.join(page_rank(edges, damping), "vertex").withColumnRenamed(
        "vertex", "zone_id"
    )


def compute_travel_times(star: Star, min_trips: int = 3) -> DataFrame:
    """Compute shortest-path travel times between all reachable pairs of zones.

    Each route with at least ``min_trips`` valid trips is an edge, weighted by their median
    duration in minutes.
    """
    trips = star.fact.filter(expr("pu_zone_sk <> do_zone_sk") & has_valid_duration())
    medians = route_percentiles(trips, min_trips, direct_minutes=0.5)
    edges = _build_edges(star, medians, "direct_minutes")
    # The median of integer minutes is a multiple of 0.5, so doubling it gives a whole number.
    paths = shortest_paths(edges.withColumn("length", col("direct_minutes") * 2))
    return paths.join(edges, ["source", "target"], "left").selectExpr(
        "source AS from_zone_id",
        "target AS to_zone_id",
        "length / 2 AS minutes",
        "hops AS links",
        "direct_minutes",
    )


def compute_catchments(star: Star) -> DataFrame:
    """Link each zone to its most common destination and group zones by connected component."""
    edges = _build_trip_count_edges(star, star.fact.filter("pu_zone_sk <> do_zone_sk"))
    top_destinations = edges.groupBy(col("source").alias("vertex")).agg(
        expr("min_by(target, struct(-weight, target)) AS top_destination")
    )
    zones = materialize(vertices(edges).join(top_destinations, "vertex", "left"))
    successor_edges = zones.selectExpr(
        "vertex AS source", "coalesce(top_destination, vertex) AS target"
    )
    components = materialize(successor_components(successor_edges))
    component_sizes = components.groupBy("component").count()
    return (
        zones.join(components, "vertex")
        .join(component_sizes, "component")
        .selectExpr(
            "vertex AS zone_id",
            "top_destination",
            "component AS catchment_id",
            "count AS catchment_size",
        )
    )


def _build_trip_count_edges(star: Star, trips: DataFrame) -> DataFrame:
    return _build_edges(
        star, trips.groupBy(*ROUTE_KEY).agg(count("*").alias("weight")), "weight"
    )


def _build_edges(star: Star, routes: DataFrame, weight_column: str) -> DataFrame:
    """Convert routes to a materialized edge list keyed by zone ID."""
    labeled_routes = with_unique_zone_labels(routes, star.dim_zone, "pu", "do")
    return materialize(
        labeled_routes.selectExpr(
            "pu_zone_id AS source", "do_zone_id AS target", weight_column
        )
    )
