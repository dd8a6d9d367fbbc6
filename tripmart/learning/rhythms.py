"""Cluster zones by hourly pickup profile, e.g. into residential, business and nightlife areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tripmart.models.fact import Star
from tripmart.operators.kmeans import k_means
from tripmart.reports.demand import count_pickups
from tripmart.storage.scratch import checkpoint

NUM_CLUSTERS = 4


def build_hourly_profiles(star: Star, min_trips: int = 10) -> DataFrame:
    """Compute each zone's total ``trips``, hourly ``counts`` and normalized ``profile``."""
    counts = count_pickups(star, F.hour("pickup_datetime").alias("hh"))
    hourly_sums = ", ".join(f"sum(if(hh = {hour}, trips, 0))" for hour in range(24))
    return (
        counts.groupBy("zone_id")
        .agg(F.sum("trips").alias("trips"), expr(f"array({hourly_sums}) AS counts"))
        .filter(col("trips") >= min_trips)
        .selectExpr("*", "transform(counts, count -> count / trips) AS profile")
    )


def cluster_zones(star: Star) -> DataFrame:
    """Cluster zone profiles with k-means, initialized from each zone's busiest six-hour period."""
    quarters = (
        "transform(sequence(0, 3), quarter ->"
        " aggregate(slice(counts, quarter * 6 + 1, 6), 0L, (total, count) -> total + count))"
    )
    busiest_quarter = expr(
        f"int(array_position({quarters}, array_max({quarters}))) - 1"
    )
    clustered = k_means(
        checkpoint(build_hourly_profiles(star)),
        "profile",
        busiest_quarter,
        NUM_CLUSTERS,
    )
    return clustered.select("zone_id", "trips", "cluster", "centre_distance")
