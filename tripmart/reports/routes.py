"""Origin-destination reports by zone and borough."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, when, year

from tripmart.functions.amounts import decimal_sum, exact_sum
from tripmart.models.fact import BUSINESS_KEY, Star, has_both_zones, has_valid_duration
from tripmart.models.zones import with_unique_zone_labels
from tripmart.operators.joins import join_summary
from tripmart.operators.percentiles import histogram_percentiles
from tripmart.operators.ranking import share_of_group, top_per_group
from tripmart.schemas import MONTH_KEY

ROUTE_KEY = ["pu_zone_sk", "do_zone_sk"]


def busiest_routes(star: Star, count: int = 10) -> DataFrame:
    """Return the top routes by trip count for each service and file month."""
    routes = (
        star.fact.filter(has_both_zones())
        .groupBy(*MONTH_KEY, *ROUTE_KEY)
        .agg(
            F.count("*").alias("trips"),
            decimal_sum("total_amount").alias("revenue_usd"),
        )
    )
    order_by = [desc("trips"), asc("pu_zone_id"), asc("do_zone_id")]
    labeled = with_unique_zone_labels(routes, star.dim_zone, "pu", "do")
    return top_per_group(labeled, MONTH_KEY, order_by, count).selectExpr(
        *MONTH_KEY,
        "rank AS route_rank",
        "pu_zone_id",
        "do_zone_id",
        "trips",
        "revenue_usd"
    )


def borough_flows(star: Star) -> DataFrame:
    """Return yearly trips, revenue and average valid duration by origin and destination borough."""
    valid_minutes = when(has_valid_duration(), col("trip_minutes"))
    routes = star.fact.groupBy(
        year("pickup_datetime").alias("pickup_year"), *ROUTE_KEY
    ).agg(
        F.count("*").alias("trips"),
        exact_sum("total_amount").alias("revenue_usd"),
        F.sum(valid_minutes).alias("minutes"),
        F.count(valid_minutes).alias("timed_trips"),
    )
    return (
        with_unique_zone_labels(routes, star.dim_zone, "pu", "do")
        .groupBy("pickup_year", "pu_borough", "do_borough")
        .agg(
            F.sum("trips").alias("trips"),
            decimal_sum("revenue_usd").alias("revenue_usd"),
            expr("try_divide(sum(minutes), sum(timed_trips)) AS avg_minutes"),
        )
        .withColumn(
            "origin_share", share_of_group("trips", ["pickup_year", "pu_borough"])
        )
    )


def route_percentiles(
    trips: DataFrame, min_trips: int, **percentiles: float
) -> DataFrame:
    """Compute exact percentiles of valid durations for routes with at least ``min_trips`` trips."""
    histogram = trips.groupBy(*ROUTE_KEY, "trip_minutes").count()
    routes = histogram_percentiles(histogram, ROUTE_KEY, "trip_minutes", **percentiles)
    return routes.filter(col("count") >= min_trips).drop("count")


def duration_outliers(
    star: Star, min_trips: int = 10, iqr_factor: float = 1.5
) -> DataFrame:
    """Return trips with a duration more than ``iqr_factor`` IQRs outside their route's Q1 to Q3."""
    trips = star.fact.filter(has_both_zones() & has_valid_duration())
    trips = trips.select(*BUSINESS_KEY, "trip_minutes")
    quartiles = route_percentiles(trips, min_trips, q1=0.25, q3=0.75)
    joined = join_summary(
        trips, quartiles, ROUTE_KEY, max_summary_rows=star.dim_zone.count() ** 2
    )
    margin = (col("q3") - col("q1")) * iqr_factor
    is_within_bounds = col("trip_minutes").between(
        col("q1") - margin, col("q3") + margin
    )
    return joined.filter(~is_within_bounds).select(*trips.columns, "q1", "q3")
