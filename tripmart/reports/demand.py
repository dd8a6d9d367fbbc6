"""Trip demand reports by zone and time.

Trips are aggregated by zone key first, so only the counts are joined to the zone dimension.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    desc,
    explode,
    expr,
    hour,
    isnotnull,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from tripmart.functions.times import day_of_week
from tripmart.models.fact import Star
from tripmart.models.zones import with_zone_labels, with_unique_zone_labels
from tripmart.operators.ranking import nulls_last, top_per_group
from tripmart.periods import REPORT_YEAR, WHOLE_YEAR, Period


def busiest_zones(
    star: Star, end: str, period: Period = REPORT_YEAR, count: int = 10
) -> DataFrame:
    """Return the top zones per file month by pickups (``end="pu"``) or drop-offs (``end="do"``)."""
    by_key = (
        star.fact.filter(period.contains())
        .groupBy("year", "month", f"{end}_zone_sk")
        .count()
    )
    by_zone = (
        with_zone_labels(by_key, star.dim_zone, end)
        .groupBy("year", "month", "zone_id", "borough", "zone")
        .agg(F.sum("count").alias("trips"))
    )
    order_by = [desc("trips"), *nulls_last("zone_id", "borough", "zone")]
    top_zones = top_per_group(by_zone, ["year", "month"], order_by, count)
    return top_zones.orderBy("year", "month", "rank").drop("rank")


def weekly_rhythm(star: Star, period: Period = REPORT_YEAR) -> DataFrame:
    """Count trips by day of week (0 = Sunday) and hour."""
    keys = [
        day_of_week("pickup_datetime").alias("dow"),
        hour("pickup_datetime").alias("hh"),
    ]
    counts = (
        star.fact.filter(period.contains())
        .groupBy(*keys)
        .agg(F.count("*").alias("trips"))
    )
    return counts.orderBy("dow", "hh")


def busiest_hours(
    star: Star, period: Period = REPORT_YEAR, count: int = 10
) -> DataFrame:
    """Return the hours of the day with the most pickups."""
    by_hour = star.fact.filter(period.contains()).groupBy(
        hour("pickup_datetime").alias("hh")
    )
    return (
        by_hour.agg(F.count("*").alias("trips"))
        .orderBy(desc("trips"), "hh")
        .limit(count)
    )


def count_pickups(
    star: Star, *group_cols: Column | str, period: Period | None = None
) -> DataFrame:
    """Count ``trips`` by known pickup ``zone_id`` and ``group_cols``, counting each trip once."""
    trips = star.fact.filter(period.contains()) if period else star.fact
    counts = trips.groupBy("pu_zone_sk", *group_cols).agg(F.count("*").alias("trips"))
    labeled = with_unique_zone_labels(counts, star.dim_zone, "pu").filter(
        isnotnull("pu_zone_id")
    )
    return labeled.selectExpr("pu_zone_id AS zone_id", *counts.columns[1:])


def year_over_year(star: Star) -> DataFrame:
    """Compare each zone's monthly pickups with the same month of the previous year."""
    month = trunc(to_date("pickup_datetime"), "month").alias("pickup_month")
    zone_window = Window.partitionBy("zone_id").orderBy(
        expr("year(pickup_month) * 12 + month(pickup_month)")
    )
    prior_year_trips = zeroifnull(
        F.sum("trips").over(zone_window.rangeBetween(-12, -12))
    )
    return (
        count_pickups(star, month)
        .withColumn("trips_year_before", prior_year_trips)
        .selectExpr(
            "*",
            "try_divide(100 * (trips - trips_year_before), trips_year_before) AS change_pct",
        )
    )


def daily_trend(star: Star, period: Period = WHOLE_YEAR) -> DataFrame:
    """Return zero-filled daily pickups per zone, with a 7-day moving average and running total."""
    counts = count_pickups(
        star, to_date("pickup_datetime").alias("pickup_date"), period=period
    )
    # The collected map is bounded: each zone has at most one entry per day of the period.
    by_zone = counts.groupBy("zone_id").agg(
        expr("map_from_entries(collect_list(struct(pickup_date, trips))) AS by_day")
    )
    series = by_zone.withColumn("pickup_date", explode(period.days())).selectExpr(
        "zone_id", "pickup_date", "coalesce(by_day[pickup_date], 0) AS trips"
    )
    zone_window = Window.partitionBy("zone_id").orderBy("pickup_date")
    window_7d = zone_window.rowsBetween(-6, Window.currentRow)
    return series.withColumns(
        {
            "avg_7d": when(
                F.count("*").over(window_7d) == 7, avg("trips").over(window_7d)
            ),
            "trips_to_date": F.sum("trips").over(zone_window),
        }
    )
