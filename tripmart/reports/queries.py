"""Predefined report queries.

Each query reads its reporting period from the star schema stored under ``target``. If there is
none, it derives the parts of the star schema it needs from the input tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmart.models.fact import derive_star
from tripmart.models.layout import open_star
from tripmart.periods import WHOLE_YEAR
from tripmart.reports import demand, duration, revenue, routes
from tripmart.reports.export import export_reports
from tripmart.storage.warehouse import Warehouse


def top_pickup_zones(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the ten busiest pickup zones per month for trips picked up in 2019."""
    return demand.busiest_zones(open_star(spark, data_dir, target, WHOLE_YEAR), "pu")


def top_dropoff_zones(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the ten busiest drop-off zones per month for trips picked up in 2019."""
    return demand.busiest_zones(open_star(spark, data_dir, target, WHOLE_YEAR), "do")


def trips_by_dow_hour(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count trips in 2019 by day of week and hour."""
    return demand.weekly_rhythm(open_star(spark, data_dir, target, WHOLE_YEAR))


def peak_hours(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the ten busiest pickup hours of the day in 2019."""
    return demand.busiest_hours(open_star(spark, data_dir, target, WHOLE_YEAR))


def demand_year_over_year(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compare each zone's monthly pickups with the same month of the previous year."""
    return demand.year_over_year(open_star(spark, data_dir, target))


def daily_demand_trend(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return zero-filled daily pickups per zone in 2019 with a moving average and running total."""
    return demand.daily_trend(open_star(spark, data_dir, target, WHOLE_YEAR))


def revenue_by_borough(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return 2019 revenue by pickup borough and month."""
    return revenue.borough_revenue(open_star(spark, data_dir, target, WHOLE_YEAR))


def tips_by_borough(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return 2019 gross and net revenue, tips and tip percentage by pickup borough and month."""
    return revenue.borough_tips(open_star(spark, data_dir, target, WHOLE_YEAR))


def payment_mix(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Break down yearly trips, revenue and tips by payment type and rate code."""
    return revenue.payment_shares(open_star(spark, data_dir, target))


def revenue_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return a dashboard table of trips and revenue with subtotals."""
    warehouse = Warehouse(spark, target)
    subtotals = revenue.revenue_subtotals(open_star(spark, data_dir, target))
    warehouse.replace(revenue.REVENUE_ROLLUP, subtotals)
    return warehouse.read(revenue.REVENUE_ROLLUP)


def speed_by_band(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the average speed in 2019 by pickup borough and day/night band."""
    return duration.borough_speed(open_star(spark, data_dir, target, WHOLE_YEAR))


def duration_percentiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the standard report of p50 and p90 trip minutes per pickup zone in 2019."""
    return duration.zone_durations(open_star(spark, data_dir, target, WHOLE_YEAR))


def duration_percentiles_exact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the exact p50 and p90 trip minutes per pickup zone in 2019."""
    return duration.zone_percentiles(open_star(spark, data_dir, target, WHOLE_YEAR))


def peak_trips_under_way(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the peak number of concurrent trips per service and day."""
    return duration.daily_peak_concurrency(open_star(spark, data_dir, target))


def top_routes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the ten busiest zone-to-zone routes per service and file month."""
    return routes.busiest_routes(open_star(spark, data_dir, target))


def borough_flow_matrix(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return yearly trips, revenue and average duration by origin and destination borough."""
    return routes.borough_flows(open_star(spark, data_dir, target))


def route_duration_outliers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return trips whose duration is an outlier for their route."""
    return routes.duration_outliers(open_star(spark, data_dir, target))


def report_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Materialize the star schema once, then export and verify the eight standard reports."""
    warehouse = Warehouse(spark, target)
    star = derive_star(spark, data_dir).store(warehouse)
    return export_reports(star, warehouse.export_path("reports"))
