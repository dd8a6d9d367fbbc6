"""Trip duration, speed and concurrency reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, to_date

from tripmart.functions.amounts import exact_sum, rounded_ratio
from tripmart.functions.times import day_band, epoch_micros, from_epoch_micros
from tripmart.models.fact import Star, has_valid_duration
from tripmart.models.zones import with_zone_labels
from tripmart.operators.percentiles import histogram_percentiles
from tripmart.operators.ranking import nulls_last
from tripmart.periods import REPORT_YEAR, Period

_HOUR_MICROS = 3_600_000_000


def borough_speed(star: Star, period: Period = REPORT_YEAR) -> DataFrame:
    """Compute average mph (total distance / total time) by pickup borough and day/night band."""
    by_zone = (
        star.fact.filter(period.contains())
        .filter("trip_distance IS NOT NULL AND trip_minutes > 0")
        .groupBy("pu_zone_sk", day_band("pickup_datetime").alias("band"))
        .agg(
            exact_sum("trip_distance").alias("miles"),
            F.sum("trip_minutes").alias("minutes"),
        )
    )
    return (
        with_zone_labels(by_zone, star.dim_zone)
        .groupBy("borough", "band")
        .agg(exact_sum("miles").alias("miles"), F.sum("minutes").alias("minutes"))
        .select(
            "borough",
            "band",
            rounded_ratio("miles", "minutes", factor=60).alias("avg_mph"),
        )
        .orderBy(*nulls_last("borough", "band"))
    )


def zone_percentiles(star: Star, period: Period = REPORT_YEAR) -> DataFrame:
    """Compute the interpolated p50 and p90 of valid trip durations in minutes per pickup zone.

    There are only 239 valid values, so exact percentiles are cheaper than an approximate sketch.
    """
    trips = star.fact.filter(period.contains() & has_valid_duration())
    histogram = with_zone_labels(
        trips.groupBy("pu_zone_sk", "trip_minutes").count(), star.dim_zone
    )
    by_zone = histogram_percentiles(
        histogram, ["zone_id"], "trip_minutes", p50=0.5, p90=0.9
    )
    # Both percentiles are multiples of 0.1 minutes, so rounding only removes floating-point error.
    return by_zone.selectExpr(
        "zone_id AS pu_location_id",
        "round(p50, 1) AS p50_minutes",
        "round(p90, 1) AS p90_minutes",
        "count AS trips",
    )


def zone_durations(star: Star, period: Period = REPORT_YEAR) -> DataFrame:
    """Return `zone_percentiles` sorted by descending trip count."""
    return zone_percentiles(star, period).orderBy(
        desc("trips"), *nulls_last("pu_location_id")
    )


def daily_peak_concurrency(star: Star) -> DataFrame:
    """Return each service's daily peak of concurrent valid-duration trips and its earliest time."""
    deltas = _compute_concurrency_deltas(star.fact.filter(has_valid_duration()))
    running_window = Window.partitionBy("hour", "service_type").orderBy("at")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        deltas.withColumn("under_way", F.sum("change").over(running_window))
        .groupBy("hour", "service_type")
        .agg(expr("max(struct(under_way, -at AS earliness)) AS peak"))
        .groupBy("service_type", to_date(from_epoch_micros("hour")).alias("trip_date"))
        .agg(F.max("peak").alias("peak"))
        .select(
            "service_type",
            "trip_date",
            col("peak.under_way").alias("peak_trips"),
            from_epoch_micros("-peak.earliness").alias("peak_at"),
        )
    )


def _compute_concurrency_deltas(trips: DataFrame) -> DataFrame:
    """Compute the net change in active trips at each timestamp, bucketed by hour.

    Each trip is split across the hourly buckets it overlaps (at most five). Every bucket therefore
    starts from zero, so no running sum has to span a whole day or service.
    """
    intervals = trips.select(
        "service_type",
        epoch_micros("pickup_datetime").alias("start"),
        epoch_micros("dropoff_datetime").alias("stop"),
    )
    hour_buckets = (
        f"sequence(start - pmod(start, {_HOUR_MICROS}), stop - 1, {_HOUR_MICROS})"
    )
    return (
        intervals.selectExpr("*", f"explode({hour_buckets}) AS hour")
        .selectExpr("*", "stack(2, greatest(start, hour), 1, stop, -1) AS (at, change)")
        .filter(f"at < hour + {_HOUR_MICROS}")
        .groupBy("service_type", "hour", "at")
        .agg(F.sum("change").alias("change"))
    )
