"""Forecast each zone's daily pickups from its weekly seasonality."""

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, get, lit, posexplode, to_date

from tripmart.models.fact import Star
from tripmart.operators.ranking import share_of_group
from tripmart.periods import Period
from tripmart.reports.demand import count_pickups

HISTORY = Period(datetime(2019, 1, 1), datetime(2019, 12, 1))
HORIZON = Period(datetime(2019, 12, 1), datetime(2019, 12, 29))

# Expected trips on a weekday at which a zone's own data and the citywide prior have equal weight.
_SMOOTHING_PRIOR_TRIPS = 50


def estimate_weekday_rates(star: Star, history: Period = HISTORY) -> DataFrame:
    """Estimate daily ``forecast_trips`` by weekday for each zone with pickups in ``history``.

    High-volume zones follow their own weekly seasonality. Estimates for low-volume zones are mostly
    noise, so they are shrunk towards the citywide pattern.
    """
    counts = count_pickups(
        star, F.weekday("pickup_datetime").alias("weekday"), period=history
    )
    weekday_sums = ", ".join(
        f"sum(if(weekday = {weekday}, trips, 0))" for weekday in range(7)
    )
    weekly_profiles = counts.groupBy("zone_id").agg(
        expr(f"array({weekday_sums}) AS week")
    )
    dense_counts = weekly_profiles.select(
        "zone_id", posexplode("week").alias("weekday", "trips")
    )

    city_trips = F.sum("trips").over(Window.partitionBy("weekday"))
    zone_trips = F.sum("trips").over(Window.partitionBy("zone_id"))
    expected = zone_trips * share_of_group("city_trips", ["zone_id"])
    smoothed = expr(
        f"expected * (trips + {_SMOOTHING_PRIOR_TRIPS}) / (expected + {_SMOOTHING_PRIOR_TRIPS})"
    )
    num_days = get(lit(_days_per_weekday(history)), "weekday")
    return (
        dense_counts.withColumn("city_trips", city_trips)
        .withColumn("expected", expected)
        .select("zone_id", "weekday", (smoothed / num_days).alias("forecast_trips"))
    )


def backtest_forecast(
    star: Star, history: Period = HISTORY, horizon: Period = HORIZON
) -> DataFrame:
    """Forecast each day of ``horizon`` using only ``history``, and join the actual ``trips``."""
    forecast = (
        estimate_weekday_rates(star, history)
        .withColumn("pickup_date", explode(horizon.days()))
        .filter("weekday(pickup_date) = weekday")
    )
    actual = count_pickups(
        star, to_date("pickup_datetime").alias("pickup_date"), period=horizon
    )
    return forecast.join(actual, ["zone_id", "pickup_date"], "left").selectExpr(
        "zone_id", "pickup_date", "coalesce(trips, 0) AS trips", "forecast_trips"
    )


def _days_per_weekday(history: Period) -> list[int]:
    start = history.start.date()
    end = history.last_instant.date()
    counts = Counter(
        (start + timedelta(day)).weekday() for day in range((end - start).days + 1)
    )
    if len(counts) < 7:
        raise ValueError("the history must span at least a week")
    return [counts[weekday] for weekday in range(7)]
