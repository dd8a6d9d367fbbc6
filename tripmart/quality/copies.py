"""Detect duplicate trip records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, year

from tripmart.functions.amounts import decimal_difference, decimal_sum
from tripmart.models.staging import TRIP_COLUMNS


def find_duplicate_trips(staged: DataFrame) -> DataFrame:
    """Return duplicated raw trips with counts of rows (``n``) and distinct ``runs`` and ``files``.

    The sets are partially aggregated before the only shuffle and bounded by the number of loads.
    """
    return (
        staged.groupBy(*TRIP_COLUMNS)
        .agg(
            count("*").alias("n"),
            expr("bigint(size(collect_set(run_id))) AS runs"),
            expr("bigint(size(collect_set(struct(year, month)))) AS files"),
        )
        .filter("n > 1")
    )


def count_conflicting_duplicates(normalized_trips: DataFrame) -> DataFrame:
    """Count trips whose duplicates differ in tip or passenger count, per service and pickup year.

    ``normalized_trips`` is the output of `normalize_for_dedup`, which the fact table deduplicates.
    The choice of surviving row only matters for conflicting trips, and ``tip_spread_usd`` is the
    maximum effect of that choice on total tips. Null tips count as zero; null passenger counts
    are ignored.
    """
    tip_bounds = ("max(zeroifnull(tip_amount))", "min(zeroifnull(tip_amount))")
    trips = normalized_trips.groupBy(*TRIP_COLUMNS).agg(
        count("*").alias("copies"),
        decimal_difference(*tip_bounds).alias("tip_spread"),
        expr("max(passenger_count) <> min(passenger_count) AS passengers_differ"),
    )
    return (
        trips.filter("copies > 1")
        .groupBy("service_type", year("pickup_datetime").alias("pickup_year"))
        .agg(
            count("*").alias("repeated_trips"),
            expr("count_if(tip_spread > 0) AS tip_conflicts"),
            count_if("passengers_differ").alias("passenger_conflicts"),
            decimal_sum("tip_spread").alias("tip_spread_usd"),
        )
    )
