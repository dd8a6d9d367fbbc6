"""Silver layer: valid trips with cleaned measures, durations and descriptive labels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tripmart.functions.times import minutes_between_sql
from tripmart.models.codes import CODE_SETS, CodeSet
from tripmart.models.staging import STAGED_COLUMNS
from tripmart.operators.joins import broadcast_lookup
from tripmart.periods import VALID_PICKUP_PERIOD, Period

SILVER_VIEW = "silver_trips"

# Minimum valid value per measure. Totals may be slightly negative to allow for small refunds.
LOWER_BOUNDS = {"trip_distance": 0, "total_amount": -50, "tip_amount": 0}
_CLEAN_MEASURE_EXPRS = [
    f"if({name} >= {bound}, {name}, NULL) AS {name}_clean"
    for name, bound in LOWER_BOUNDS.items()
]

SILVER_COLUMNS = {
    **STAGED_COLUMNS,
    "trip_distance_clean": "double",
    "total_amount_clean": "double",
    "tip_amount_clean": "double",
    "trip_minutes": "bigint",
    "payment_type_desc": "string",
    "ratecode_desc": "string",
    "pu_borough": "string",
    "pu_zone": "string",
    "do_borough": "string",
    "do_zone": "string",
}


def clean_trips(
    staged: DataFrame, pickup_period: Period = VALID_PICKUP_PERIOD
) -> DataFrame:
    """Filter trips to ``pickup_period`` and add cleaned measures, with invalid values as null."""
    return staged.filter(pickup_period.contains()).selectExpr(
        "*", *_CLEAN_MEASURE_EXPRS
    )


def silver_sql(staged_table: str) -> str:
    """Return the silver SQL, with ``{name}`` placeholders for the zone and code lookup tables.

    Duplicate zone IDs or codes in a lookup fan out into duplicate trips.
    """
    return f"""
        SELECT trips.*, {", ".join(_CLEAN_MEASURE_EXPRS)},
            {minutes_between_sql("pickup_datetime", "dropoff_datetime")} AS trip_minutes,
            payment.description AS payment_type_desc, rate.description AS ratecode_desc,
            origin.borough AS pu_borough, origin.zone AS pu_zone,
            destination.borough AS do_borough, destination.zone AS do_zone
        FROM {staged_table} AS trips
        LEFT JOIN {{payment_type_lookup}} AS payment ON trips.payment_type = payment.payment_type
        LEFT JOIN {{ratecode_lookup}} AS rate ON trips.ratecode_id = rate.ratecode_id
        LEFT JOIN {{taxi_zones}} AS origin ON pu_location_id = origin.locationid
        LEFT JOIN {{taxi_zones}} AS destination ON do_location_id = destination.locationid
        WHERE {VALID_PICKUP_PERIOD.contains_sql()}
    """


def build_silver(
    staged: DataFrame,
    zones: DataFrame,
    lookups: Mapping[CodeSet, DataFrame] | None = None,
) -> DataFrame:
    """Clean and enrich staged trips (batch or streaming) using the given or built-in lookups."""
    spark = staged.sparkSession
    lookups = lookups or {codes: codes.lookup(spark) for codes in CODE_SETS}
    tables = {
        codes.lookup_table.name: broadcast_lookup(df) for codes, df in lookups.items()
    }
    return spark.sql(
        silver_sql("{staged}"),
        staged=staged,
        taxi_zones=broadcast_lookup(zones),
        **tables,
    )
