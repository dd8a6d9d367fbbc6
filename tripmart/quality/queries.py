"""Predefined data quality queries."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models.fact import FACT_COLUMNS, normalize_for_dedup
from tripmart.models.silver import build_silver, clean_trips
from tripmart.models.staging import stage_all
from tripmart.models.zones import build_dim_zone
from tripmart.operators.impute import impute_medians
from tripmart.operators.joins import union_all
from tripmart.quality.billing import (
    CHARGE_COLUMNS,
    match_refunds,
    count_total_mismatches,
)
from tripmart.quality.copies import count_conflicting_duplicates, find_duplicate_trips
from tripmart.quality.profiles import (
    discard_rates,
    missing_values_by_month,
    profile_columns,
)
from tripmart.quality.quarantine import QUARANTINED_TRIPS, quarantine_trips
from tripmart.schemas import MONTH_KEY, SERVICES, YELLOW
from tripmart.sources.inputs import Inputs
from tripmart.storage.warehouse import Warehouse

# Columns needed to trace a trip back to its row in the source file.
_TRACE_COLUMNS = [
    *MONTH_KEY,
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
]


def _load_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_all(Inputs(spark, data_dir).bronze())


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_silver(_load_staged(spark, data_dir), Inputs(spark, data_dir).zones())


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips in bronze and count the loads and files that each one spans."""
    return find_duplicate_trips(_load_staged(spark, data_dir))


def copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicting duplicates and sum the tip amount that depends on which row is kept."""
    dim_zone = build_dim_zone(Inputs(spark, data_dir).zones())
    return count_conflicting_duplicates(
        normalize_for_dedup(clean_trips(_load_staged(spark, data_dir)), dim_zone)
    )


def discard_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of trips with invalid distance or total, per month and service."""
    return discard_rates(_load_silver(spark, data_dir))


def quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null rates for each monthly load, with a pass, warn or error status."""
    return missing_values_by_month(_load_silver(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric trip columns per service and year to detect drift and outliers."""
    columns = ["passenger_count", "trip_distance", "total_amount", *CHARGE_COLUMNS]
    return profile_columns(
        _load_staged(spark, data_dir), ["service_type", "year"], columns
    )


def trip_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split staged trips into accepted and quarantined tables and return the quarantined rows."""
    warehouse = Warehouse(spark, target)
    quarantine_trips(
        warehouse, _load_staged(spark, data_dir), Inputs(spark, data_dir).zones()
    )
    measures = ["trip_distance", "total_amount", "tip_amount"]
    return warehouse.read(QUARANTINED_TRIPS).select(
        *_TRACE_COLUMNS, *measures, "run_id", "reasons"
    )


def fare_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips whose total differs from the sum of their charges, by vendor and year."""
    return count_total_mismatches(_load_staged(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to their original charges and report unmatched refunds."""
    return match_refunds(_load_staged(spark, data_dir))
