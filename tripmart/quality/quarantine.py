"""Quarantine staged trips that fail validation and record their rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, when

from tripmart.models.silver import LOWER_BOUNDS
from tripmart.models.staging import STAGED_COLUMNS
from tripmart.periods import VALID_PICKUP_PERIOD
from tripmart.quality.checks import Relationship
from tripmart.session import map_concurrently
from tripmart.storage.warehouse import Table, Warehouse

ACCEPTED_TRIPS = Table("accepted_trips", STAGED_COLUMNS)
QUARANTINED_TRIPS = Table("quarantined_trips", {**STAGED_COLUMNS, "reasons": "string"})


def is_below_bound(measure: str) -> Column:
    """Return whether a raw measure is below its lower bound, or null if the measure is null."""
    return col(measure) < LOWER_BOUNDS[measure]


def with_rejection_reasons(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``reasons``: the comma-separated names of failed rules, or an empty string if valid."""
    pickup_fk, dropoff_fk = (
        Relationship("staged", f"{end}_location_id", "zones", "locationid")
        for end in ("pu", "do")
    )
    rules = {
        "pickup": ~VALID_PICKUP_PERIOD.contains().eqNullSafe(True),
        "dropoff": isnull("dropoff_datetime"),
        "distance": is_below_bound("trip_distance"),
        "total": is_below_bound("total_amount"),
        "tip": is_below_bound("tip_amount"),
        "zone": pickup_fk.suspect() | dropoff_fk.suspect(),
    }
    reasons = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    joined = dropoff_fk.prepare(
        pickup_fk.prepare(staged, {"zones": zones}), {"zones": zones}
    )
    return joined.select(*staged.columns, reasons.alias("reasons"))


def quarantine_trips(warehouse: Warehouse, staged: DataFrame, zones: DataFrame) -> None:
    """Overwrite the accepted and quarantined tables, routing each staged row to exactly one."""
    validated = with_rejection_reasons(staged, zones)
    splits = {
        ACCEPTED_TRIPS: validated.filter("reasons = ''"),
        QUARANTINED_TRIPS: validated.filter("reasons <> ''"),
    }
    map_concurrently(
        warehouse.spark, lambda table: warehouse.replace(table, splits[table]), splits
    )
