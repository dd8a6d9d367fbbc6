"""Staging layer: bronze trips from both services mapped to a common typed schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tripmart.functions.amounts import finite_or_null_sql
from tripmart.functions.times import parse_utc_sql
from tripmart.operators.joins import union_all
from tripmart.schemas import Service

STAGED_COLUMNS = {
    "vendor_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecode_id": "int",
    "store_and_fwd_flag": "string",
    "pu_location_id": "bigint",
    "do_location_id": "bigint",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
    "trip_type": "int",
    "service_type": "string",
    "year": "int",
    "month": "int",
    "run_id": "string",
    "ingest_ts": "timestamp",
    "source_url": "string",
}

# Columns that identify a ride, regardless of the amount charged.
RIDE_COLUMNS = [
    "service_type",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
]

# Business key. Trips have no ID, so records that match on these columns are duplicates.
TRIP_COLUMNS = [
    *RIDE_COLUMNS,
    "payment_type",
    "ratecode_id",
    "trip_distance",
    "total_amount",
]

_HAS_FILE_MONTH = "year IS NOT NULL AND month IS NOT NULL"


def get_bronze_column_mapping(service: Service) -> dict[str, str]:
    """Map each staged column that the service provides to its bronze column name."""
    return {
        **{name: name for name in service.bronze_columns if name in STAGED_COLUMNS},
        "vendor_id": "vendorid",
        "pickup_datetime": service.pickup,
        "dropoff_datetime": service.dropoff,
        "ratecode_id": "ratecodeid",
        "pu_location_id": "pulocationid",
        "do_location_id": "dolocationid",
    }


def rename_bronze(trips: DataFrame, service: Service) -> DataFrame:
    """Map a service's bronze rows to the staging schema without filtering them.

    ``service_type`` is set from ``service``, overriding the row's own value. Columns specific to
    the other service, non-finite numbers and unparseable ingestion timestamps become null.
    """
    return trips.selectExpr(*_build_staging_exprs(service))


def _build_staging_exprs(service: Service) -> list[str]:
    source_cols = get_bronze_column_mapping(service)

    def build_expr(name: str, sql_type: str) -> str:
        if name == "service_type":
            return f"'{service.name}'"
        if name not in source_cols:
            return f"cast(NULL AS {sql_type})"
        if name == "ingest_ts":
            return parse_utc_sql(name)
        return finite_or_null_sql(name) if sql_type == "double" else source_cols[name]

    return [
        f"{build_expr(name, sql_type)} AS {name}"
        for name, sql_type in STAGED_COLUMNS.items()
    ]


def stage(trips: DataFrame, service: Service) -> DataFrame:
    """Stage one service's bronze rows, dropping those with a null file year or month."""
    return rename_bronze(trips.filter(_HAS_FILE_MONTH), service)


def stage_sql(table: str, service: Service) -> str:
    """Return the SQL equivalent of `stage` for use in a view definition."""
    return f"SELECT {', '.join(_build_staging_exprs(service))} FROM {table} WHERE {_HAS_FILE_MONTH}"


def stage_all(bronze: Mapping[Service, DataFrame]) -> DataFrame:
    """Stage and union trips from all services (batch or streaming), keeping duplicates."""
    return union_all(stage(trips, service) for service, trips in bronze.items())


def staged_view_name(service: Service) -> str:
    return f"stg_{service.name}"
