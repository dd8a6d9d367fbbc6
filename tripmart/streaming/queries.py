"""Predefined queries that replay the input tables through the streaming jobs, with a restart."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from tripmart.ingest.bronze import read_bronze
from tripmart.models.fact import SURVIVOR_ORDER, drop_helper_columns
from tripmart.models.staging import (
    RIDE_COLUMNS,
    STAGED_COLUMNS,
    TRIP_COLUMNS,
    get_bronze_column_mapping,
)
from tripmart.models.zones import build_dim_zone
from tripmart.periods import RUN_TIMESTAMP
from tripmart.schemas import GREEN, SERVICES, YELLOW, Service
from tripmart.sources.inputs import Inputs
from tripmart.storage.warehouse import Warehouse
from tripmart.streaming.appends import STREAMED_SILVER, append_silver, ingest_bronze
from tripmart.streaming.replay import ReplaySource, replay
from tripmart.streaming.upserts import (
    HOURLY_DEMAND,
    STREAMED_FACT,
    audit_arrivals,
    count_hourly_demand,
    upsert_fact,
)

# Streams require an explicit schema. These landing column types differ from those in bronze.
_LANDED_TYPES = {
    YELLOW: dict.fromkeys(["passenger_count", "ratecodeid"], "double"),
    GREEN: {
        **dict.fromkeys(
            ["passenger_count", "ratecodeid", "payment_type", "trip_type"], "double"
        ),
        **dict.fromkeys([GREEN.pickup, GREEN.dropoff], "string"),
    },
}


def stream_silver_trips(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean and enrich streaming bronze trips, and return the silver table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, target)
    job_factory = partial(append_silver, zones=inputs.zones())
    replay(
        warehouse, "silver", _get_bronze_sources(inputs, STAGED_COLUMNS), job_factory
    )
    return warehouse.read(STREAMED_SILVER)


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert streaming bronze trips into the fact table and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, target)
    job_factory = partial(upsert_fact, dim_zone=build_dim_zone(inputs.zones()))
    replay(
        warehouse,
        "fact",
        _get_bronze_sources(inputs, [*TRIP_COLUMNS, *SURVIVOR_ORDER]),
        job_factory,
    )
    return drop_helper_columns(warehouse.read(STREAMED_FACT))


def stream_hourly_zone_demand(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate trip streams into hourly pickup counts per zone and return the counts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, target)
    sources = _get_bronze_sources(inputs, [*RIDE_COLUMNS, "year", "month"])
    replay(warehouse, "demand", sources, count_hourly_demand)
    return warehouse.read(HOURLY_DEMAND).drop(HOURLY_DEMAND.partition_by)


def _get_landing_sources(inputs: Inputs) -> dict[Service, ReplaySource]:
    return {
        service: ReplaySource(
            inputs.path(f"{service.name}_landing"),
            {"file_name": "string", **service.data_columns, **_LANDED_TYPES[service]},
        )
        for service in SERVICES
    }


def _get_bronze_sources(
    inputs: Inputs, staged_columns: Collection[str]
) -> dict[Service, ReplaySource]:
    return {
        service: ReplaySource(
            inputs.path(f"{service.name}_trips"),
            service.bronze_columns,
            [
                source
                for name, source in get_bronze_column_mapping(service).items()
                if name in staged_columns
            ],
        )
        for service in SERVICES
    }
