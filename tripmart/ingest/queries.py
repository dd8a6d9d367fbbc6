"""Predefined ingestion queries. They write under ``target`` and never modify their inputs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmart.ingest.bronze import (
    BronzeLoader,
    LoadResult,
    get_available_files,
    import_bronze,
    read_bronze,
    require_loaded,
)
from tripmart.ingest.code_maps import code_map_file, load_code_maps
from tripmart.ingest.grid import BACKFILL, MonthGrid
from tripmart.ingest.manifest import build_manifest
from tripmart.models.codes import CODE_SETS, count_lookup_usage, extend_lookups
from tripmart.models.staging import stage_all
from tripmart.operators.conform import conform, count_cast_failures
from tripmart.operators.joins import union_all
from tripmart.periods import RUN_TIMESTAMP
from tripmart.schemas import GREEN, MONTH_KEY, SERVICES, YELLOW, Service
from tripmart.session import run_concurrently
from tripmart.sources.inputs import Inputs
from tripmart.storage.warehouse import Warehouse

ZONE_LOOKUP_FILES = ("zones_a.csv", "zones_b.csv", "zones_c.csv")


def reload_bronze(
    inputs: Inputs, warehouse: Warehouse, num_runs: int = 1
) -> list[LoadResult]:
    """Copy the input bronze trips into the warehouse, then overwrite months with landed files."""
    import_bronze(warehouse, inputs.bronze())
    return load_landed_files(inputs, warehouse, num_runs)


def load_landed_files(
    inputs: Inputs, warehouse: Warehouse, num_runs: int = 1
) -> list[LoadResult]:
    """Load the landed files that the probes report as available, raising if any is unreadable."""
    landing, urls = run_concurrently(
        inputs.spark,
        inputs.unpack_landing,
        lambda: get_available_files(build_manifest(inputs.probes())),
    )
    loader = BronzeLoader(warehouse, landing, RUN_TIMESTAMP)
    return [
        result for _ in range(num_runs) for result in require_loaded(loader.load(urls))
    ]


def extract_zone_lookup_files(inputs: Inputs) -> list[str]:
    """Extract the zone lookup CSVs and return their paths in priority order. Some may not exist."""
    folder = inputs.unpack_csv(ZONE_LOOKUP_FILES)
    return [f"{folder}/{name}" for name in ZONE_LOOKUP_FILES]


def source_manifest(
    spark: SparkSession, data_dir: str, grid: MonthGrid = BACKFILL
) -> DataFrame:
    """Return the availability and URL of the published trip file for each service and month."""
    return build_manifest(Inputs(spark, data_dir).probes(), grid)


def bronze_backfill_yellow(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Load the available yellow files into bronze and return the table."""
    return _backfill(Inputs(spark, data_dir), Warehouse(spark, target), YELLOW, years)


def bronze_backfill_green(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Load the available green files (with string timestamps) into bronze and return the table."""
    return _backfill(Inputs(spark, data_dir), Warehouse(spark, target), GREEN, years)


def _backfill(
    inputs: Inputs,
    warehouse: Warehouse,
    service: Service,
    years: Collection[int] | None,
) -> DataFrame:
    landing, urls = run_concurrently(
        inputs.spark,
        lambda: inputs.unpack_landing([service]),
        lambda: get_available_files(build_manifest(inputs.probes()), years),
    )
    require_loaded(
        BronzeLoader(warehouse, landing, RUN_TIMESTAMP).load(urls, [service])
    )
    return read_bronze(warehouse, [service])[service]


def conformance_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that a load would lose to cast failures, per file and column."""

    def count_losses(service: Service) -> DataFrame:
        raw_trips = Inputs(spark, data_dir).landing(service)
        counts = count_cast_failures(raw_trips, service.data_columns, ["file_name"])
        return counts.select(lit(service.name).alias("service_type"), "*")

    return union_all(map(count_losses, SERVICES)).filter("lost_values > 0")


def seed_code_maps(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the payment and rate code maps from CSV into typed tables."""
    folder = Inputs(spark, data_dir).unpack_csv(map(code_map_file, CODE_SETS))
    return load_code_maps(Warehouse(spark, target), folder)


def dedup_lookup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extend the built-in lookups with the code maps and count the trips matching each code."""
    lookups = extend_lookups(seed_code_maps(spark, data_dir, target))
    return count_lookup_usage(lookups, stage_all(Inputs(spark, data_dir).bronze()))
