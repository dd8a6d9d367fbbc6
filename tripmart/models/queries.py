"""Predefined model queries. Queries that write tables store them under ``target``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnotnull

from tripmart.models.codes import PAYMENT, RATE, CodeSet, count_code_usage
from tripmart.models.fact import FCT_TRIPS, derive_star, build_portable_keys
from tripmart.models.layout import compare_layouts, scan_pickups
from tripmart.models.silver import SILVER_VIEW, build_silver
from tripmart.models.staging import stage, stage_all, staged_view_name
from tripmart.models.zones import DIM_ZONE, build_dim_zone
from tripmart.operators.joins import union_all
from tripmart.periods import WHOLE_YEAR, Period
from tripmart.sources.inputs import Inputs
from tripmart.storage.scratch import materialize
from tripmart.storage.warehouse import Warehouse


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow and green trips in a common schema and register a temp view per service."""
    staged_dfs = []
    for service, trips in Inputs(spark, data_dir).bronze().items():
        staged_dfs.append(stage(trips, service))
        staged_dfs[-1].createOrReplaceTempView(staged_view_name(service))
    return union_all(staged_dfs)


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, enriched trips for both services and register the ``silver_trips`` view."""
    inputs = Inputs(spark, data_dir)
    silver = build_silver(stage_all(inputs.bronze()), inputs.zones())
    silver.createOrReplaceTempView(SILVER_VIEW)
    return silver


def dim_zone(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the zone dimension table."""
    warehouse = Warehouse(spark, target)
    warehouse.replace(DIM_ZONE, build_dim_zone(Inputs(spark, data_dir).zones()))
    return warehouse.read(DIM_ZONE)


def dim_payment_type(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the payment lookup and dimension tables and return the trip count per code."""
    return _build_code_dimension(
        Inputs(spark, data_dir), Warehouse(spark, target), PAYMENT
    )


def dim_ratecode(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the rate-code lookup and dimension tables and return the trip count per code."""
    return _build_code_dimension(
        Inputs(spark, data_dir), Warehouse(spark, target), RATE
    )


def _build_code_dimension(
    inputs: Inputs, warehouse: Warehouse, codes: CodeSet
) -> DataFrame:
    warehouse.replace(codes.lookup_table, codes.lookup(warehouse.spark))
    warehouse.replace(
        codes.dimension_table, codes.dimension(warehouse.read(codes.lookup_table))
    )
    return count_code_usage(
        warehouse.read(codes.dimension_table), stage_all(inputs.bronze()), codes
    )


def fct_trips(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the trip fact table. A failed build leaves the existing table in place."""
    return derive_star(spark, data_dir).store(Warehouse(spark, target)).fact


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's business key and a hash of it that other engines can reproduce."""
    return build_portable_keys(derive_star(spark, data_dir).fact)


def clustered_write(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and read back the fact table, which is always clustered by pickup time and zone."""
    return fct_trips(spark, data_dir, target)


def pickup_range_scan(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: Period = WHOLE_YEAR,
) -> DataFrame:
    """Read trips picked up during ``period`` from the clustered fact table."""
    return scan_pickups(_get_or_create_clustered_fact(spark, data_dir, target), period)


def pickup_zone_scan(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: Period = WHOLE_YEAR,
    service_zone: str = "Airfield",
) -> DataFrame:
    """Read trips picked up in ``service_zone`` during ``period`` from the clustered fact table."""
    zones = Inputs(spark, data_dir).zones().filter(col("service_zone") == service_zone)
    zone_keys = build_dim_zone(zones.filter(isnotnull("locationid"))).select("zone_sk")
    return scan_pickups(
        _get_or_create_clustered_fact(spark, data_dir, target), period, zone_keys
    )


def monthly_trips_scan(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: Period = WHOLE_YEAR,
) -> DataFrame:
    """Count pickups during ``period`` in the clustered fact table by file month and service."""
    trips = pickup_range_scan(spark, data_dir, target, period)
    return trips.groupBy("year", "month", "service_type").agg(count("*").alias("trips"))


def _get_or_create_clustered_fact(
    spark: SparkSession, data_dir: str, target: str | None
) -> DataFrame:
    """Read the clustered fact table under ``target``, building it first if it does not exist."""
    warehouse = Warehouse(spark, target)
    if not warehouse.location(FCT_TRIPS):
        derive_star(spark, data_dir).store(warehouse)
    return warehouse.read(FCT_TRIPS)


def write_both_layouts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Write the clustered fact table and an unclustered scratch copy in its original row order."""
    star = derive_star(spark, data_dir)
    unclustered = materialize(star.fact, FCT_TRIPS.compression)
    star.store(warehouse)
    return {"unclustered": unclustered, "clustered": warehouse.read(FCT_TRIPS)}


def layout_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write both fact table layouts and compare the data read by one-year and one-month scans."""
    tables = write_both_layouts(spark, data_dir, Warehouse(spark, target))
    periods = {"2019": WHOLE_YEAR, "2019-03": Period.of_month(2019, 3)}
    return compare_layouts(tables, periods).orderBy("pickup_range", desc("layout"))
