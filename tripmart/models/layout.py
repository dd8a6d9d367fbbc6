"""Data-skipping scans of the pickup-clustered fact table, and clustering quality metrics."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from tripmart.functions.times import month_key_from_date, timestamp_ntz_literal
from tripmart.models.fact import FCT_TRIPS, Star, derive_star, drop_helper_columns
from tripmart.models.parts import PARTITIONS_PER_MONTH
from tripmart.models.zones import DIM_ZONE
from tripmart.operators.joins import union_all
from tripmart.operators.running import running_totals
from tripmart.periods import VALID_PICKUP_PERIOD, Period
from tripmart.storage.warehouse import Warehouse

MAX_PUSHED_KEYS = 1000


def scan_pickups(
    clustered: DataFrame,
    period: Period,
    zone_keys: Collection[str] | DataFrame | None = None,
) -> DataFrame:
    """Read a period's trips using data skipping, optionally filtered by pickup zone.

    ``zone_keys`` is a collection of keys or a single-column DataFrame of keys.
    """
    first_date = period.start.date()
    last_date = period.last_instant.date()
    months = (month_key_from_date(first_date), month_key_from_date(last_date) + 1)
    trips = clustered.filter(
        col("pickup_part").between(
            months[0] * PARTITIONS_PER_MONTH, months[1] * PARTITIONS_PER_MONTH - 1
        )
        & col("pickup_date").between(first_date.isoformat(), last_date.isoformat())
        & period.contains()
    )
    return drop_helper_columns(
        trips if zone_keys is None else _filter_pickup_zones(trips, zone_keys)
    )


def read_clustered_star(warehouse: Warehouse, period: Period) -> Star:
    """Read the stored star schema for one reporting period, pruning files outside it."""
    return Star(
        scan_pickups(warehouse.read(FCT_TRIPS), period), warehouse.read(DIM_ZONE)
    )


def open_star(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    period: Period = VALID_PICKUP_PERIOD,
) -> Star:
    """Read a period of the star schema at ``target``, or derive a full one from the inputs."""
    if target and (warehouse := Warehouse(spark, target)).location(FCT_TRIPS):
        return read_clustered_star(warehouse, period)
    return derive_star(spark, data_dir)


def _filter_pickup_zones(
    trips: DataFrame, zone_keys: Collection[str] | DataFrame
) -> DataFrame:
    if isinstance(zone_keys, DataFrame):
        # Push a small key set down to the Parquet reader as a filter; semi-join a large one.
        keys = zone_keys.toDF("pu_zone_sk")
        key_rows = keys.take(MAX_PUSHED_KEYS + 1)
        if len(key_rows) > MAX_PUSHED_KEYS:
            return trips.join(keys, "pu_zone_sk", "left_semi")
        zone_keys = {row.pu_zone_sk for row in key_rows}
    return trips.filter(col("pu_zone_sk").isin(list(zone_keys)))


def compare_layouts(
    tables: Mapping[str, DataFrame], periods: Mapping[str, Period]
) -> DataFrame:
    """Report how much data a scan must read for each stored fact table and period.

    A file is touched if its pickup range overlaps the period. Its overlap depth is the number of
    files, including itself, whose range overlaps its own; a mean of 1 is perfect clustering.
    """
    files = union_all(
        _compute_file_ranges(table).withColumn("layout", lit(name))
        for name, table in tables.items()
    )
    period_overlaps = [
        struct(
            lit(name).alias("pickup_range"), _overlaps_period(period).alias("touched")
        )
        for name, period in periods.items()
    ]
    endpoints = _build_range_endpoints(files).select(
        "*", inline(array(*period_overlaps))
    )
    return endpoints.groupBy("layout", "pickup_range").agg(
        expr("sum(opens) AS files"),
        expr("sum(opens * file_bytes) AS bytes"),
        expr("sum(opens * row_count) AS row_count"),
        expr("sum(if(touched, opens, 0)) AS files_touched"),
        expr("sum(if(touched, opens, 0) * file_bytes) AS bytes_touched"),
        expr("sum(if(touched, opens, 0) * row_count) AS rows_touched"),
        expr(
            "1 + 2 * sum(opens * (open_ranges - 1)) / sum(opens) AS mean_overlap_depth"
        ),
    )


def _compute_file_ranges(table: DataFrame) -> DataFrame:
    by_file = table.groupBy(
        "_metadata.file_path", expr("_metadata.file_size AS file_bytes")
    )
    return by_file.agg(
        count("*").alias("row_count"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def _overlaps_period(period: Period) -> Column:
    starts_by_period_end = col("first_pickup") <= timestamp_ntz_literal(
        period.last_instant
    )
    return starts_by_period_end & (
        col("last_pickup") >= timestamp_ntz_literal(period.start)
    )


def _build_range_endpoints(files: DataFrame) -> DataFrame:
    """Return both endpoints of each file's range, with the number of open ranges at each.

    This sweep line counts each overlapping pair at the later range's start, avoiding a self-join.
    """
    events = files.selectExpr(
        "*",
        "stack(2, first_pickup, 1, 0, 1, last_pickup, 0, 1, -1) AS (at, opens, closes, step)",
    )
    return running_totals(
        events, ["layout"], ["at", "closes", "file_path"], {"open_ranges": "step"}
    )
