"""Builders for small test datasets."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripmart.models.fact import Star, build_fact
from tripmart.models.silver import clean_trips
from tripmart.models.staging import stage
from tripmart.models.zones import build_dim_zone
from tripmart.schemas import GREEN, YELLOW, ZONE_COLUMNS
from tripmart.sources.literals import literal_table
from tripmart.storage.warehouse import Table, Warehouse

ZONES = [
    (1, "North", "Alder", "Core"),
    (2, "North", "Birch", "Core"),
    (3, "South", "Cedar", "Outer"),
]
ZONES_WITH_INVALID_IDS = [
    *ZONES,
    (1, "West", "Aspen", "Core"),
    (None, "Nowhere", "No id", None),
]


def table(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from rows and a schema string of the form ``name type, name type``."""
    return literal_table(
        spark, dict(column.split() for column in schema.split(", ")), rows
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is None, v) for v in row])


def make_trip(
    pickup: str | None = "2019-03-05 10:00:00", minutes: float = 10, **overrides
) -> dict:
    """Build a default yellow bronze row for the pickup month, with optional column overrides."""
    pickup_ts = datetime.fromisoformat(pickup) if pickup else None
    return {
        "vendorid": 1,
        YELLOW.pickup: pickup_ts,
        YELLOW.dropoff: pickup_ts and pickup_ts + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "tip_amount": 1.0,
        "total_amount": 10.0,
        "run_id": "run-1",
        "ingest_ts": "2025-09-01 00:00:00",
        "year": pickup_ts.year if pickup_ts else 2019,
        "month": pickup_ts.month if pickup_ts else 3,
        "service_type": "yellow",
        **overrides,
    }


def bronze(spark: SparkSession, *trips: dict) -> DataFrame:
    columns = YELLOW.bronze_columns
    return literal_table(
        spark, columns, [[row.get(name) for name in columns] for row in trips]
    )


def make_green_bronze(spark: SparkSession, *trips: dict) -> DataFrame:
    """Build a green bronze DataFrame from yellow trip records."""
    column_mapping = {GREEN.pickup: YELLOW.pickup, GREEN.dropoff: YELLOW.dropoff}
    columns = GREEN.bronze_columns
    rows = ({**row, "service_type": "green"} for row in trips)
    return literal_table(
        spark,
        columns,
        [[r.get(column_mapping.get(c, c)) for c in columns] for r in rows],
    )


def list_table_files(warehouse: Warehouse, table_def: Table) -> set[tuple[int, str]]:
    """Return the partition value and file name of each of a table's data files."""
    paths = map(Path, warehouse.read(table_def).inputFiles())
    return {(int(path.parent.name.partition("=")[2]), path.name) for path in paths}


def zones(spark: SparkSession, rows: list[tuple] = ZONES) -> DataFrame:
    return literal_table(spark, ZONE_COLUMNS, rows)


def cleaned(spark: SparkSession, *trips: dict) -> DataFrame:
    return clean_trips(stage(bronze(spark, *trips), YELLOW))


def make_star_schema(
    spark: SparkSession, *trips: dict, zone_rows: list[tuple] = ZONES
) -> Star:
    dim_zone = build_dim_zone(zones(spark, zone_rows))
    return Star(build_fact(cleaned(spark, *trips), dim_zone), dim_zone)


def write_monthly_file(output_dir: Path, month: str, *trips: dict) -> Path:
    """Write trips to the yellow Parquet file for a month such as ``2019-03``."""
    output_dir.mkdir(exist_ok=True)
    path = output_dir / f"yellow_tripdata_{month}.parquet"
    arrow_table = pa.Table.from_pylist([*trips, make_trip()]).slice(0, len(trips))
    pq.write_table(
        arrow_table.select(
            [c for c in arrow_table.column_names if c in YELLOW.data_columns]
        ),
        path,
    )
    return path
