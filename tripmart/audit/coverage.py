"""Human-readable CSV reports of source file availability and monthly load status."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
)

from tripmart.ingest.grid import BACKFILL, MonthGrid
from tripmart.ingest.manifest import MANIFEST_COLUMNS, build_manifest
from tripmart.operators.dedup import keep_latest
from tripmart.operators.upsert import upsert_cells, upsert_latest
from tripmart.quality.contracts import Contract, enforce_contract
from tripmart.schemas import MONTH_KEY
from tripmart.sources.csv_files import read_export, read_state
from tripmart.storage.exports import export_file

COVERAGE_FILE = "coverage_matrix.csv"
COVERAGE_COLUMNS = {
    name: sql_type for name, sql_type in MANIFEST_COLUMNS.items() if name != "notes"
}

STATUS_FILE = "load_status.csv"
STATUS_COLUMNS = {
    "year": "int",
    "month": "int",
    "service_type": "string",
    "has_parquet": "boolean",
    "load_status": "string",
    "row_count": "bigint",
    "notes": "string",
    "updated_at": "string",
}


def update_coverage_matrix(
    path: str,
    probes: DataFrame,
    grid: MonthGrid = BACKFILL,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert the latest probes for the grid's months into the matrix at ``path`` and return it.

    Values are merged per column, so a failed request does not erase a known status or size.
    ``existing_df`` defaults to the file's contents; a missing or unreadable file counts as empty.
    """
    spark = probes.sparkSession
    if existing_df is None:
        existing_df = read_state(spark, path, COVERAGE_COLUMNS)
    updates_df = build_manifest(probes, grid, strict=True).filter(
        isnotnull("checked_at")
    )
    merged_df = upsert_cells(
        existing_df.select(*COVERAGE_COLUMNS).distinct(), updates_df, MONTH_KEY
    )
    export_file(merged_df, path, order=MONTH_KEY)
    return read_export(spark, path, COVERAGE_COLUMNS)


def compute_load_statuses(
    manifest: DataFrame, row_counts: DataFrame, run_timestamp: datetime
) -> DataFrame:
    """Classify each month in the manifest as ``error``, ``missing``, ``ok`` or ``pending``."""
    status = (
        when(col("notes").startswith("error"), "error")
        .when(~col("has_parquet"), "missing")
        .when(col("row_count") > 0, "ok")
        .otherwise("pending")
    )
    return (
        manifest.join(row_counts, MONTH_KEY, "left")
        .fillna(0, "row_count")
        .withColumns(
            {
                "load_status": status,
                "updated_at": lit(f"{run_timestamp:%Y-%m-%dT%H:%M:%SZ}"),
            }
        )
        .selectExpr(*STATUS_COLUMNS)
    )


def update_status_sheet(
    path: str,
    manifest: DataFrame,
    row_counts: DataFrame,
    run_timestamp: datetime,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert the current load statuses into the sheet at ``path`` and return it.

    The latest row for each month is kept. If given, ``existing_df`` must have a ``line_no`` column.
    It defaults to the file's contents; a missing or unreadable file counts as empty. Existing rows
    are deduplicated by month, keeping the last line.
    """
    spark = manifest.sparkSession
    if manifest.isEmpty():
        raise ValueError("the manifest is empty, so no month has a status")
    if existing_df is None:
        csv_df = read_state(spark, path, STATUS_COLUMNS)
        existing_df = csv_df.withColumn("line_no", monotonically_increasing_id())
    deduped_df = keep_latest(existing_df, MONTH_KEY, ["line_no"]).selectExpr(
        *STATUS_COLUMNS
    )
    merged_df = upsert_latest(
        deduped_df,
        compute_load_statuses(manifest, row_counts, run_timestamp),
        MONTH_KEY,
        "updated_at",
    )
    export_file(merged_df, path, order=MONTH_KEY)
    status_df = read_export(spark, path, STATUS_COLUMNS)
    enforce_contract("status sheet", status_df, Contract(STATUS_COLUMNS))
    return status_df


def find_coverage_gaps(audit: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each range of consecutive missing months and how many are available to load."""
    missing_df = audit.filter("status = 'MISSING'").join(manifest, MONTH_KEY, "left")
    # Gaps and islands: month index minus row number is constant across consecutive months.
    row_number = F.row_number().over(
        Window.partitionBy("service_type").orderBy("year", "month")
    )
    month_start = expr("make_date(year, month, 1)")
    return (
        missing_df.withColumn("stretch", expr("year * 12 + month") - row_number)
        .groupBy("service_type", "stretch")
        .agg(
            F.min(month_start).alias("first_month"),
            F.max(month_start).alias("last_month"),
            count("*").alias("months"),
            count_if("has_parquet").alias("available_months"),
        )
        .drop("stretch")
    )
