"""Predefined audit queries. Any output tables or CSV files are written under ``target``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tripmart.audit.coverage import (
    COVERAGE_COLUMNS,
    COVERAGE_FILE,
    STATUS_COLUMNS,
    STATUS_FILE,
    find_coverage_gaps,
    update_coverage_matrix,
    update_status_sheet,
)
from tripmart.audit.lineage import (
    count_fact_trips,
    measure_completeness,
    measure_lateness,
    reconcile_layers,
    trace_load_runs,
)
from tripmart.ingest.bronze import read_bronze
from tripmart.ingest.grid import BACKFILL, MonthGrid
from tripmart.ingest.manifest import build_manifest
from tripmart.ingest.queries import reload_bronze
from tripmart.models.fact import derive_star
from tripmart.models.staging import stage_all
from tripmart.periods import RUN_TIMESTAMP
from tripmart.schemas import MONTH_KEY, YELLOW
from tripmart.session import run_concurrently
from tripmart.sources.inputs import Inputs
from tripmart.storage.warehouse import Warehouse

RECHECKED_MONTHS = MonthGrid.of(years=range(2019, 2026))


def gold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated trips per service and file month."""
    return count_fact_trips(derive_star(spark, data_dir).fact).orderBy(*MONTH_KEY)


def coverage_matrix_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    grid: MonthGrid = RECHECKED_MONTHS,
) -> DataFrame:
    """Upsert the latest probes for ``grid`` into the stored coverage matrix, merging per column."""
    inputs = Inputs(spark, data_dir)
    existing_df = inputs.table_or_empty("stored_coverage", COVERAGE_COLUMNS)
    path = Warehouse(spark, target).export_path(COVERAGE_FILE)
    return update_coverage_matrix(path, inputs.probes(), grid, existing_df)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts between bronze and the fact table."""
    inputs = Inputs(spark, data_dir)
    return reconcile_layers(inputs.bronze(), derive_star(spark, data_dir).fact)


def load_run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the load runs for each month and identify months with rows from multiple runs."""
    return trace_load_runs(stage_all(Inputs(spark, data_dir).bronze()))


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty and low-volume days per file to detect partially loaded months."""
    return measure_completeness(stage_all(Inputs(spark, data_dir).bronze()))


def catchup_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty and low-volume days in a yellow taxi catch-up load before it is accepted."""
    catchup_df = Inputs(spark, data_dir).table("yellow_catchup", YELLOW.bronze_columns)
    return measure_completeness(stage_all({YELLOW: catchup_df}))


def late_trips_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's trips by the lag, in months, from pickup month to file month."""
    return measure_lateness(stage_all(Inputs(spark, data_dir).bronze()))
