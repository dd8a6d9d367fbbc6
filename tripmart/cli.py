"""Load, build, test and report on a trip warehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row

from tripmart.audit.coverage import (
    COVERAGE_FILE,
    STATUS_FILE,
    update_coverage_matrix,
    update_status_sheet,
)
from tripmart.audit.loads import count_bronze
from tripmart.ingest.bronze import bronze_table, read_bronze
from tripmart.ingest.grid import ALL_MONTHS, BACKFILL_YEARS, MonthGrid
from tripmart.ingest.manifest import build_manifest
from tripmart.models.layout import read_clustered_star
from tripmart.models.zones import DIM_ZONE
from tripmart.periods import WHOLE_YEAR, Period
from tripmart.plans.build import MODELS, build_models
from tripmart.plans.incremental import PARTS_PER_JOB, all_parts, rebuild_parts
from tripmart.plans.refresh import (
    RefreshReport,
    check_warehouse,
    refresh_warehouse,
    update_warehouse,
)
from tripmart.reports.export import export_reports
from tripmart.schemas import SERVICES
from tripmart.session import build_session, tune_shuffle_partitions
from tripmart.sources.landing import LandingFolder
from tripmart.storage import compaction
from tripmart.storage.warehouse import Warehouse

Command = Callable[[Warehouse, argparse.Namespace], bool]


def refresh(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Load landed files and the zone list, then audit, build and test. Fails on a bad file."""
    landing = LandingFolder(warehouse.spark, options.landing)
    probes = _read_probes(warehouse, options)
    outcome = refresh_warehouse(
        warehouse,
        landing,
        options.zones,
        _utc_now(),
        _build_grid(options),
        probes,
        options.resume,
    )
    return _print_outcome(outcome)


def update(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Reload some months and merge them into the fact. Fails on a bad file."""
    landing = LandingFolder(warehouse.spark, options.landing)
    probes = _read_probes(warehouse, options)
    return _print_outcome(
        update_warehouse(warehouse, landing, _utc_now(), _build_grid(options), probes)
    )


def coverage(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Bring the coverage matrix and the status sheet up to date with the probes and with bronze."""
    probes = _read_probes(warehouse, options)
    grid = _build_grid(options)
    update_coverage_matrix(warehouse.export_path(COVERAGE_FILE), probes, grid)
    manifest = build_manifest(probes, grid)
    counts = count_bronze(read_bronze(warehouse))
    sheet = update_status_sheet(
        warehouse.export_path(STATUS_FILE), manifest, counts, _utc_now()
    )
    sheet.groupBy("service_type", "load_status").count().show()
    return True


def build(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Rebuild all models, or the selected ones, from the stored bronze tables."""
    print("built", ", ".join(build_models(warehouse, options.select)))
    return True


def check(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Run the declared tests of all models, or of the selected ones. Fails if any test errs."""
    results = check_warehouse(warehouse, options.select)
    _print_checks(results)
    return all(result.status != "error" for result in results)


def rebuild(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Rebuild the fact of a long history in slices, rewriting the partitions that differ."""
    parts = [] if options.resume else all_parts(warehouse)
    changed = rebuild_parts(
        warehouse, parts, warehouse.read(DIM_ZONE), options.parts_per_job
    )
    print("rewrote", len(changed), "partitions")
    return True


def compact(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Merge the small files of the bronze months that have several."""
    for table in map(bronze_table, SERVICES):
        months = compaction.compact(
            warehouse, table, options.small_mib << 20, ["pickup_month"]
        )
        print("compacted", len(months), "months of", table.name)
    return True


def report(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Export the standard reports from the stored star schema as CSV files."""
    period = Period.of_year(options.year) if options.year else None
    star = read_clustered_star(warehouse, period or WHOLE_YEAR)
    folder = options.output or warehouse.export_path("reports")
    export_reports(star, folder, period).drop("header").show(truncate=False)
    return True


def outdated(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """List the folders of superseded table versions, for a retention job; nothing is removed."""
    for folder in warehouse.outdated_locations():
        print(folder)
    return True


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def _build_grid(options: argparse.Namespace) -> MonthGrid:
    return MonthGrid.of(options.services, options.years, options.months)


def _read_probes(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame | None:
    return warehouse.spark.read.parquet(options.probes) if options.probes else None


def _estimate_trip_bytes(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """The size of bronze and of the files that the command may add to it."""
    bronze = [warehouse.location(bronze_table(service)) for service in SERVICES]
    folders = filter(None, [*bronze, vars(options).get("landing")])
    return sum(
        warehouse.files.size(path) for path in folders if warehouse.files.exists(path)
    )


def _print_outcome(outcome: RefreshReport) -> bool:
    for load in outcome.loads:
        print(load.month.file_name, load.outcome, load.error or "")
    _print_checks(outcome.checks)
    return not outcome.failed_loads


def _print_checks(results: Sequence[Row]) -> None:
    for model, column, name, failures, status in results:
        print(f"{status:5} {model}.{column} {name}: {failures} failures")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__)
    parser.add_argument("--warehouse", required=True, help="root folder of the tables")
    parser.add_argument("--database", help="their database in the catalog")
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for command in (
        refresh,
        update,
        coverage,
        build,
        check,
        rebuild,
        compact,
        report,
        outdated,
    ):
        commands[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__
        )
        commands[command].set_defaults(command=command)

    def option(name: str, *of: Command, **settings) -> None:
        for command in of:
            commands[command].add_argument(name, **settings)

    monthly = (refresh, update, coverage)
    option(
        "--services",
        *monthly,
        nargs="+",
        default=(),
        choices=[s.name for s in SERVICES],
    )
    option("--years", *monthly, nargs="+", type=int, default=BACKFILL_YEARS)
    option("--months", *monthly, nargs="+", type=int, default=ALL_MONTHS)
    option(
        "--landing",
        refresh,
        update,
        required=True,
        help="folder of the monthly Parquet files",
    )
    option(
        "--probes",
        refresh,
        update,
        help="load only what this log of requests calls available",
    )
    option(
        "--probes",
        coverage,
        required=True,
        help="log of availability requests, as Parquet",
    )
    option(
        "--zones", refresh, required=True, nargs="+", help="zone lists to try, in order"
    )
    option(
        "--resume", refresh, rebuild, action="store_true", help="skip what is finished"
    )
    option(
        "--parts-per-job",
        rebuild,
        type=int,
        default=PARTS_PER_JOB,
        help="days per shuffle",
    )
    option(
        "--small-mib",
        compact,
        type=int,
        default=64,
        help="size under which a file is small",
    )
    option(
        "--select", build, check, nargs="+", choices=[model.name for model in MODELS]
    )
    option("--year", report, type=int, help="pickup year to report on, instead of 2019")
    option("--output", report, help="folder for the CSV files")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    warehouse = Warehouse(build_session(), options.warehouse, options.database)
    tune_shuffle_partitions(warehouse.spark, _estimate_trip_bytes(warehouse, options))
    return 0 if options.command(warehouse, options) else 1
