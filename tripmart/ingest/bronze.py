"""Load monthly files into the bronze tables, overwriting one partition per month.

A bronze table has two helper columns. It is partitioned by ``file_month``, so each month can be
overwritten independently. Its files are sorted by ``pickup_month``, so a query that filters on a
few pickup months skips nearly all pages of the other files.
"""

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tripmart.functions.times import month_key
from tripmart.ingest.grid import FileMonth
from tripmart.operators.joins import broadcast_lookup
from tripmart.operators.spread import ROWS_PER_TASK, rebalance_by
from tripmart.schemas import LINEAGE_COLUMNS, MONTH_KEY, SERVICES, Service
from tripmart.session import map_concurrently, small_scans
from tripmart.sources.errors import UnreadableFileError, reading
from tripmart.sources.landing import LandedFile, LandingFolder
from tripmart.sources.literals import literal_table
from tripmart.storage.warehouse import HIGH_COMPRESSION_CODEC, Table, Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

# Partition for rows with an invalid year or month, or a service type that does not match the
# table. Loads never overwrite it.
UNLABELLED_PARTITION = 0

# Prefix of the marker file written to a partition directory after the month is committed. The
# suffix is the source file's signature. Overwriting the partition removes the marker.
LOADED_MARKER = "_LOADED"


@dataclass(frozen=True)
class LoadResult:
    """The outcome of loading one monthly file."""

    month: FileMonth
    outcome: str
    run_id: str | None = None
    rows: int | None = None
    error: str | None = None


def get_loaded_months(results: Iterable[LoadResult]) -> list[FileMonth]:
    return [result.month for result in results if result.outcome == LOADED]


def require_loaded(results: Sequence[LoadResult]) -> Sequence[LoadResult]:
    """Raise if any file failed to load, for callers that have no other way to report failures."""
    failed_files = [
        result.month.file_name for result in results if result.outcome == FAILED
    ]
    if failed_files:
        raise UnreadableFileError(f"could not load {', '.join(failed_files)}")
    return results


def format_ingest_ts(timestamp: datetime) -> str:
    """Format a UTC timestamp as the string stored in the bronze ``ingest_ts`` column."""
    return f"{timestamp:%Y-%m-%d %H:%M:%S}"


def bronze_table(service: Service) -> Table:
    columns = {**service.bronze_columns, "pickup_month": "int", "file_month": "int"}
    return Table(f"{service.name}_trips", columns, "file_month", HIGH_COMPRESSION_CODEC)


def read_bronze(
    warehouse: Warehouse, services: Iterable[Service] = SERVICES
) -> dict[Service, DataFrame]:
    """Read each service's bronze table, dropping the helper columns."""
    return {
        service: warehouse.read(bronze_table(service)).drop(
            "pickup_month", "file_month"
        )
        for service in services
    }


def with_helper_columns(trips: DataFrame, service: Service) -> DataFrame:
    return trips.withColumns(
        {"pickup_month": month_key(service.pickup), "file_month": _file_month(service)}
    )


def _file_month(service: Service) -> Column:
    has_valid_key = f"service_type = '{service.name}' AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12"
    return expr(f"if({has_valid_key}, year * 100 + month, {UNLABELLED_PARTITION})")


def sort_for_storage(trips: DataFrame) -> DataFrame:
    return trips.sortWithinPartitions("file_month", "pickup_month")


def repartition_for_storage(trips: DataFrame, service: Service) -> DataFrame:
    """Repartition and sort a multi-month scan so each month has few files of bounded size."""
    # Even a small table spans about a hundred months, so there are as many files to write.
    rebalanced = rebalance_by(
        with_helper_columns(trips, service), "file_month", least_tasks=8
    )
    return sort_for_storage(rebalanced)


def import_bronze(warehouse: Warehouse, bronze: Mapping[Service, DataFrame]) -> None:
    """Overwrite the bronze tables with copies of trips that were ingested elsewhere."""

    def copy_table(service: Service) -> None:
        warehouse.replace(
            bronze_table(service), repartition_for_storage(bronze[service], service)
        )

    with small_scans(warehouse.spark):
        map_concurrently(warehouse.spark, copy_table, bronze)


def append_bronze(warehouse: Warehouse, service: Service, trips: DataFrame) -> None:
    """Append trips that already have lineage, first adding any missing columns to the table."""
    with small_scans(warehouse.spark):
        warehouse.append(bronze_table(service), repartition_for_storage(trips, service))


def get_available_files(
    manifest: DataFrame, years: Collection[int] | None = None
) -> dict[FileMonth, str]:
    """Return the URL of each available file in the manifest, which has one row per month."""
    available = manifest.filter("has_parquet")
    if years is not None:
        available = available.filter(col("year").isin(list(years)))
    services_by_name = {service.name: service for service in SERVICES}
    return {
        FileMonth(services_by_name[name], year, month): url
        for name, year, month, url in sorted(
            available.select(*MONTH_KEY, "url").collect()
        )
    }


@dataclass(frozen=True)
class _LandedFile:
    month: FileMonth
    url: str
    run_id: str
    file: LandedFile
    marker: str


@dataclass(frozen=True)
class BronzeLoader:
    """Loads files from a landing folder, using ``clock`` (UTC) as the ingestion timestamp.

    Each job commits and marks at most ``months_per_job`` months, which limits the work lost when a
    run is interrupted.
    """

    warehouse: Warehouse
    landing: LandingFolder
    clock: datetime
    months_per_job: int = 12

    def load(
        self,
        urls: Mapping[FileMonth, str],
        services: Iterable[Service] = SERVICES,
        resume: bool = False,
    ) -> list[LoadResult]:
        """Overwrite each month in ``urls`` whose file has landed, leaving other rows unchanged.

        A partition is overwritten only after its file has been read in full. An unreadable file is
        reported as failed and the existing rows are kept; a file with no rows clears its partition.
        With ``resume``, months completed by an earlier run are skipped, while partially written
        months and those whose file has since been republished are reloaded.
        """
        load_service = partial(self._load_service, urls=urls, resume=resume)
        results_by_service = map_concurrently(
            self.warehouse.spark, load_service, services
        )
        return [result for results in results_by_service for result in results]

    def _load_service(
        self, service: Service, urls: Mapping[FileMonth, str], resume: bool
    ) -> list[LoadResult]:
        self.warehouse.ensure(bronze_table(service))
        location = self.warehouse.location(bronze_table(service))
        landed_names = set(self.landing.file_names(service))
        months = sorted(
            (m for m in urls if m.file_name in landed_names), key=lambda m: m.number
        )
        # Run IDs increase by month, so deduplication keeps the later file's copy of a trip.
        run_ids = dict(zip(months, sorted(str(uuid4()) for _ in months), strict=True))

        def inspect_file(month: FileMonth) -> _LandedFile | LoadResult:
            signature = self.landing.signature(month.file_name)
            marker_path = (
                f"{location}/file_month={month.number}/{LOADED_MARKER}-{signature}"
            )
            if resume and self.warehouse.files.exists(marker_path):
                return LoadResult(month, SKIPPED)
            try:
                file = self.landing.inspect(month.file_name)
            except UnreadableFileError as error:
                return _failed_result(month, error)
            return _LandedFile(month, urls[month], run_ids[month], file, marker_path)

        inspected = map_concurrently(self.warehouse.spark, inspect_file, months)
        results = [item for item in inspected if isinstance(item, LoadResult)]
        sources = [item for item in inspected if isinstance(item, _LandedFile)]
        for start in range(0, len(sources), self.months_per_job):
            results += self._replace_readable(
                service, sources[start:][: self.months_per_job]
            )
        return sorted(results, key=lambda result: result.month.number)

    def _replace_readable(
        self, service: Service, sources: Sequence[_LandedFile]
    ) -> list[LoadResult]:
        """Load the files in one job, bisecting to isolate corrupt files that have valid footers."""
        try:
            return self._replace(service, sources) if sources else []
        except UnreadableFileError as error:
            if len(sources) == 1:
                return [_failed_result(sources[0].month, error)]
        middle = len(sources) // 2
        left, right = sources[:middle], sources[middle:]
        return self._replace_readable(service, left) + self._replace_readable(
            service, right
        )

    def _replace(
        self, service: Service, sources: Sequence[_LandedFile]
    ) -> list[LoadResult]:
        table = bronze_table(service)
        trips = self.landing.scan(service, [source.file for source in sources])
        with reading(self.landing.path), small_scans(self.warehouse.spark):
            row_counts = dict(trips.groupBy("file_name").count().collect())
            # The input is already split by month, but one row group may be too large for a task.
            if sum(row_counts.values()) > ROWS_PER_TASK:
                trips = rebalance_by(trips, "file_name")
            with_lineage = trips.join(
                broadcast_lookup(self._lineage(sources)), "file_name"
            )
            sorted_trips = sort_for_storage(with_helper_columns(with_lineage, service))
            self.warehouse.replace_partitions(table, sorted_trips)

        results = []
        for source in sources:
            month = source.month
            row_count = row_counts.get(source.month.file_name, 0)
            if row_count == 0:
                self.warehouse.clear_partitions(table, [month.number])
            self.warehouse.files.touch(source.marker)
            results.append(LoadResult(month, LOADED, source.run_id, row_count))
        return results

    def _lineage(self, sources: Sequence[_LandedFile]) -> DataFrame:
        """Build a lookup table of lineage columns with one row per file."""
        ingest_ts = format_ingest_ts(self.clock)

        def build_row(source: _LandedFile) -> tuple:
            month = source.month
            key_values = (month.year, month.month, month.service.name)
            return (month.file_name, source.run_id, ingest_ts, *key_values, source.url)

        columns = {"file_name": "string", **LINEAGE_COLUMNS}
        return literal_table(self.warehouse.spark, columns, map(build_row, sources))


def _failed_result(month: FileMonth, error: UnreadableFileError) -> LoadResult:
    log.error(
        "%s was not loaded and its month keeps its rows: %s", month.file_name, error
    )
    return LoadResult(month, FAILED, error=str(error))
