"""Input tables for the predefined queries, stored as ``<name>.parquet`` in a single directory."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import (
    MONTH_COLUMNS,
    SERVICES,
    ZONE_COLUMNS,
    Columns,
    Service,
    to_ddl,
)
from tripmart.session import estimated_bytes, map_concurrently, tune_shuffle_partitions
from tripmart.sources.bundles import unpack_parquet, unpack_text
from tripmart.sources.errors import UnreadableFileError, reading
from tripmart.sources.landing import LandingFolder
from tripmart.sources.literals import literal_table
from tripmart.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

PROBE_COLUMNS = {
    "probe_id": "bigint",
    **MONTH_COLUMNS,
    "checked_at": "string",
    "http_status": "int",
    "content_length": "string",
    "error_type": "string",
}
CSV_LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line_text": "string"}


@dataclass(frozen=True)
class Inputs:
    """Read-only access to a directory of input tables."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, columns: Columns | None = None) -> DataFrame:
        """Read a table by name. Passing ``columns`` skips schema inference."""
        reader = self.spark.read.schema(to_ddl(columns)) if columns else self.spark.read
        return reader.parquet(self.path(name))

    def table_or_empty(self, name: str, columns: Columns) -> DataFrame:
        """Read an optional state table, or return an empty one if it is missing or unreadable."""
        try:
            with reading(self.path(name)):
                return self.table(name).select(*columns)
        except UnreadableFileError as error:
            log.warning("starting from an empty table: %s", error)
            return literal_table(self.spark, columns)

    def trips(self, service: Service) -> DataFrame:
        """Read a service's bronze trips and scale up the session's shuffle partitions to fit."""
        trips = self.table(f"{service.name}_trips", service.bronze_columns)
        tune_shuffle_partitions(self.spark, estimated_bytes(trips))
        return trips

    def bronze(self) -> dict[Service, DataFrame]:
        """Read every service's trips and scale up shuffle partitions for their combined size."""
        tables = {service: self.trips(service) for service in SERVICES}
        tune_shuffle_partitions(self.spark, sum(map(estimated_bytes, tables.values())))
        return tables

    def zones(self) -> DataFrame:
        return self.table("taxi_zones", ZONE_COLUMNS)

    def probes(self) -> DataFrame:
        """Read the log of availability checks for the publisher's monthly files."""
        return self.table("file_probes", PROBE_COLUMNS)

    def landing(self, service: Service) -> DataFrame:
        """Read the bundle of a service's monthly files awaiting ingestion."""
        return self.table(f"{service.name}_landing")

    def unpack_landing(self, services: Iterable[Service] = SERVICES) -> LandingFolder:
        """Extract the bundled monthly files into a new scratch directory."""
        landing_dir = new_scratch_path(self.spark, "landing")
        map_concurrently(
            self.spark,
            lambda service: unpack_parquet(
                self.landing(service), service.file_pattern, landing_dir
            ),
            services,
        )
        return LandingFolder(self.spark, landing_dir)

    def unpack_csv(self, file_names: Iterable[str]) -> str:
        """Extract the named CSV files, if bundled, into a new directory and return its path."""
        csv_dir = new_scratch_path(self.spark, "csv")
        unpack_text(self.table("csv_lines", CSV_LINE_COLUMNS), file_names, csv_dir)
        return csv_dir
