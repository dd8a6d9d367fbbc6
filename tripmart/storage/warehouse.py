"""Parquet tables and views in the Spark catalog, stored under one root directory."""

import hashlib
import json
import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripmart.schemas import Columns, to_ddl, quoted
from tripmart.storage.files import Files
from tripmart.storage.scratch import new_scratch_path
from tripmart.storage.versions import (
    get_current_version,
    discard_version,
    next_version,
    list_outdated_versions,
)

log = logging.getLogger(__name__)

# Table subdirectory where compaction stages new partitions and archives the old ones.
COMPACTIONS_FOLDER = "_compactions"
# Codec for large tables. Unlike Spark's default, it compresses hex keys to half their size.
HIGH_COMPRESSION_CODEC = "zstd"


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. ``partition_by`` names one of its integer columns.

    ``compression`` defaults to the session's codec.
    """

    name: str
    columns: Columns = field(hash=False)
    partition_by: str | None = None
    compression: str | None = None


def extract_relation_names(sql: str) -> tuple[str, ...]:
    """Return the tables and views referenced by ``{name}`` placeholders in a SQL statement."""
    return tuple(
        dict.fromkeys(name for _, name, _, _ in Formatter().parse(sql) if name)
    )


class Warehouse:
    """A catalog database of external tables and views. Assumes one writer per table at a time.

    The file system is the source of truth: tables missing from a session's catalog are registered
    on first use, so jobs work with or without a metastore.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        """Open the warehouse at ``root``, or create one in the shared scratch directory."""
        self.spark = spark
        self.files = Files(spark)
        self.root = self.files.absolute(root or new_scratch_path(spark, "warehouse"))
        self.database = (
            database or f"tripmart_{hashlib.sha1(self.root.encode()).hexdigest()[:12]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {_sql_string_literal(self.root)}"
        )

    def full_name(self, table: Table) -> str:
        """Return the database-qualified table name for use in SQL."""
        return self._qualified(table.name)

    def location(self, table: Table) -> str | None:
        """Return the path of the table's current version, or None if it was never written."""
        return get_current_version(self.files, f"{self.root}/{table.name}")

    def holds(self, name: str) -> bool:
        """Return whether a table or view with this name exists in storage."""
        return get_current_version(self.files, f"{self.root}/{name}") is not None

    def partitions(self, table: Table) -> set[int]:
        """Return the partition values that have a directory, including cleared partitions."""
        names = self.files.names(self.location(table))
        return {int(name.removeprefix(f"{table.partition_by}=")) for name in names}

    def outdated_locations(self) -> list[str]:
        """List directories of old versions and pre-compaction files, unused by new readers."""
        paths = []
        for table_dir in (
            f"{self.root}/{name}" for name in self.files.names(self.root)
        ):
            paths += list_outdated_versions(self.files, table_dir)
            if location := get_current_version(self.files, table_dir):
                runs = self.files.names(f"{location}/{COMPACTIONS_FOLDER}")
                paths += [f"{location}/{COMPACTIONS_FOLDER}/{run}/old" for run in runs]
        return paths

    def export_path(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def read(self, table: Table) -> DataFrame:
        """Read the table, selecting its declared columns."""
        location = self.location(table)
        if location is None:
            raise FileNotFoundError(f"{self.root} holds no table {table.name}")
        self._register(table, location)
        return self.spark.table(self.full_name(table)).selectExpr(
            *map(quoted, table.columns)
        )

    def define_view(self, name: str, sql: str) -> DataFrame:
        """Register and store a view. The SQL references warehouse relations as ``{name}``."""
        view_df = self._register_view(name, sql)
        with next_version(self.files, f"{self.root}/{name}") as location:
            self.files.write_text(f"{location}/view.sql", sql)
        return view_df

    def view_sql(self, name: str) -> str:
        """Return a stored view's SQL definition."""
        location = get_current_version(self.files, f"{self.root}/{name}")
        if location is None:
            raise FileNotFoundError(f"{self.root} holds no view {name}")
        return self.files.read_text(f"{location}/view.sql")

    def read_view(self, name: str) -> DataFrame:
        """Read a stored view. This session must already have read the relations it references."""
        return self._register_view(name, self.view_sql(name))

    def ensure(self, table: Table) -> None:
        """Create the table if needed and add any missing columns, without rewriting data."""
        location = self.location(table)
        if location is None:
            with next_version(self.files, f"{self.root}/{table.name}") as location:
                log.info("creating the empty table %s in %s", table.name, location)
        self._register(table, location)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table. The old version stays current until the new one is complete.

        ``df`` may be derived from the table itself.
        """
        with next_version(self.files, f"{self.root}/{table.name}") as location:
            writer = _cast_columns(df, table.columns).write
            writer.parquet(location, "append", table.partition_by, table.compression)
        self._register(table, location)

    def append(self, table: Table, df: DataFrame) -> None:
        self._insert(table, df, overwrite=False)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Dynamically overwrite the partitions in ``df``, committing once all are written."""
        if not table.partition_by:
            raise ValueError(f"{table.name} has no partitions")
        self._insert(table, df, overwrite=True)

    def rewrite_partitions(self, table: Table, df: DataFrame, change_id: str) -> None:
        """Like `replace_partitions`, for data derived from the partitions being overwritten.

        Spark swaps partitions one at a time, so an interruption could lose the only copy of some
        rows. The data is staged first, and a retry with the same ``change_id`` resumes from it.
        """
        if not self.resume_rewrite(table, change_id):
            with next_version(self.files, self._aside(table, change_id)) as staging_dir:
                writer = _cast_columns(df, table.columns).write
                writer.parquet(staging_dir, "append", compression=table.compression)
            self.resume_rewrite(table, change_id)

    def resume_rewrite(self, table: Table, change_id: str) -> bool:
        """Complete a staged `rewrite_partitions` call, and return whether one was found."""
        staging_dir = get_current_version(self.files, self._aside(table, change_id))
        if staging_dir:
            staged_df = self.spark.read.schema(to_ddl(table.columns)).parquet(
                staging_dir
            )
            self.replace_partitions(table, staged_df)
            if self.files.has_created(staging_dir):
                discard_version(self.files, staging_dir)
        return staging_dir is not None

    def resume_steps(self, table: Table, change_id: str) -> None:
        """Call `resume_rewrite` for a change and each of its steps (``<change_id>/<step>``)."""
        self.resume_rewrite(table, change_id)
        for step in self.files.names(self._aside(table, change_id)):
            self.resume_rewrite(table, f"{change_id}/{step}")

    def _aside(self, table: Table, change_id: str) -> str:
        return f"{self.root}/{table.name}/_changes/{change_id}"

    def clear_partitions(self, table: Table, partition_values: Iterable[int]) -> None:
        """Truncate the given partitions, which `replace_partitions` cannot do."""
        name = self.full_name(table)
        for value in partition_values:
            nulls = ", ".join(["NULL"] * (len(self.spark.table(name).columns) - 1))
            self.spark.sql(
                f"INSERT OVERWRITE {name} PARTITION ({table.partition_by} = {value:d})"
                f" SELECT {nulls} WHERE false"
            )

    def stream_writer(self, table: Table, df: DataFrame) -> DataStreamWriter:
        """Return an exactly-once append writer, which must then be the table's only writer."""
        self.ensure(table)
        location = self.location(table)
        if self.files.names(location) and not self.is_fed_by_stream(table):
            raise ValueError(
                f"{table.name} holds batch rows, which a stream's file log would hide"
            )
        writer = (
            _cast_columns(df, table.columns)
            .writeStream.format("parquet")
            .option("path", location)
        )
        return writer.partitionBy(table.partition_by) if table.partition_by else writer

    def is_fed_by_stream(self, table: Table) -> bool:
        return self.files.exists(f"{self.location(table)}/_spark_metadata")

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> None:
        self.ensure(table)
        if self.is_fed_by_stream(table):
            raise ValueError(
                f"{table.name} is fed by a stream; readers would not see other rows"
            )
        name = self.full_name(table)
        target_columns = self.spark.table(name).columns
        exprs = (
            quoted(column) if column in table.columns else "NULL"
            for column in target_columns
        )
        df.selectExpr(*exprs).write.insertInto(name, overwrite=overwrite)

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"

    def _register_view(self, name: str, sql: str) -> DataFrame:
        query = sql.format_map(
            {
                relation: self._qualified(relation)
                for relation in extract_relation_names(sql)
            }
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(name)} AS {query}")
        return self.spark.table(self._qualified(name))

    def _register(self, table: Table, location: str) -> None:
        """Create or update the catalog entry to point at ``location`` with all declared columns."""
        name = self.full_name(table)
        if not self.spark.catalog.tableExists(name):
            self._create_entry(table, location)
            return
        ((metadata_json,),) = self.spark.sql(
            f"DESCRIBE EXTENDED {name} AS JSON"
        ).collect()
        metadata = json.loads(metadata_json)
        if metadata["type"] != "EXTERNAL":
            raise ValueError(
                f"the catalog already has a {name} that belongs to no warehouse"
            )
        location_changed = self.files.absolute(metadata["location"]) != location
        if location_changed and table.partition_by:
            # Partitions keep their own locations, so recreate the entry. Data files are unaffected.
            self.spark.sql(f"DROP TABLE {name}")
            self._create_entry(table, location)
            return
        if location_changed:
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_sql_string_literal(location)}"
            )
        existing_columns = {column["name"] for column in metadata["columns"]}
        missing_columns = {
            column: dtype
            for column, dtype in table.columns.items()
            if column not in existing_columns
        }
        if missing_columns:
            self.spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({to_ddl(missing_columns)})"
            )
        self.spark.catalog.refreshTable(name)

    def _create_entry(self, table: Table, location: str) -> None:
        name = self.full_name(table)
        partition_clause = (
            f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
        )
        compression_option = (
            f", compression {_sql_string_literal(table.compression)}"
            if table.compression
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(table.columns)}) USING parquet"
            f" OPTIONS (partitionOverwriteMode 'dynamic'{compression_option})"
            f" {partition_clause} LOCATION {_sql_string_literal(location)}"
        )
        if table.partition_by:
            self.spark.catalog.recoverPartitions(name)


def _cast_columns(df: DataFrame, columns: Columns) -> DataFrame:
    return df.selectExpr(
        *(
            f"cast({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in columns.items()
        )
    )


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
