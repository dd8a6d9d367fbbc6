"""Read monthly Parquet files from a landing directory, handling schema drift.

A monthly file is a single Parquet file or, for a large month, a same-named directory of part files.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tripmart.operators.conform import conform
from tripmart.operators.joins import union_all
from tripmart.schemas import Service
from tripmart.session import map_concurrently
from tripmart.sources.errors import reading
from tripmart.sources.literals import literal_table
from tripmart.storage.files import Files

_FILE_NAME_EXPR = "_metadata.file_name"
_FOLDER_NAME_EXPR = (
    "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
)


@dataclass(frozen=True)
class LandedFile:
    """A monthly file with a readable Parquet footer."""

    path: str
    schema: StructType
    is_folder: bool


class LandingFolder:
    """The directory that the publisher's files are downloaded to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = Files(spark)

    def file_names(self, service: Service) -> list[str]:
        """List the service's monthly files, excluding partial downloads and unrelated files."""
        names = self._files.names(self.path)
        return [name for name in names if re.fullmatch(service.file_pattern, name)]

    def size(self, name: str) -> int:
        return self._files.size(f"{self.path}/{name}")

    def signature(self, name: str) -> str:
        """Return a fingerprint that changes whenever the file is redelivered."""
        return self._files.signature(f"{self.path}/{name}")

    def inspect(self, name: str) -> LandedFile:
        """Read a file's schema from its footer, or raise `UnreadableFileError`."""
        path = f"{self.path}/{name}"
        with reading(path):
            return LandedFile(
                path, self._reader().parquet(path).schema, self._files.is_folder(path)
            )

    def scan(
        self, service: Service, files: Iterable[LandedFile] | None = None
    ) -> DataFrame:
        """Read ``file_name`` and the service's data columns from ``files`` (all by default).

        Spark cannot read a column as an integer from one file and as a double from the next, so
        each distinct schema is scanned separately.
        """
        if files is None:
            files = map_concurrently(self.spark, self.inspect, self.file_names(service))
        paths_by_schema_and_layout = defaultdict(list)
        for file in files:
            paths_by_schema_and_layout[file.schema, file.is_folder].append(file.path)

        columns = {"file_name": "string", **service.data_columns}
        conformed_dfs = []
        for (schema, is_folder), paths in paths_by_schema_and_layout.items():
            raw_df = self._reader().schema(schema).parquet(*paths)
            tagged_df = raw_df.withColumn(
                "file_name", expr(_FOLDER_NAME_EXPR if is_folder else _FILE_NAME_EXPR)
            )
            conformed_dfs.append(conform(tagged_df, columns))
        return (
            union_all(conformed_dfs)
            if conformed_dfs
            else literal_table(self.spark, columns)
        )

    def _reader(self) -> DataFrameReader:
        # Fail on corrupt or missing files: a skipped file would look empty and clear its month.
        return self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
