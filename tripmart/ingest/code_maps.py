"""Load manually maintained code maps from CSV. No model reads them; they can extend the lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripmart.models.codes import CODE_SETS, CodeSet
from tripmart.operators.joins import union_all
from tripmart.sources.csv_files import read_lines
from tripmart.sources.errors import UnreadableFileError
from tripmart.sources.literals import literal_table
from tripmart.storage.warehouse import Table, Warehouse

CODE_MAP_COLUMNS = {"code": "int", "description": "string"}


def code_map_file(codes: CodeSet) -> str:
    return f"{codes.name}_map.csv"


def code_map_table(codes: CodeSet) -> Table:
    return Table(f"{codes.name}_map", CODE_MAP_COLUMNS)


def read_code_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the first two CSV fields as ``code`` and ``description``.

    Non-integer codes become null. A missing file yields an empty DataFrame.
    """
    try:
        lines = read_lines(spark, path, dict.fromkeys(CODE_MAP_COLUMNS, "string"))
    except UnreadableFileError:
        return literal_table(spark, CODE_MAP_COLUMNS)
    return lines.withColumn("code", col("code").try_cast("int"))


def load_code_maps(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite one table per code map in ``folder``; return all rows with their ``code_set``."""

    def load_code_map(codes: CodeSet) -> DataFrame:
        table = code_map_table(codes)
        warehouse.replace(
            table, read_code_map(warehouse.spark, f"{folder}/{code_map_file(codes)}")
        )
        return warehouse.read(table).select(lit(codes.name).alias("code_set"), "*")

    return union_all(map(load_code_map, CODE_SETS))
