"""Unpack bundles: tables that hold the contents of multiple files, keyed by ``file_name``."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmart.operators.spread import rebalance_by
from tripmart.session import small_scans
from tripmart.storage.files import Files


def unpack_parquet(bundle: DataFrame, name_pattern: str, output_dir: str) -> None:
    """Write the Parquet files whose names fully match ``name_pattern`` to ``output_dir``.

    Output per task is bounded; a file written by multiple tasks becomes a directory of part files.
    """
    with small_scans(bundle.sparkSession):
        _write_files(
            rebalance_by(_filter_by_file_name(bundle, name_pattern), "file_name"),
            "parquet",
            output_dir,
        )


def unpack_text(lines: DataFrame, file_names: Iterable[str], output_dir: str) -> None:
    """Write the named small text files to ``output_dir``, each sorted by ``line_no``."""
    filtered = _filter_by_file_name(lines, "|".join(map(re.escape, file_names)))
    ordered = filtered.repartition("file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    _write_files(ordered.select("file_name", "line_text"), "text", output_dir)


def _filter_by_file_name(bundle: DataFrame, name_pattern: str) -> DataFrame:
    return bundle.filter(col("file_name").rlike(rf"^(?:{name_pattern})\z"))


def _write_files(df: DataFrame, file_format: str, output_dir: str) -> None:
    files = Files(df.sparkSession)
    with files.staging_folder(output_dir) as staging_dir:
        staged_path = f"{staging_dir}/files"
        df.write.partitionBy("file_name").format(file_format).save(staged_path)
        for partition in files.names(staged_path):
            source = f"{staged_path}/{partition}"
            part_files = files.names(source)
            if len(part_files) == 1:
                source = f"{source}/{part_files[0]}"
            files.move(source, f"{output_dir}/{partition.removeprefix('file_name=')}")
