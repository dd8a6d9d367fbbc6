"""Compact the small files that batch loads leave in a table's partitions."""

import re
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    regexp_extract,
    xxhash64,
)

from tripmart.operators.joins import broadcast_lookup
from tripmart.sources.literals import literal_table
from tripmart.storage.versions import get_current_version, next_version
from tripmart.storage.warehouse import COMPACTIONS_FOLDER, Table, Warehouse

SMALL_FILE_BYTES = 64 << 20
PARTITIONS_PER_JOB = 200


def list_files(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return each data file's partition value and size in ``bytes`` without reading its data."""
    reader = warehouse.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    partition = regexp_extract(
        "path", rf"/{re.escape(table.partition_by)}=(-?\d+)/[^/]+$", 1
    )
    return reader.load(warehouse.location(table)).select(
        partition.try_cast("bigint").alias(table.partition_by),
        col("length").alias("bytes"),
    )


def compact(
    warehouse: Warehouse,
    table: Table,
    small_bytes: int = SMALL_FILE_BYTES,
    sort_by: Sequence[str] = (),
) -> list[int]:
    """Compact partitions with multiple files under ``small_bytes`` and return their values.

    Rows are unchanged and other partitions are not read. New files are swapped in only after row
    counts are validated; the old files are archived and listed by `outdated_locations`. Rerunning
    after an interruption completes any in-progress swap and compacts the remaining partitions.
    """
    if not table.partition_by or warehouse.is_fed_by_stream(table):
        raise ValueError(
            f"{table.name} has no partitions, or a stream's log names its files"
        )
    warehouse.ensure(table)
    _recover_interrupted_swap(warehouse, table)
    compacted = set()
    # Each pass reduces the file count. Compaction also shrinks the data, so a partition
    # occasionally needs a second pass.
    while file_counts := _find_fragmented_partitions(warehouse, table, small_bytes):
        _rewrite_partitions(warehouse, table, file_counts, sort_by)
        compacted.update(file_counts)
    return sorted(compacted)


def _find_fragmented_partitions(
    warehouse: Warehouse, table: Table, small_bytes: int
) -> dict[int, int]:
    """Return the next batch of partitions to compact, mapped to their target file counts."""
    file_sizes_df = list_files(warehouse, table).filter(isnotnull(table.partition_by))
    partition_stats_df = file_sizes_df.groupBy(table.partition_by).agg(
        expr(
            f"greatest(1, least(count(*) - 1, sum(bytes) DIV {2 * small_bytes})) AS files"
        ),
        count_if(col("bytes") < small_bytes).alias("small"),
    )
    fragmented_df = partition_stats_df.filter("small > 1").drop("small")
    return dict(fragmented_df.orderBy(table.partition_by).take(PARTITIONS_PER_JOB))


def _rewrite_partitions(
    warehouse: Warehouse,
    table: Table,
    file_counts: Mapping[int, int],
    sort_by: Sequence[str],
) -> None:
    spark = warehouse.spark
    files = warehouse.files
    partition_col = table.partition_by
    location = warehouse.location(table)
    source_df = spark.table(warehouse.full_name(table)).filter(
        col(partition_col).isin(list(file_counts))
    )
    # Use one task per output file, so the file size limit also bounds each task's input.
    *task_offsets, num_tasks = accumulate(file_counts.values(), initial=0)
    task_ranges_df = literal_table(
        spark,
        {partition_col: "bigint", "_files": "bigint", "_first_task": "bigint"},
        zip(file_counts, file_counts.values(), task_offsets, strict=True),
    )
    # Hash the file path and row index, so duplicates spread evenly and retries are deterministic.
    repartitioned_df = (
        source_df.withColumn(
            "_place", xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        .join(broadcast_lookup(task_ranges_df), partition_col)
        .repartitionById(num_tasks, expr("int(_first_task + pmod(_place, _files))"))
        .select(*source_df.columns)
        .sortWithinPartitions(partition_col, *sort_by)
    )
    with next_version(
        files, f"{location}/{COMPACTIONS_FOLDER}", keep_all=True
    ) as run_dir:
        repartitioned_df.write.parquet(f"{run_dir}/new", partitionBy=partition_col)
        compacted_df = spark.read.schema(source_df.schema).parquet(f"{run_dir}/new")
        old_counts, new_counts = (
            dict(df.groupBy(partition_col).count().collect())
            for df in (source_df, compacted_df)
        )
        if old_counts != new_counts:
            raise OSError(
                f"the new files of {table.name} in {run_dir} do not hold all its rows"
            )
        files.ensure_folder(f"{run_dir}/old")
        for partition in (f"{partition_col}={value}" for value in file_counts):
            files.ensure_folder(f"{run_dir}/new/{partition}")
            for marker in files.markers(f"{location}/{partition}"):
                files.touch(f"{run_dir}/new/{partition}/{marker}")

    for partition in files.names(f"{run_dir}/new"):
        files.move(f"{location}/{partition}", f"{run_dir}/old/{partition}")
        files.move(f"{run_dir}/new/{partition}", f"{location}/{partition}")
    warehouse.ensure(table)


def _recover_interrupted_swap(warehouse: Warehouse, table: Table) -> None:
    """Restore any partition left missing by an interrupted swap from its validated new files."""
    files = warehouse.files
    location = warehouse.location(table)
    run_dir = get_current_version(files, f"{location}/{COMPACTIONS_FOLDER}")
    for partition in files.names(f"{run_dir}/new") if run_dir else []:
        if not files.exists(f"{location}/{partition}"):
            files.move(f"{run_dir}/new/{partition}", f"{location}/{partition}")
            warehouse.spark.catalog.recoverPartitions(warehouse.full_name(table))
