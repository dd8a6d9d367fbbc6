"""Repartition and rebalance DataFrames for partitioned writes."""

import math
import re
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    zeroifnull,
)

from tripmart.functions.keys import row_hash
from tripmart.operators.joins import broadcast_lookup, union_all
from tripmart.sources.literals import literal_table

# Sorting this many full-width trip rows takes about 200 MB.
ROWS_PER_TASK = 500_000
# Fewer rows do not justify the overhead of a separate task and output file.
MIN_ROWS_PER_TASK = 10_000
# Maximum number of times the input files may be scanned to avoid a shuffle.
_MAX_PASSES = 4
# Partition column of `repartition_by_counts`. A window partitioned by it needs no extra shuffle.
TASK_COLUMN = "_range"


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed to sort in memory, using all cores if there are enough rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return max(math.ceil(row_count / ROWS_PER_TASK), parallelism, 1)


def repartition_by_counts(
    df: DataFrame,
    num_tasks: int,
    range_col: Column,
    counts: Mapping[int, int],
    keys: Sequence[str],
) -> DataFrame:
    """Range-partition evenly on the integer ``range_col``, using known row counts per value.

    This avoids the extra scan `repartitionByRange` needs for sampling. A value that spans a
    partition boundary or is too frequent for one partition is split by a hash of ``keys``, so equal
    keys stay colocated. Values missing from ``counts`` are distributed across all partitions.
    """
    values = sorted(counts)
    sizes = [counts[value] for value in values]
    *starts, total_rows = accumulate(sizes, initial=0)
    range_schema = dict.fromkeys(["_value", "_start", "_size"], "bigint")
    ranges = literal_table(
        df.sparkSession, range_schema, zip(values, starts, sizes, strict=True)
    )

    rows_per_task = max(math.ceil(total_rows / num_tasks), 1)
    offset = pmod(row_hash(keys), coalesce("_size", lit(num_tasks * rows_per_task)))
    partition_id = floor((zeroifnull("_start") + offset) / rows_per_task).cast("int")
    return (
        df.join(broadcast_lookup(ranges), range_col == col("_value"), "left")
        .withColumn(TASK_COLUMN, partition_id)
        .drop(*range_schema)
        .repartitionById(num_tasks, TASK_COLUMN)
    )


def rebalance_by(df: DataFrame, column: str, least_tasks: int = 1) -> DataFrame:
    """Rebalance so each partition has a bounded row count and few distinct ``column`` values.

    A large scan that already meets both conditions is returned unchanged. If its partitions are
    only a few times too large, it is read in that many passes. Any other input is range-partitioned
    evenly: rare values share a partition, and frequent ones are split even if all their rows are
    duplicates. That split uses row position, so the input must be a file scan, whose row order is
    stable across task retries.
    """
    row_count, max_task_rows, is_clustered = _measure_tasks(df, column)
    num_passes = math.ceil(max_task_rows / ROWS_PER_TASK)
    if row_count > ROWS_PER_TASK and is_clustered and num_passes <= _MAX_PASSES:
        return _split_partitions(df, num_passes)
    # An explicit count stops Spark from coalescing partitions of highly compressible duplicates.
    num_tasks = max(
        df.rdd.getNumPartitions(), least_tasks, math.ceil(row_count / ROWS_PER_TASK)
    )
    indexed = df.withColumn("_position", monotonically_increasing_id())
    return indexed.repartitionByRange(num_tasks, column, "_position").drop("_position")


def _split_partitions(df: DataFrame, num_passes: int) -> DataFrame:
    """Split each partition without a shuffle; smaller input splits cannot divide a row group.

    Rows are assigned to passes by a hash of their values, so each is kept exactly once regardless
    of how each pass splits the files.
    """
    if num_passes == 1:
        return df
    hashable_cols = [
        name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    bucket = pmod(row_hash(hashable_cols), num_passes)
    return union_all(
        df.filter(bucket == pass_index) for pass_index in range(num_passes)
    )


def _measure_tasks(df: DataFrame, column: str) -> tuple[int, int, bool]:
    """Return total rows, rows in the largest partition, and whether a write yields few files."""
    task_values = df.select(
        spark_partition_id().alias("task"), col(column).alias("value")
    )
    rows_per_file = task_values.groupBy("task", "value").count()
    rows_per_file = rows_per_file.selectExpr(
        "*", "sum(count) OVER (PARTITION BY task) AS task_rows"
    )
    return rows_per_file.selectExpr(
        "zeroifnull(sum(count))",
        "zeroifnull(max(task_rows))",
        f"count(*) <= count(DISTINCT value) + sum(count) DIV {MIN_ROWS_PER_TASK}",
    ).first()
