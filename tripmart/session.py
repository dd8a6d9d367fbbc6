"""Spark session setup and tuning, and helpers for running independent actions concurrently."""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Trips take about 10x their Parquet size in memory, so each task sorts roughly 600 MB.
PARQUET_BYTES_PER_PARTITION = 64 << 20
# Spark tracks a shuffle block per map/reduce task pair, which limits the partition count.
MAX_SHUFFLE_PARTITIONS = 100_000
# Input split size for tasks that sort full rows before writing, which needs up to 20x in memory.
SMALL_SCAN_BYTES = 16 << 20

# These settings do not affect results, so jobs can also run in an externally created session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_settings_lock = Lock()
_active_override_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("tripmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (file size for a plain scan) without running a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def tune_shuffle_partitions(spark: SparkSession, parquet_bytes: int) -> None:
    """Increase the shuffle partition count to fit the input size; never decrease it.

    Adaptive query execution coalesces small partitions but does not split those of an aggregation.
    """
    num_partitions = parquet_bytes // PARQUET_BYTES_PER_PARTITION
    if num_partitions > MAX_SHUFFLE_PARTITIONS:
        log.warning(
            "a shuffle of all %d GiB will spill; prefer slices", parquet_bytes >> 30
        )
        num_partitions = MAX_SHUFFLE_PARTITIONS
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that tasks can sort without spilling."""
    split_bytes = min(spark._jconf.filesMaxPartitionBytes(), SMALL_SCAN_BYTES)
    # As with Spark's defaults, pack up to 32 small files into one task.
    overrides = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes // 32,
    }
    with _override_settings(spark, overrides):
        yield


@contextmanager
def small_aggregates(spark: SparkSession, parquet_bytes: int) -> Iterator[None]:
    """Temporarily tune partitions to group a table of this size by a unique key without spilling.

    Both map and reduce tasks hold one group per row, so both use the `small_scans` partition size.
    """
    num_partitions = min(parquet_bytes // SMALL_SCAN_BYTES, MAX_SHUFFLE_PARTITIONS)
    overrides = {}
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        overrides["spark.sql.shuffle.partitions"] = num_partitions
    if num_partitions > spark.sparkContext.defaultParallelism:
        overrides["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = SMALL_SCAN_BYTES
    with small_scans(spark), _override_settings(spark, overrides):
        yield


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, int]
) -> Iterator[None]:
    """Override settings. Contexts may overlap across threads; the last to exit restores them."""
    with _settings_lock:
        originals = _original_settings.setdefault(spark, {})
        for name in settings:
            originals.setdefault(name, spark.conf.get(name, None))
        _apply_settings(spark, settings)
        _active_override_counts[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_override_counts[spark] -= 1
            if not _active_override_counts[spark]:
                del _active_override_counts[spark]
                _apply_settings(spark, _original_settings.pop(spark))


def _apply_settings(
    spark: SparkSession, settings: Mapping[str, str | int | None]
) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently so that their Spark jobs share the cluster.

    Results are returned in input order, and the jobs inherit the caller's job group.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item using `run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
