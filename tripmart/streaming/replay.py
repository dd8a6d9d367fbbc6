"""Replay historical data through streaming jobs to backfill tables before live files arrive."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tripmart.schemas import Columns, Service, to_ddl
from tripmart.session import map_concurrently
from tripmart.storage.versions import get_current_version, next_version
from tripmart.storage.warehouse import HIGH_COMPRESSION_CODEC, Warehouse
from tripmart.streaming.arrivals import (
    Streams,
    process_all_available,
    read_file_stream,
    run_one_batch,
)

JobFactory = Callable[[Warehouse, Streams], Iterable[DataStreamWriter]]

# Together, these limits cap the rows per micro-batch regardless of the source size.
MAX_ROWS_PER_FILE = 2_000_000
MAX_FILES_PER_BATCH = 2000

_MIN_FILES_PER_BATCH = 2


@dataclass(frozen=True)
class ReplaySource:
    """A Parquet table to replay and the subset of columns that the jobs use."""

    path: str
    columns: Columns
    used_columns: Sequence[str] = ("*",)


def replay(
    warehouse: Warehouse,
    name: str,
    sources: Mapping[Service, ReplaySource],
    job_factory: JobFactory,
    num_batches: int = 3,
) -> None:
    """Replay all rows in ``num_batches`` micro-batches, or more if size limits require it.

    A stream cannot split a file across batches, so the required columns are first copied into
    bounded-size files under ``name``, regardless of the table's size and layout. The jobs are
    restarted after their first batch, so any that cannot recover from a checkpoint fail fast.
    Rerunning a replay resumes from the checkpoint without delivering any row twice.
    """

    def create_stream(service: Service) -> DataFrame:
        source = sources[service]
        replay_dir = f"{warehouse.root}/replays/{name}/{service.name}"
        path = get_current_version(warehouse.files, replay_dir)
        path = path or _write_replay_files(
            warehouse, source, replay_dir, num_batches * _MIN_FILES_PER_BATCH
        )
        files_per_batch = min(
            math.ceil(len(warehouse.files.names(path)) / num_batches),
            MAX_FILES_PER_BATCH,
        )
        return read_file_stream(warehouse.spark, path, source.columns, files_per_batch)

    streams = map_concurrently(warehouse.spark, create_stream, sources)
    writers = list(job_factory(warehouse, dict(zip(sources, streams, strict=True))))
    run_one_batch(writers)
    process_all_available(writers)


def _write_replay_files(
    warehouse: Warehouse, source: ReplaySource, parent: str, min_files: int
) -> str:
    df = warehouse.spark.read.schema(to_ddl(source.columns)).parquet(source.path)
    rows_per_file = min(math.ceil(df.count() / min_files), MAX_ROWS_PER_FILE)
    with next_version(warehouse.files, parent) as path:
        writer = df.select(*source.used_columns).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(path, mode="append", compression=HIGH_COMPRESSION_CODEC)
    return path
