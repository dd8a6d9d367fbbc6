"""Parquet file stream sources and helpers for running streaming queries."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmart.schemas import Columns, Service, to_ddl
from tripmart.storage.warehouse import Warehouse

Streams = Mapping[Service, DataFrame]

_POLL_SECONDS = 0.05


def read_file_stream(
    spark: SparkSession, path: str, columns: Columns, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path`` or its partition directories."""
    # Downloads may keep the source's modification time, and Spark ignores week-old files by default.
    reader = spark.readStream.schema(to_ddl(columns)).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def with_checkpoint(
    writer: DataStreamWriter, warehouse: Warehouse, job_name: str
) -> DataStreamWriter:
    """Set the job's checkpoint location under the warehouse root so later runs can resume."""
    return writer.option("checkpointLocation", f"{warehouse.root}/_progress/{job_name}")


def process_all_available(writers: Iterable[DataStreamWriter]) -> None:
    """Run the queries concurrently until all available data is processed, then stop them."""
    with _running_queries(
        writer.trigger(availableNow=True) for writer in writers
    ) as queries:
        for query in queries:
            query.awaitTermination()


def run_one_batch(writers: Iterable[DataStreamWriter]) -> None:
    """Run each query until it commits one micro-batch, then stop it."""
    # Spark runs the first batch immediately; the long trigger interval prevents a second one.
    with _running_queries(
        writer.trigger(processingTime="3650 days") for writer in writers
    ) as queries:
        for query in queries:
            while not query.awaitTermination(_POLL_SECONDS):
                if query.lastProgress is not None:
                    break


@contextmanager
def _running_queries(
    writers: Iterable[DataStreamWriter],
) -> Iterator[list[StreamingQuery]]:
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.start())
            stack.callback(queries[-1].stop)
        yield queries
