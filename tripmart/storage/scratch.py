"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

Every executor can reach that folder, so what lies there survives the loss of any of them.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripmart.storage.files import Files


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tripmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_checkpoint_folder(spark)}/tripmart/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint an iterative job's state to truncate its lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and read it back to avoid recomputation.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics.
    """
    return _write_and_read(
        rows, new_scratch_path(rows.sparkSession, "rows"), compression
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a `materialize` variant whose files are deleted on exit, for long-running loops."""
    with Files(spark).staging_folder(
        f"{get_checkpoint_folder(spark)}/tripmart"
    ) as staging_dir:

        def materialize_temp(
            rows: DataFrame, compression: str | None = None
        ) -> DataFrame:
            return _write_and_read(rows, f"{staging_dir}/{uuid4().hex}", compression)

        yield materialize_temp


def _write_and_read(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
