"""Broadcast a model to the executors and apply it to texts in evenly sized Arrow batches."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Generic, Self, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.llm.arrays import batch_by_size

Value = TypeVar("Value")

MAX_BROADCAST_BYTES = 256 << 20

# Processing a batch uses roughly 20 times its size in memory.
BATCH_BYTES = 2 << 20


class ManagedBroadcast(Generic[Value]):
    """A size-checked broadcast variable, destroyed on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, value: Value):
        payload = cloudpickle.dumps(value)
        if len(payload) > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"{len(payload):,} bytes are too many; choose a smaller model or block"
            )
        self._broadcast = spark.sparkContext.broadcast(payload)

    def load(self) -> Value:
        """Deserialize a task-local copy of the broadcast value."""
        return pickle.loads(self._broadcast.value)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._broadcast.destroy()


def map_text_batches(
    spark: SparkSession,
    schema_ddl: str,
    batch_fn: Callable[[pa.Array], Sequence],
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Compute a struct column with schema ``schema_ddl`` from the ``text`` column.

    ``batch_fn`` maps a batch of texts to one array per field and is broadcast with everything it
    references. Spark sizes its batches by row count, so they are split further by byte size.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))
    broadcast_fn = ManagedBroadcast(spark, batch_fn)

    @arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_fn = broadcast_fn.load()
        for texts in batches:
            sizes = pc.binary_length(texts).fill_null(0).to_numpy()
            for batch_slice in batch_by_size(sizes, batch_bytes):
                results = zip(local_fn(texts[batch_slice]), arrow_fields, strict=True)
                columns = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    return process_batches(make_valid_utf8(col("text").cast("string")))
