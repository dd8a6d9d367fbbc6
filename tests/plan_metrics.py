"""Helpers for reading runtime metrics from executed Spark query plans."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id, udf


@dataclass(frozen=True)
class WriteMetrics:
    """Output columns, rows per task, columns and row count per shuffle, and columns per sort."""

    columns: list[str]
    task_rows: list[int]
    shuffles: list[tuple[list[str], int]]
    sorts: list[list[str]]


def record_writes(monkeypatch, column: str) -> list[WriteMetrics]:
    """Record metrics for subsequent writes containing ``column`` by executing each plan first."""
    write_metrics = []

    def instrument(write_method):
        def wrapper(writer, *args, **kwargs):
            if column in writer._df.columns:
                write_metrics.append(_measure_write(writer._df))
            write_method(writer, *args, **kwargs)

        return wrapper

    for method_name in ("parquet", "insertInto", "save"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            instrument(getattr(DataFrameWriter, method_name)),
        )
    return write_metrics


def _measure_write(df: DataFrame) -> WriteMetrics:
    with_partition_id_df = df.withColumn("_task", spark_partition_id())
    operators = get_executed_operators(with_partition_id_df)
    sorts = [
        list(node.schema().fieldNames())
        for node in operators
        if node.nodeName() == "Sort"
    ]
    shuffles = [
        (list(node.schema().fieldNames()), get_metric(node, "shuffleRecordsWritten"))
        for node in operators
        if node.nodeName() == "Exchange"
    ]
    rows_per_task = Counter(row["_task"] for row in with_partition_id_df.collect())
    return WriteMetrics(df.columns, list(rows_per_task.values()), shuffles, sorts)


def get_executed_operators(df: DataFrame) -> list:
    """Run the query and return the operators of its final physical plan."""
    df.collect()
    return list(_walk(df._jdf.queryExecution().executedPlan()))


def get_metric(operator, name: str) -> int:
    return operator.metrics().apply(name).value()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by the query's Parquet scans after data skipping."""
    scans = [
        node
        for node in get_executed_operators(df)
        if node.nodeName().startswith("Scan parquet")
    ]
    return sum(get_metric(scan, "numOutputRows") for scan in scans)


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``read_counter`` each time a row is evaluated."""

    def increment_counter() -> bool:
        read_counter.add(1)
        return True

    return df.filter(udf(increment_counter, "boolean").asNondeterministic()())


def _walk(node) -> Iterator:
    yield node
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _walk(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _walk(node.plan())
    else:
        children = node.children()
        for index in range(children.size()):
            yield from _walk(children.apply(index))
