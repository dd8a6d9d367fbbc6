"""Compare Spark results with DuckDB results, or with each other, ignoring row order."""

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripmart.crosscheck import crosscheck_sql

INPUT_TABLES = (
    "yellow_trips",
    "green_trips",
    "yellow_landing",
    "green_landing",
    "taxi_zones",
    "csv_lines",
    "file_probes",
    "stored_coverage",
    "stored_status",
)

get_crosscheck_sql = cache(crosscheck_sql)


def run_sql(data_dir: str | Path, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over the input tables. ``overrides`` replaces or adds tables by name."""
    with duckdb.connect() as connection:
        for name in {*INPUT_TABLES, *overrides}:
            if name in overrides:
                connection.register(name, overrides[name])
            else:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return pa.table(connection.sql(sql))


def compute_expected(
    data_dir: str | Path, query_name: str, **overrides: pa.Table
) -> pa.Table:
    """Run the named cross-check query in DuckDB and return its result."""
    return run_sql(data_dir, get_crosscheck_sql()[query_name], **overrides)


def get_reloaded_inputs(data_dir: str | Path) -> dict[str, pa.Table]:
    """Return the expected yellow and green bronze tables after ingesting the landing files."""
    return {
        f"{service}_trips": compute_expected(data_dir, f"reloaded_{service}")
        for service in ("yellow", "green")
    }


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = _canonicalize(actual), _canonicalize(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert pc.is_null(left).equals(
                pc.is_null(right)
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-12, err_msg=name
            )
        elif not left.equals(right):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs:\n{actual_row}\n{expected_row}")


def _canonicalize(data: DataFrame | pa.Table) -> pa.Table:
    """Return a sorted Arrow table with timestamps normalized to timezone-naive UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = {
        field.name: (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    }
    sort_columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )
