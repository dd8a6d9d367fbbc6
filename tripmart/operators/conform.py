"""Conform DataFrames to a declared schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from tripmart.functions.casts import lenient_cast
from tripmart.schemas import Columns, quoted


def conform(df: DataFrame, schema: Columns) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match ``schema``.

    Name matching ignores case and surrounding whitespace. Missing columns are filled with null,
    extra columns are dropped, and values are cast with `lenient_cast`.
    """
    sources = _match_columns(df, schema)
    cast_exprs = (
        (
            lenient_cast(*sources[name], sql_type)
            if name in sources
            else lit(None).cast(sql_type)
        )
        for name, sql_type in schema.items()
    )
    return df.select(*cast_exprs).toDF(*schema)


def count_cast_failures(
    df: DataFrame, schema: Columns, group_cols: Sequence[str]
) -> DataFrame:
    """Count non-null inputs and the values `conform` casts to null, per group and schema column."""
    sources = _match_columns(df, schema)

    def build_counts(name: str, sql_type: str) -> Column:
        non_null_count = valid_count = lit(0).cast("bigint")
        if name in sources:
            non_null_count = count(quoted(sources[name][0]))
            valid_count = count(lenient_cast(*sources[name], sql_type))
        return struct(
            lit(name).alias("column_name"),
            non_null_count.alias("present_values"),
            (non_null_count - valid_count).alias("lost_values"),
        )

    column_counts = array(*(build_counts(*column) for column in schema.items())).alias(
        "columns"
    )
    group_counts = df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), column_counts
    )
    return group_counts.select(*group_cols, "row_count", inline("columns"))


def _match_columns(df: DataFrame, schema: Columns) -> dict[str, tuple[str, str]]:
    """Map each schema column found in ``df`` to its source name and type."""
    available = {
        name.strip().lower(): (name, sql_type) for name, sql_type in reversed(df.dtypes)
    }
    return {
        name: available[name.lower()] for name in schema if name.lower() in available
    }
