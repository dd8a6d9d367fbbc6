"""Impute missing numeric values with the exact column median."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, isnotnull, lit, when

from tripmart.operators.running import running_totals


def upper_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's upper median: zero-based index ``n // 2`` of its ``n`` sorted values.

    Nulls and NaNs are ignored, and columns with no other values are omitted. Value counts are
    aggregated before the shuffle, and no single task holds all distinct values of a column.
    """
    value_counts = (
        df.select(*(col(name).cast("double") for name in columns))
        .unpivot([], list(columns), "name", "value")
        .filter(isnotnull("value") & ~isnan("value"))
        .groupBy("name", "value")
        .count()
    )
    cumulative_counts = running_totals(
        value_counts, ["name"], ["value"], {"seen": "count"}
    )
    totals = cumulative_counts.groupBy("name").agg(F.sum("count").alias("size"))
    upper_half = cumulative_counts.join(totals, "name").filter(
        col("seen") * 2 > col("size")
    )
    return dict(upper_half.groupBy("name").agg(F.min("value")).collect())


def impute_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls and NaNs in each of ``columns`` with that column's upper median."""
    medians = upper_medians(df, columns)
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: coalesce(
                when(~isnan(name), col(name)), lit(medians.get(name)).cast(dtypes[name])
            )
            for name in columns
        }
    )
