"""Per-group ranks and shares for aggregated data.

Each group is processed by a single task, so pass pre-aggregated counts, never raw trips.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, row_number, try_divide


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a one-based ``rank`` column."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def share_of_group(column: str, group_cols: Sequence[str]) -> Column:
    """Return ``column`` as a fraction of its group total."""
    return try_divide(column, F.sum(column).over(Window.partitionBy(*group_cols)))


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last, as expected in reports."""
    return [asc_nulls_last(column) for column in columns]
