"""Exact percentiles for low-cardinality columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile


def histogram_percentiles(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, **quantiles: float
) -> DataFrame:
    """Return each group's total ``count`` and interpolated percentiles, named by their keywords.

    ``histogram`` has one ``count`` per value, so groups stay small regardless of source row count.
    """
    summary = histogram.groupBy(*group_cols).agg(
        percentile(value_col, list(quantiles.values()), col("count")).alias(
            "_percentiles"
        ),
        F.sum("count").alias("count"),
    )
    percentile_exprs = (
        f"_percentiles[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return summary.selectExpr(*group_cols, *percentile_exprs, "count")
