"""Compare two versions of a table that has no primary key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit


def count_differences(
    old_df: DataFrame, new_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count the ``unchanged``, ``added`` and ``removed`` rows per group.

    Rows are compared on all columns with null-safe equality. Duplicates are counted: a row that
    appears twice in ``old_df`` and three times in ``new_df`` gives two unchanged and one added.
    """
    combined = old_df.withColumn("_is_new", lit(False)).unionByName(
        new_df.withColumn("_is_new", lit(True))
    )
    row_counts = combined.groupBy(*old_df.columns).agg(
        count_if(~col("_is_new")).alias("_old"), count_if("_is_new").alias("_new")
    )
    totals = row_counts.groupBy(*group_cols).agg(
        F.sum("_old").alias("old_rows"),
        F.sum("_new").alias("new_rows"),
        F.sum(least("_old", "_new")).alias("unchanged"),
    )
    return totals.selectExpr(
        "*", "new_rows - unchanged AS added", "old_rows - unchanged AS removed"
    )
